"""Tests that incrementally updated token counts match a full retokenization of the edited text."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatwright.llm import count_tree, queries, token_counts
from seatwright.llm.token_counts import EDITS, TreeEditor, count_tokens, with_edits
from seatwright.llm.vocabularies import read_vocabulary
from seatwright.operators.frames import union_by_name, create_summary_df
from seatwright.sources.scratch import materialize
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    huge_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
FRAGMENTS = [*"''rrelvst  \n\t7.,\xa0\x1c東😀\u0301", "the", " and", "   "]


@pytest.fixture(scope="module")
def count():
    """Return a reference token counter that uses the same vocabulary with Hugging Face tokenizers."""
    tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def checked_height(node):
    if isinstance(node.below, str):
        assert node.chars == len(node.below) > 0
        return 0
    assert node[:2] == (
        sum(child.chars for child in node.below),
        sum(child.tokens for child in node.below),
    )
    (height,) = set(map(checked_height, node.below)) or {0}
    assert len(node.below) <= count_tree._MOST_CHILDREN
    return height + 1


@pytest.mark.parametrize("leaf, width", [(1, 2), (2, 3), (16, 16)])
def test_random_edits_preserve_counts_and_tree_invariants(
    count, monkeypatch, leaf, width
):
    monkeypatch.setattr(token_counts, "_LEAF_PRE_TOKENS", leaf)
    monkeypatch.setattr(count_tree, "_MOST_CHILDREN", width)
    editor = TreeEditor(read_vocabulary(BPE_RANKS_FILE))
    rng = random.Random(leaf)
    for _ in range(300):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(60)))
        tree = editor.build(text)
        for _ in range(15):
            start = rng.randint(0, len(text))
            end = min(start + rng.choice([0, 0, 1, 2, 5, 200]), len(text))
            inserted = "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 1, 2, 50])))
            text, (tree, _) = text[:start] + inserted + text[end:], editor.edit(
                tree, start, end, inserted
            )
            assert (count_tree.flatten(tree)[0], tree.tokens) == (text, count(text))
        assert (
            checked_height(tree) < 20
            and count_tree.unflatten(*count_tree.flatten(tree)) == tree
        )


def test_insert_into_large_document_creates_few_nodes(count):
    def collect_new_nodes(node, seen_ids=frozenset()):
        children = () if isinstance(node.below, str) else node.below
        return (
            []
            if id(node) in seen_ids
            else [
                node,
                *(
                    descendant
                    for child in children
                    for descendant in collect_new_nodes(child, seen_ids)
                ),
            ]
        )

    editor = TreeEditor(read_vocabulary(BPE_RANKS_FILE))
    text = huge_text()
    inserted = f" {generate_text(5, 40)}"
    versions = [editor.build(text)]
    seen_ids = set(map(id, collect_new_nodes(versions[0])))
    for start in [len(text) // 2] * 50 + random.Random(0).sample(range(len(text)), 50):
        tree, n_rescanned = editor.edit(versions[-1], start, start, inserted)
        text = text[:start] + inserted + text[start:]
        new_nodes = collect_new_nodes(tree, seen_ids)
        assert n_rescanned < 1_200 and len(new_nodes) < 16
        versions.append(tree)
        seen_ids.update(map(id, new_nodes))
    assert versions[-1].tokens == count(text) and checked_height(versions[-1]) <= 5


def test_query_applies_edit_log_to_stored_trees(spark, count):
    rows = [*make_edge_case_rows(), (1, "abc def"), (2, huge_text())]
    edit_log = [
        (1, 2, 0, 2, "X"),
        (1, 1, 3, 0, "'s"),
        (1, 1, 3, 0, "'s"),
        (2, 1, 9, 3_000_000, ""),
        (None, 1, 0, 0, "no"),
    ]
    edit_log += [(8_999, None, 0, None, "a ")]
    edit_log = create_summary_df(
        spark, edit_log, "doc_id int, step int, start int, length int, text string"
    )
    docs_df = with_edits(
        with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
            "EDITS", F.lit(0)
        ),
        edit_log,
    )
    edit_fns = {
        1: lambda _: "Xc's def",
        2: lambda text: text[:9] + text[3_000_009:],
        8_999: lambda text: f"a {text}",
    }
    expected = Counter(
        (n, count(text), count(edit_fns[n](text) if n in edit_fns else text))
        for n, text in rows
    )
    assert (
        collect_row_counts(
            queries.edited_token_counts(docs_df),
            "doc_id",
            "n_tokens_before",
            "n_tokens",
        )
        == expected
    )


def test_edits_stored_tree_without_full_retokenization(spark, count):
    text = generate_text(1, 30_000)
    stored_df = materialize(
        count_tokens(create_documents_df(spark, [(1, text)]), BPE_RANKS_FILE), "trees"
    )
    edits = F.expr("array(struct(70001, 9, ' a few new words'))")
    row = count_tokens(
        stored_df, BPE_RANKS_FILE, edits, stored_df["token_tree"]
    ).first()
    assert row.text == text[:70_001] + " a few new words" + text[70_010:]
    assert (row.n_tokens_before, row.n_tokens) == (count(text), count(row.text))
    assert 0 < row.n_rescanned < 500

    # Doubling the stored counts doubles the result, which shows that the text was not retokenized.
    doubled_tree = stored_df["token_tree"].withField(
        "tokens", F.expr("transform(token_tree.tokens, n -> 2 * n)")
    )
    assert count_tokens(
        stored_df, BPE_RANKS_FILE, tree=doubled_tree
    ).first().n_tokens == 2 * count(text)


def test_rebuilds_tree_that_is_stale_or_contains_nulls(spark, count):
    text = generate_text(1, 300)
    tree = F.col("token_tree")
    stored_df = materialize(
        count_tokens(create_documents_df(spark, [(1, text)]), BPE_RANKS_FILE), "trees"
    )
    cases = [
        stored_df.withColumn("text", F.upper("text")),
        count_tokens(
            create_documents_df(spark, [(1, text)]), "byte_bpe_multi_50k.tiktoken"
        ),
        stored_df.withColumn(
            "token_tree", tree.withField("chars", F.lit(None).cast("array<int>"))
        ),
        stored_df.withColumn(
            "token_tree", tree.withField("tokens", F.expr("array(0, NULL)"))
        ),
    ]
    actual = count_tokens(
        union_by_name(*cases).coalesce(1), BPE_RANKS_FILE, tree=tree
    ).collect()
    assert [row.n_tokens for row in actual] == [count(text.upper()), *[count(text)] * 3]


def test_long_run_of_newlines(count):
    tree = TreeEditor(read_vocabulary(BPE_RANKS_FILE)).build("\n" * 1_200_000)
    assert tree.tokens == 600_000 * count("\n\n")


def test_edge_case_edits(spark, count):
    cases = [
        ("abc def", None, "abc def"),
        ("abc def", [None, (None, 1, "x")], "abc def"),
        ("abc def", [(-5, 7, "x"), (99, 99, "!")], "xc def!"),
        ("abc def", [(3, None, None), (3, -2, "'s")], "abc's def"),
        ("abc def", [(0, 7, "")], ""),
        (None, [(4, 4, "new")], "new"),
        (None, [], None),
    ]
    df = create_summary_df(
        spark, cases, f"text string, edits {EDITS}, wanted string"
    ).coalesce(1)
    for row in count_tokens(df, BPE_RANKS_FILE, df["edits"]).collect():
        assert (row.text, row.n_tokens) == (row.wanted, count(row.wanted))


def test_edge_case_rows(spark, count):
    counts_df = count_tokens(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows())),
        BPE_RANKS_FILE,
    )
    assert sorted(
        collect_row_counts(counts_df, "doc_id", "text", "n_tokens").elements(), key=str
    ) == sorted(((*row, count(row[1])) for row in make_edge_case_rows()), key=str)
    assert count_tokens(create_documents_df(spark, []), BPE_RANKS_FILE).count() == 0
