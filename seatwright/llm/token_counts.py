"""Incremental token counting: update counts after edits without re-tokenizing the whole document.

BPE never merges across pre-tokens, so a text's token count is the sum of its pre-tokens' counts. Each document has a
segment tree whose leaves are short runs of pre-tokens and whose nodes sum character and token counts. An edit locates
its leaves by character offset, rescans from just before the edit until a new pre-token boundary aligns with an old
leaf boundary, and splices in the new leaves. The tree is an ordinary column, so it can be persisted with the text and
updated in a later job.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import lru_cache, partial
from itertools import islice

import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwright.llm import count_tree
from seatwright.llm.bloom import join_sparse
from seatwright.llm.count_tree import Node
from seatwright.llm.frames import PerTask, to_keyed_struct, map_texts
from seatwright.llm.vocabularies import read_vocabulary
from seatwright.operators.frames import aggregate
from seatwright.sources.scratch import materialize

# Pre-tokenizer pattern for byte-level BPE. It has no lookbehind and reads at most two characters past a match.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LOOKAHEAD = 2

_LEAF_PRE_TOKENS = 32
_PRE_TOKEN_CACHE_SIZE = 1 << 18

EDITS = "array<struct<start: long, length: long, text: string>>"
TREE_SCHEMA = (
    "struct<chars: array<int>, tokens: array<int>, children: array<int>, digest: long>"
)
_NODE_FIELDS = ["chars", "tokens", "children"]
_COUNTS_SCHEMA = f"text string, n_tokens_before long, n_tokens long, n_rescanned long, token_tree {TREE_SCHEMA}"


def count_tokens(
    docs: DataFrame,
    ranks_file: str,
    edits: Column | None = None,
    tree: Column | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Count the tokens in each full ``text`` before and after applying its ``edits``, without a shuffle.

    An edit (``start``, ``length``, ``text``) replaces ``length`` code points at the zero-based offset ``start``, after
    all previous edits are applied. ``tree`` is the ``token_tree`` returned by an earlier call. If it is null, contains
    a null, or has a digest that does not match the text and vocabulary, it is first rebuilt from the text.

    Each output row has the ``keep`` columns (all by default) plus the edited ``text``, ``n_tokens_before``,
    ``n_tokens``, ``n_rescanned`` (the number of characters rescanned for the edits) and ``token_tree``, which replace
    any columns of the same name.

    A null text is treated as empty and stays null unless something is inserted. Ranges are clamped to the text. A null
    list, edit or start is a no-op, and a null length or replacement is treated as empty. Duplicate rows are preserved,
    and empty input gives empty output. A long text needs about 30 times its size in task memory. Deserializing and
    serializing its tree takes linear time once per call; each edit then takes logarithmic time.
    """
    changes_col = "_" * max(map(len, docs.columns)) + "changes"
    stored_tree = F.lit(tree).cast(TREE_SCHEMA)
    has_no_nulls = F.forall(
        F.concat(*(stored_tree[field] for field in _NODE_FIELDS)), F.isnotnull
    )
    changes = F.struct(
        F.lit(edits).cast(EDITS).alias("edits"),
        F.when(has_no_nulls, stored_tree).alias("tree"),
    )
    counter = PerTask(partial(_TokenCounter, read_vocabulary(ranks_file), changes_col))
    return map_texts(
        docs.withColumn(changes_col, changes),
        counter,
        _COUNTS_SCHEMA,
        docs.columns if keep is None else keep,
        [changes_col],
    )


def with_edits(docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add or replace the ``edits`` column from an ``edit_log`` (``doc_id``, ``step``, ``start``, ``length``, ``text``).

    Edits are deduplicated and sorted by step, then by their remaining fields. Rows that share an id get the same
    edits; rows with a null id or no edits get null. Only the edited documents are shuffled.
    """
    sorted_edits = "sort_array(collect_set(struct(step, struct(start, length, text) AS edit))).edit"
    edits = materialize(
        aggregate(edit_log, ["doc_id"], edits=f"CAST({sorted_edits} AS {EDITS})"),
        "edits",
    )
    edits = edits.withColumn(
        "doc_id", F.col("doc_id").try_cast(docs.schema["doc_id"].dataType)
    )
    joined = join_sparse(
        to_keyed_struct(docs).select("doc.doc_id", "doc"), edits, ["doc_id"]
    )
    return joined.select(
        *(
            F.col("doc")[name].alias(name)
            for name in docs.columns
            if name.lower() != "edits"
        ),
        "edits",
    )


class TreeEditor:
    """Builds and updates token-count trees for one vocabulary, given as lines of a base64 token and its rank."""

    def __init__(self, ranks: bytes):
        mergeable_ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.splitlines())
        }
        # The encoder gets one pre-token at a time. Splitting it again would overflow the stack on a huge run of spaces.
        encoding = tiktoken.Encoding(
            "counts",
            pat_str="(?s).+",
            mergeable_ranks=mergeable_ranks,
            special_tokens={},
        )
        self._pattern = regex.compile(PRE_TOKEN_PATTERN)
        self._count = lru_cache(_PRE_TOKEN_CACHE_SIZE)(
            lambda pre_token: len(encoding.encode_ordinary(pre_token))
        )

    def build(self, text: str) -> Node:
        return count_tree.build_tree(self._leaves(self._pattern.findall(text)))

    def edit(
        self, tree: Node, start: int, end: int, replacement: str
    ) -> tuple[Node, int]:
        """Apply one replacement and return the updated tree and the number of characters in its new leaves."""
        prefix, splice_start = "", 0
        for offset, leaf_text in count_tree.iter_leaves_from(tree, start - _LOOKAHEAD):
            if offset >= start:
                break
            prefix, splice_start = prefix + leaf_text[: start - offset], offset - len(
                prefix
            )
        following_texts = (
            leaf_text[max(end - offset, 0) :]
            for offset, leaf_text in count_tree.iter_leaves_from(tree, end)
        )

        # Double the number of old leaves rescanned until a pre-token boundary aligns with the end of the last one.
        leaf_texts, n_leaves = [], 1
        while True:
            leaf_texts += islice(
                following_texts, n_leaves + _LOOKAHEAD - len(leaf_texts)
            )
            suffix = "".join(leaf_texts[:n_leaves])
            lookahead = "".join(leaf_texts[n_leaves:])[:_LOOKAHEAD]
            pre_tokens = self._pattern.findall(
                prefix + replacement + suffix + lookahead
            )
            excess_chars = len(lookahead)
            while excess_chars > 0:
                excess_chars -= len(pre_tokens.pop())
            if not excess_chars:
                updated_tree = count_tree.splice(
                    tree, splice_start, end + len(suffix), self._leaves(pre_tokens)
                )
                return updated_tree, len(prefix) + len(replacement) + len(suffix)
            n_leaves *= 2

    def _leaves(self, pre_tokens: list[str]) -> list[Node]:
        chunks = count_tree.chunk_evenly(pre_tokens, _LEAF_PRE_TOKENS)
        return [
            Node(
                len(leaf_text := "".join(chunk)),
                sum(map(self._count, chunk)),
                leaf_text,
            )
            for chunk in chunks
        ]


class _TokenCounter:
    def __init__(self, ranks: bytes, changes: str):
        self.editor = TreeEditor(ranks)
        self.changes = changes
        self.seed = xxhash.xxh64_intdigest(ranks)

    def __call__(self, batch: pa.RecordBatch) -> dict:
        edits, trees = batch[self.changes].flatten()
        *node_arrays, digests = trees.flatten()
        stored_nodes = zip(
            *(values.to_numpy(zero_copy_only=False) for values in node_arrays)
        )
        columns = zip(
            *map(
                self._follow,
                batch["text"].to_pylist(),
                edits.to_pylist(),
                stored_nodes,
                digests.to_pylist(),
            )
        )
        return dict(
            zip(
                ["text", "n_tokens_before", "n_tokens", "n_rescanned", "token_tree"],
                columns,
            )
        )

    def _follow(
        self,
        original_text: str | None,
        edits: list[dict | None] | None,
        node_arrays: tuple,
        digest: int | None,
    ) -> tuple:
        text = original_text or ""
        if digest == self._digest(text):
            tree = count_tree.unflatten(
                text, *(values.tolist() for values in node_arrays)
            )
        else:
            tree = self.editor.build(text)
        n_tokens_before, n_rescanned = tree.tokens, 0
        for edit in edits or []:
            if edit and edit["start"] is not None:
                start = min(max(edit["start"], 0), tree.chars)
                end = min(max(edit["start"] + (edit["length"] or 0), start), tree.chars)
                tree, n_chars = self.editor.edit(tree, start, end, edit["text"] or "")
                n_rescanned += n_chars
        text, *node_arrays = count_tree.flatten(tree)
        edited_text = None if original_text is None and not text else text
        return (
            edited_text,
            n_tokens_before,
            tree.tokens,
            n_rescanned,
            (*node_arrays, self._digest(text)),
        )

    def _digest(self, text: str) -> int:
        return xxhash.xxh64_intdigest(text.encode(), self.seed) >> 1
