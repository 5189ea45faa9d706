r"""Detect benchmark contamination in training data with a positional inverted index and built-in Spark functions.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The index holds one posting
(``term``, ``doc``, ``at``) per word in the corpus. It is sharded by document, so building it needs no shuffle and no
task holds the full posting list of a frequent term. It is independent of the benchmark and can be reused across many.

1. Split the benchmark into phrases (word n-grams) and look up the frequency of each term in the index.
2. Shift the posting lists of each phrase's two rarest terms by their offsets and intersect them. Overlapping phrases
   usually share this pair, so each distinct pair is intersected only once.
3. Filter the other terms' posting lists to positions near these candidates before the shuffle, then intersect them
   in the same way. Postings of frequent words are therefore scanned but rarely shuffled.

Terms are compared as strings rather than hashes, so there are no false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from seatwright.llm.bloom import split_by_bloom_filter
from seatwright.llm.frames import stored_step
from seatwright.operators.frames import aggregate, extend
from seatwright.operators.joins import lookup
from seatwright.sources.scratch import new_scratch_path, materialize

# Splits the text into words, padded with an empty string at each end.
_PADDED_WORDS = r"split(concat(' ', coalesce(string(text), ''), ' '), r'[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

# End-of-document sentinel, safe because words are never empty. Its posting also stores the document's id.
_END_TERM = "''"
_MAX_SLACK = 62
_POSITION_BUCKET_KEYS = ["doc", "at div 32"]


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Index the full ``text`` of each document and write the postings to a new ``path``.

    Without a ``path``, the index is written to scratch storage that lasts until the application exits.

    Each row of ``docs`` is a separate ``doc``, even if its ``doc_id`` is null or duplicated. A null or empty text has
    no words, and other columns are ignored. A very long text needs about 30 times its size in a single task's memory.
    """
    numbered = docs.selectExpr("monotonically_increasing_id() AS doc", "doc_id", "text")
    words = numbered.selectExpr(
        "doc", "doc_id", f"posexplode({_PADDED_WORDS}) AS (place, word)"
    ).filter("place > 0")
    postings = words.selectExpr(
        f"{_lowercase_sql('word')} AS term",
        "doc",
        "place - 1 AS at",
        f"IF(word = {_END_TERM}, doc_id, NULL) AS doc_id",
    )
    path = path or new_scratch_path(docs.sparkSession, "postings")
    # Terms are too high-cardinality for dictionary encoding: Parquet would fill the dictionary and then fall back.
    postings.write.option("parquet.enable.dictionary#term", "false").parquet(path)
    return docs.sparkSession.read.load(path, "parquet", postings.schema)


def find_matches(
    index: DataFrame, items: DataFrame, window: int = 10, slack: int = 0
) -> DataFrame:
    """Find all occurrences in the index of any ``window`` consecutive words from ``items`` (``item_id``, ``text``).

    An item shorter than ``window`` is a single phrase, and a null or empty item matches nothing. ``slack`` allows up
    to that many extra words within a match. The phrase's words must still appear in order, and each is matched
    greedily at its earliest position.

    Returns ``doc_id``, ``item_id``, the phrase's word offset in the item (``item_start``), the matched word range
    ``[start, end)`` in the document, and the number of extra words in it (``gaps``, 0 for an exact match). Duplicate
    item rows are counted once.
    """
    phrases = _phrases(items, window)
    matches = _occurrences(index, phrases, slack).join(phrases.drop("terms"), "phrase")
    return matches.join(_indexed_documents(index), "doc").select(
        "doc_id", "item_id", "item_start", "start", "end", "gaps"
    )


def measure_contamination(
    index: DataFrame, items: DataFrame, window: int = 10, slack: int = 0
) -> DataFrame:
    """Summarize the results of :func:`find_matches` with one row per indexed document.

    Returns ``doc_id``; ``n_words``; ``n_hit``, the number of words covered by a match; ``spans``, those words as merged
    ranges; ``items``, the sorted distinct ids of the matched items; and ``contaminated``. An item with a null id counts
    toward ``n_hit`` but is not listed. If ``items`` is empty, no document is contaminated; an empty index gives no rows.
    """
    phrases = _phrases(items, window)
    # The match summary grows with the corpus, so it must never be broadcast.
    match_summary = _findings(_occurrences(index, phrases, slack), phrases).hint(
        "shuffle_hash"
    )
    return (
        _indexed_documents(index)
        .join(match_summary, "doc", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(items, array()) AS items",
            "n_hit IS NOT NULL AS contaminated",
        )
    )


def _indexed_documents(index: DataFrame) -> DataFrame:
    return index.filter(f"term = {_END_TERM}").selectExpr(
        "doc", "doc_id", "BIGINT(at) AS n_words"
    )


@stored_step
def _phrases(items: DataFrame, window: int) -> DataFrame:
    """Return each item's n-grams, with their ``terms`` and a ``phrase`` id shared by identical n-grams."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    words_sql = f"transform(array_remove({_PADDED_WORDS}, ''), word -> {_lowercase_sql('word')})"
    # explode() stops Spark from inlining the split into the lambda, where it would run once per window.
    tokenized = items.selectExpr(
        "item_id", f"explode(array({words_sql})) AS words"
    ).filter("size(words) > 0")
    ngrams_sql = f"transform(sequence(1, greatest(size(words) - {window - 1}, 1)), at -> slice(words, at, {window}))"
    ngrams = tokenized.selectExpr(
        "item_id", f"posexplode({ngrams_sql}) AS (item_start, terms)"
    ).distinct()
    ngrams = materialize(
        extend(ngrams, number="monotonically_increasing_id()"), "windows"
    )
    return ngrams.join(
        aggregate(ngrams, ["terms"], phrase="min(number)"), "terms"
    ).drop("number")


@stored_step
def _occurrences(index: DataFrame, phrases: DataFrame, slack: int) -> DataFrame:
    """Return the ``doc``, ``start``, ``end`` and ``gaps`` of every occurrence of each distinct ``phrase``."""
    if not 0 <= slack <= _MAX_SLACK:
        raise ValueError(f"the slack lies between 0 and {_MAX_SLACK} words")
    postings = index.drop("doc_id")
    terms = _counted_terms(index, phrases)
    candidates = _candidates(postings, terms, slack)
    expected = extend(
        candidates.join(terms.drop("postings"), "phrase"),
        shift=_slack_offsets_sql(slack),
        size="BIGINT(size)",
    )
    expected = materialize(extend(expected, at="start + offset + shift"), "expected")
    nearby_postings, _ = split_by_bloom_filter(
        postings, expected, _POSITION_BUCKET_KEYS
    )
    term_hits = expected.hint("shuffle_hash").join(
        nearby_postings, ["doc", "at", "term"]
    )

    # Each term's shifts form a bitmask. The first term must have shift 0, and each later term takes its lowest shift
    # that is at least the previous term's.
    match_keys = ["phrase", "doc", "start", "size"]
    by_term = aggregate(
        term_hits.repartition(*match_keys),
        [*match_keys, "offset"],
        shifts="bit_or(shiftleft(1L, shift))",
    )
    by_candidate = aggregate(
        by_term,
        match_keys,
        shifts="sort_array(collect_list(struct(offset, shifts))).shifts",
    )
    complete = by_candidate.filter("size(shifts) = size AND shifts[0] & 1 = 1")
    aligned = extend(
        complete,
        last="aggregate(shifts, 1L, (taken, open) -> (open & -taken) & -(open & -taken))",
    )
    matched = extend(
        aligned.filter("last > 0"), gaps="bit_count(last - 1)", start="BIGINT(start)"
    )
    return matched.selectExpr(
        "phrase", "doc", "start", "start + size + gaps AS end", "gaps"
    )


@stored_step
def _counted_terms(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the ``term`` at each ``offset`` of each distinct phrase, with its number of ``postings``."""
    distinct_phrases = phrases.select("phrase", "terms").distinct()
    terms = distinct_phrases.selectExpr(
        "phrase", "size(terms) AS size", "posexplode(terms) AS (offset, term)"
    )
    vocabulary = materialize(terms.select("term").distinct(), "vocabulary")
    # Aggregating before the join avoids salting and shuffles no postings, even if the vocabulary is too big to broadcast.
    counts = aggregate(
        split_by_bloom_filter(index.select("term"), vocabulary, ["term"])[0],
        ["term"],
        postings="count(*)",
    )
    return terms.join(counts, "term", "left").fillna({"postings": 0})


@stored_step
def _candidates(postings: DataFrame, terms: DataFrame, slack: int) -> DataFrame:
    """Return each ``doc`` and ``start`` at which a phrase's two rarest terms occur at their expected offsets."""
    ranked = aggregate(
        terms,
        ["phrase"],
        ranked="sort_array(collect_list(struct(postings, term, offset)))",
    )
    anchors = ranked.filter("ranked[0].postings > 0").selectExpr(
        "phrase", "ranked[0] AS first", "coalesce(get(ranked, 1), ranked[0]) AS second"
    )
    pair_sql = "struct(first.term AS first, second.term AS second, second.offset - first.offset AS apart)"
    anchors = materialize(
        anchors.selectExpr("phrase", "first.offset AS offset", f"{pair_sql} AS pair"),
        "anchors",
    )
    pairs = materialize(aggregate(anchors, ["pair"], probe="min(phrase)"), "pairs")
    probes = pairs.selectExpr(
        "probe",
        "stack(2, 1, pair.first, 0, 2, pair.second, pair.apart) AS (side, term, apart)",
    )
    probes = materialize(probes, "lists")

    rare_postings = lookup(
        split_by_bloom_filter(postings, probes, ["term"])[0],
        probes,
        ["term"],
        "inner",
        spread_by="doc, at",
    )
    shifted = extend(
        extend(rare_postings, shift=_slack_offsets_sql(slack)), at="at - apart - shift"
    )
    intersection = aggregate(
        shifted, ["probe", "doc", "at"], sides="bit_or(side)"
    ).filter("sides = 3")
    starts = materialize(intersection, "intersection").join(
        anchors.join(pairs, "pair"), "probe"
    )
    return starts.selectExpr("phrase", "doc", "at - offset AS start").filter(
        "start >= 0"
    )


@stored_step
def _findings(occurrences: DataFrame, phrases: DataFrame) -> DataFrame:
    """Collect the merged ``spans`` and the ``items`` of each matched ``doc``. No group spans multiple documents."""
    window_sql = (
        "PARTITION BY doc ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    ranges = occurrences.select("doc", "start", "end").distinct()
    ranges = extend(ranges, opens=f"start > max(end) OVER ({window_sql} 1 PRECEDING)")
    ranges = extend(ranges, span=f"count_if(opens) OVER ({window_sql} CURRENT ROW)")
    merged = aggregate(ranges, ["doc", "span"], start="min(start)", end="max(end)")
    spans = aggregate(
        merged,
        ["doc"],
        n_hit="sum(end - start)",
        spans="sort_array(collect_list(struct(start, end)))",
    )
    phrase_items = phrases.select("phrase", "item_id").distinct()
    doc_items = (
        occurrences.select("doc", "phrase").distinct().join(phrase_items, "phrase")
    )
    return spans.join(
        aggregate(doc_items, ["doc"], items="sort_array(collect_set(item_id))").hint(
            "shuffle_hash"
        ),
        "doc",
    )


def _slack_offsets_sql(slack: int) -> str:
    return f"explode(sequence(0, {slack}))" if slack else "0"


def _lowercase_sql(word: str) -> str:
    """Return SQL that lowercases A-Z. ``translate`` is slow, so it runs only on words with an uppercase letter."""
    translated = (
        f"translate({word}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"IF({word} RLIKE '[A-Z]', {translated}, {word})"
