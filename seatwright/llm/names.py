"""Classify capitalized words as person names from their context and word shape, using built-in Spark functions.

Capitalized words separated only by a space, a hyphen or particles form a run. Within a run, a name starts

- after a title or an introduction, or after a greeting if the word is not an ordinary word,
- at a listed given name, or
- at two adjacent words that are rarely lowercase in the corpus, unless the run repeats a word consecutively or names
  a place or an institution,

and extends to the end of the run, regardless of length. An all-caps word carries no case information, so it takes
the shape of its other occurrences in the corpus. Words in a name are treated as names throughout the same text. Each
step is a window over one text's words, so runtime is linear in the word count rather than quadratic.

A standalone word that is not ordinary is also a surname when it follows a name and a line break, extra whitespace or
a Spanish or Portuguese "and", or when it precedes a comma and a phrase-final listed given name, as in an author list.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.llm import name_lists as lists
from seatwright.llm.bloom import split_by_bloom_filter
from seatwright.llm.frames import stored_step
from seatwright.llm.personal_data import JOINER, build_alternation
from seatwright.operators.frames import aggregate, extend
from seatwright.operators.joins import lookup
from seatwright.sources.scratch import materialize

# A word is ordinary if at least this fraction of its occurrences are lowercase.
_LOWERCASE_RATIO_THRESHOLD = 0.2

_LOOSE_JOINER = r"\h{0,8}(?:\r?\n\h{0,8})?| [ye] "

_TEXT_WINDOW = "PARTITION BY key ORDER BY place"
_CUMULATIVE_WINDOW = "ORDER BY place ROWS UNBOUNDED PRECEDING"


def with_context_features(mentions: DataFrame) -> DataFrame:
    """Derive features from the text ``before`` and ``after`` each mention and its ``gap`` to the previous mention."""
    before = F.col("before")
    after = F.col("after")
    word_before = F.col("word_before")
    last_word = F.substring_index(F.rtrim(before), " ", -1)
    mentions = mentions.withColumns(
        {
            "joined": F.col("gap").rlike(rf"^{JOINER}\z"),
            "near": F.col("gap").rlike(rf"^(?:{_LOOSE_JOINER})\z"),
            "heads_entry": (after == ", ") & ~before.rlike(r"\p{L} \z"),
            "ends_phrase": ~after.rlike(r"^(?:[ '’]\p{Ll}| \z)"),
            "word_before": F.regexp_extract(
                last_word, r"([\p{L}\p{M}]++[.:]?)\h?\z", 1
            ),
        }
    )
    leading_titles = [*lists.TITLES.items(), *lists.CASELESS_TITLES.items()]
    follows_intro_word = F.lower(word_before).isin(
        [re.findall(r"\w+:?", phrase)[-1] for phrase in lists.INTRODUCTIONS]
    )
    title_rules = [
        *(
            (gender, word_before.isin(_title_variants(titles)))
            for gender, titles in leading_titles
        ),
        *(
            (gender, after.rlike(f"^ ?{build_alternation(titles)}"))
            for gender, titles in lists.TRAILING_TITLES.items()
        ),
        (
            lists.UNKNOWN,
            follows_intro_word
            & before.rlike(rf"(?i:{build_alternation(lists.INTRODUCTIONS)}) \z"),
        ),
    ]
    features = {
        "paired": F.expr("joined OR near OR heads_entry")
        | after.rlike(rf"^{JOINER}\z"),
        "titled": F.coalesce(
            *(F.when(condition, gender) for gender, condition in title_rules)
        ),
        "date": F.col("entity").isin(lists.CALENDAR_WORDS)
        & (
            F.lower(word_before).isin(lists.DATE_PREPOSITIONS)
            | before.rlike(r"\d \z")
            | after.rlike(r"^,? \d")
        ),
    }
    return mentions.withColumns(features).drop("before", "gap", "after", "word_before")


def classify_mentions(
    mentions: DataFrame, texts: DataFrame, given_names: Mapping[int, Iterable[str]]
) -> DataFrame:
    """Classify the distinct ``mentions`` in ``texts``, which must have the features from :func:`with_context_features`.

    Adds ``private`` (true for names and identifiers), ``given`` (true for each word of a name except the surname) and
    ``gender`` (taken from the name's title, falling back to its listed given name, otherwise null).
    """
    entity = F.col("entity")
    is_candidate = (F.col("kind") == "name") & ~entity.isin(
        lists.FUNCTION_WORDS + lists.GENERATIONAL_SUFFIXES
    )
    listed_genders = (
        F.when(entity.isin([name.lower() for name in names]), gender)
        for gender, names in given_names.items()
    )
    words = lookup(
        mentions, _usage(texts, mentions), ["entity"], spread_by="key, place"
    ).withColumns(
        {
            "listed": F.coalesce(*listed_genders, F.lit(None).cast("int")),
            "caseless": entity.rlike(r"^\p{Lo}"),
            "greeting": entity.isin(lists.GREETINGS),
            "opens_place": entity.isin(lists.PLACE_PREFIXES),
            "institution": entity.isin(lists.INSTITUTIONS),
            "eligible": is_candidate
            & (F.isnotnull("titled") | ~entity.isin(lists.INSTITUTIONS)),
        }
    )
    has_name_shape = (
        "mention <> upper(mention) OR mention LIKE '%.' OR capitalised IS TRUE"
    )
    words = extend(
        words, proper=f"eligible AND ordinary IS NOT TRUE AND ({has_name_shape})"
    )
    is_trailing_surname = f"near AND proper AND listed IS NULL AND NOT (opens_place OR lead(joined, 1, false) OVER ({_TEXT_WINDOW}))"
    words = extend(
        words,
        continues=f"eligible AND (joined OR {is_trailing_surname}) AND lag(eligible, 1, false) OVER ({_TEXT_WINDOW})",
        greeted=f"proper AND joined AND lag(greeting, 1, false) OVER ({_TEXT_WINDOW})",
        inverted=f"proper AND heads_entry AND lead(listed IS NOT NULL AND ends_phrase, 1, false) OVER ({_TEXT_WINDOW})",
        shaped=f"proper AND lead(proper AND joined, 1, false) OVER ({_TEXT_WINDOW})",
        public=f"opens_place OR lead(institution AND joined, 1, false) OVER ({_TEXT_WINDOW})",
        stutters=f"entity <=> lead(IF(joined, entity, NULL)) OVER ({_TEXT_WINDOW})",
    )
    words = extend(
        words,
        run=f"count_if(NOT continues) OVER (PARTITION BY key {_CUMULATIVE_WINDOW})",
    )
    words = extend(
        words,
        shaped="shaped AND NOT any(public OR stutters) OVER (PARTITION BY key, run)",
        surname="place = max(place) OVER (PARTITION BY key, run) AND (listed IS NULL OR continues)",
    )
    is_name_start = "eligible AND (titled IS NOT NULL OR listed IS NOT NULL OR caseless OR shaped OR greeted OR inverted)"
    words = extend(
        words,
        named=f"any({is_name_start}) OVER (PARTITION BY key, run {_CUMULATIVE_WINDOW})",
        gender=f"first(coalesce(nullif(titled, {lists.UNKNOWN}), listed), true) OVER (PARTITION BY key, run {_CUMULATIVE_WINDOW})",
    )
    is_pii = "kind <> 'name' OR named OR eligible AND NOT date AND any(named) OVER (PARTITION BY key, entity)"
    return words.selectExpr(
        "key",
        "place",
        "mention",
        "kind",
        "entity",
        f"{is_pii} AS private",
        "named AND NOT surname AS given",
        "gender",
    )


def _title_variants(titles: Iterable[str]) -> list[str]:
    """Return case and period variants of the titles, omitting ambiguous short lowercase forms like "ms" and "miss"."""
    forms = {form for title in titles for form in (title, title.rstrip("."))}
    return sorted(
        {
            *forms,
            *map(str.upper, forms),
            *(form.lower() for form in forms if len(form) > 4),
        }
    )


@stored_step
def _usage(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Compute corpus-wide ``ordinary`` and ``capitalised`` flags for words adjacent to another capitalized word.

    Only space-delimited occurrences count, so a name inside an email address or URL is not counted as lowercase usage.
    """
    candidates = materialize(
        mentions.filter("kind = 'name' AND paired").select("entity").distinct(),
        "doubtful",
    )
    occurrences = texts.selectExpr("explode(split(text, ' ')) AS word")
    occurrences, _ = split_by_bloom_filter(
        extend(occurrences, entity="lower(word)"), candidates, ["entity"]
    )
    return aggregate(
        occurrences,
        ["entity"],
        ordinary=f"avg(INT(word = entity)) >= {_LOWERCASE_RATIO_THRESHOLD}",
        capitalised="any(word <> entity AND word <> upper(word))",
    ).join(candidates, "entity", "left_semi")
