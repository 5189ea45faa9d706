"""Pseudonymization of PII with synthetic values of the same kind, using only built-in Spark functions.

Each surrogate is derived from a keyed hash of its entity, so an entity is replaced consistently across the corpus and
a guess cannot be checked without the secret. Surrogates preserve format: an identifier keeps its length, punctuation,
case and script, an email address its top-level domain, a key its issuer prefix, a phone number its dialling prefix and
first digit, a card number its Luhn result, a bank account its country and validity, and a street its type.
Each word of a name is a separate entity whose script, role and gender are inferred from all its mentions.
A surrogate that collides with a real entity or surrogate of the same kind is regenerated, so entities stay distinct.
"""

from __future__ import annotations

import hmac
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.llm import inventing, names, personal_data
from seatwright.llm.bloom import join_sparse
from seatwright.llm.frames import to_keyed_struct, configured, row_key, stored_step
from seatwright.llm.name_lists import GIVEN_NAMES
from seatwright.llm.personal_data import PiiScanner
from seatwright.operators.frames import aggregate, extend, union_by_name
from seatwright.operators.joins import lookup
from seatwright.sources.scratch import materialize

_MAX_DRAWS = 40
_CONTEXT_CHARS = 36
# With this many patterns, whole-stage codegen produces a method too large for the JVM to JIT-compile.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def replace_personal_data(
    docs: DataFrame, secret: str, given_names: Mapping[int, Sequence[str]] = GIVEN_NAMES
) -> DataFrame:
    """Replace the names, addresses, numbers and credentials in each full ``text`` with surrogates.

    Returns every row with all its columns, the new ``text`` and ``n_replaced``, replacing any column of that name.
    The rest of each text is preserved exactly; null and empty texts are unchanged. Null ids, duplicate ids and
    duplicate rows get no special handling. When two entities generate the same surrogate, the one that sorts first
    keeps it. Empty input gives empty output. A long text takes time linear in its length, regardless of how many names
    it contains, and about ten times its size in task memory. Only the texts that change are shuffled.

    ``given_names`` lists, by gender, names that are detected without context; they are also used as surrogates. The
    entity-to-surrogate mapping tables are deleted from the shared directory before this returns. Keys derived from
    the secret appear in Spark query plans, so treat the event logs as being as sensitive as the secret itself.
    """
    texts = docs.select(row_key().alias("key"), F.col("text").cast("string"))
    with configured(docs.sparkSession, _CODEGEN_SETTINGS):
        replacements = _replacements(texts, secret, given_names)
    joined = join_sparse(to_keyed_struct(docs), replacements, ["key"])
    text = F.col("doc.text").cast("string")
    segments = F.zip_with(
        PiiScanner(given_names).gaps(text),
        "written",
        lambda gap, replacement: F.concat_ws("", gap, replacement),
    )
    new_text = F.when(F.col("written").isNull(), text).otherwise(
        F.array_join(segments, "")
    )
    kept_cols = [name for name in docs.columns if name.lower() != "n_replaced"]
    return joined.select(
        *(
            (new_text if name == "text" else F.col("doc")[name]).alias(name)
            for name in kept_cols
        ),
        F.coalesce("n_replaced", F.lit(0)).alias("n_replaced"),
    )


def assign_surrogates(
    entities: DataFrame, secret: str, given_names: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Assign each distinct (``kind``, ``entity``) a ``surrogate`` that collides with no entity or surrogate of its kind.

    The surrogate matches the entity's ``script`` and, for a name, its ``gender`` and role (``given`` name or surname).
    """
    styles = F.broadcast(
        inventing.build_style_table(entities.sparkSession, given_names)
    )
    reserved = entities.selectExpr("kind", "entity AS surrogate")
    assignments = []
    pending = entities
    for attempt in range(_MAX_DRAWS):
        key = hmac.new(
            secret.encode(), f"draw {attempt}".encode(), "sha256"
        ).hexdigest()
        seeded = pending.withColumn(
            "seed", F.sha2(F.concat_ws("\0", F.lit(key), "kind", "entity"), 256)
        )
        generated = seeded.join(styles, ["script", "given", "gender"])
        generated = generated.select(
            "kind", "entity", inventing.generate_surrogate(attempt).alias("surrogate")
        )
        candidates = union_by_name(
            generated, reserved, *(assigned.drop("entity") for assigned in assignments)
        )
        candidates = aggregate(
            candidates,
            ["kind", "surrogate"],
            winner="min(entity)",
            free="every(entity IS NOT NULL)",
        )
        assignments.append(
            materialize(
                candidates.filter("free").selectExpr(
                    "kind", "winner AS entity", "surrogate"
                ),
                "won",
            )
        )
        pending = materialize(
            pending.join(assignments[-1], ["kind", "entity"], "left_anti"), "waiting"
        )
        if pending.isEmpty():
            return union_by_name(*assignments)
    raise RuntimeError(
        f"no free surrogate is left for an entity of kind {pending.first()['kind']}"
    )


@stored_step
def _replacements(
    texts: DataFrame, secret: str, given_names: Mapping[int, Sequence[str]]
) -> DataFrame:
    """For each text containing PII, return the replacement for each of its mentions, in order, as ``written``."""
    mentions = materialize(
        names.classify_mentions(
            _mentions(texts, PiiScanner(given_names)), texts, given_names
        ),
        "judged",
    )
    pii_mentions = mentions.filter("private")
    surrogate_mapping = assign_surrogates(_entities(pii_mentions), secret, given_names)
    mention = F.col("mention")
    surrogate = F.concat(
        personal_data.dialling_prefix(mention, F.col("kind")), "surrogate"
    )
    replaced = lookup(
        pii_mentions, surrogate_mapping, ["kind", "entity"], "inner", "key, place"
    ).withColumn("surrogate", surrogate)
    replaced = replaced.withColumn(
        "mention", inventing.match_mention_format(mention, F.col("surrogate"))
    )
    return aggregate(
        union_by_name(replaced, mentions.filter("NOT private")),
        ["key"],
        written="sort_array(collect_list(struct(place, mention))).mention",
        n_replaced="count_if(private)",
    ).filter("n_replaced > 0")


@stored_step
def _mentions(texts: DataFrame, scanner: PiiScanner) -> DataFrame:
    """Extract each mention and its context from the distinct texts that pass the scanner's cheap prefilter."""
    text, mention = F.col("text"), F.col("mention")
    parts = F.struct(
        scanner.mentions(text).alias("mentions"), scanner.gaps(text).alias("gaps")
    )
    # Unlike a filter, inline() is not pushed down, so it runs after the texts are distributed and splits each only once.
    split_texts = texts.select(
        "key", F.inline(F.when(scanner.is_promising(text), F.array(parts)))
    )
    split_texts = extend(
        split_texts,
        earlier="array_prepend(mentions, '')",
        later="slice(gaps, 2, size(gaps))",
    )
    mentions = split_texts.selectExpr(
        "key", "posexplode(arrays_zip(mentions, earlier, gaps, later)) AS (place, side)"
    )
    mentions = mentions.filter("side.mentions IS NOT NULL").selectExpr(
        "key",
        "place",
        "side.mentions AS mention",
        f"right(side.earlier || side.gaps, {_CONTEXT_CHARS}) AS before",
        f"left(side.gaps, {_CONTEXT_CHARS}) AS gap",
        f"left(side.later, {_CONTEXT_CHARS}) AS after",
    )
    mentions = mentions.withColumn(
        "kind", personal_data.detect_kind(mention, F.col("before"))
    )
    mentions = mentions.withColumn(
        "entity", personal_data.normalize_entity(mention, F.col("kind"))
    )
    return names.with_context_features(mentions).distinct()


@stored_step
def _entities(private: DataFrame) -> DataFrame:
    """Aggregate PII mentions into one row per entity.

    A word is a given name if any mention uses it as one. Gender is a majority vote, with ties broken by word ending.
    """
    entities = aggregate(
        private, ["kind", "entity"], given="any(given)", votes="INT(sign(sum(gender)))"
    )
    entity = F.col("entity")
    gender = F.coalesce(
        F.nullif("votes", F.lit(0)),
        inventing.infer_gender_from_ending(entity, F.col("given")),
    )
    return entities.withColumns(
        {"gender": gender, "script": inventing.detect_script(entity)}
    ).drop("votes")
