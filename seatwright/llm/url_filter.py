"""URL filtering that propagates blocks to a page's aliases, using only built-in Spark functions.

Redirects and canonical links indicate that two URLs serve the same page. Each connected component of these links is
a set of aliases, and one blocked URL blocks its whole component. An explicit allow takes precedence: the URL stays
allowed and blocks do not propagate through it, so a blocked site cannot get an allowed one blocked by linking to it.

Joins are salted to handle skew from top-level domains, heavily linked URLs, large components and duplicate URLs.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwright.llm.frames import stored_step
from seatwright.operators.components import connected_components
from seatwright.operators.frames import (
    aggregate,
    extend,
    union_by_name,
    create_summary_df,
)
from seatwright.operators.joins import lookup
from seatwright.sources.scratch import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"
_ALIAS_PREFILTER_PATTERN = r"(?i)<(?:link|meta)\s[^<>]*?(?:canonical|refresh)"
_CANONICAL_LINK_PATTERN = r"""(?i)<link(?=[^<>]*?\srel\s*=\s*["']?canonical\b)[^<>]*?\shref\s*=\s*["']?\s*([^\s"'<>]+)"""
_META_REFRESH_PATTERN = r"""(?i)<meta(?=[^<>]*?\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl\s*=\s*["']?\s*([^\s"'<>]+)"""


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Rules such as ``("block", "example.org/es/")`` as a table of ``verdict``, ``host`` and ``path``."""
    parsed_rules = ((verdict, *rule.partition("/")) for verdict, rule in rules)
    rows = [
        (verdict, host, slash + path) for verdict, host, slash, path in parsed_rules
    ]
    return create_summary_df(spark, rows, "verdict string, host string, path string")


@stored_step
def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each row of ``pages`` (``page_id``, ``url``, ``html``). Other columns are ignored.

    A row of ``rules`` (``verdict``, ``host``, ``path``) matches its host and all subdomains by path prefix. The longest
    matching rule wins, with ties going to allow. A page with no matching rule is blocked if any alias is blocked, and
    allowed otherwise. Aliases come from canonical links and meta refresh tags in the HTML and from the crawl's
    ``redirects`` (``url``, ``target``). They need not appear in ``pages``, and scheme and fragment are ignored.

    Returns one row per page: ``page_id``, ``host``, ``path``, the directly matched ``rule`` or null, ``verdict``, and
    ``blocked_alias``, the lexicographically first blocked URL in its component if the block was inherited.

    A URL that is null or lacks ``://`` gets an empty host and path, no rule and no aliases. Null HTML yields no aliases.
    Rules without a host or a valid verdict are ignored. Duplicate rows are preserved; empty input gives empty output.
    HTML of any length is scanned in full, in linear time, and is never shuffled.
    """
    url = F.col("url").cast("string")
    parsed_df = pages.select(
        "page_id",
        url,
        _normalize_url(url).alias("address"),
        _extract_alias_targets(F.col("html")).alias("targets"),
    )
    parsed_df = materialize(parsed_df, "pages")
    html_links_df = parsed_df.select("url", F.explode("targets").alias("target"))
    links_df = (
        html_links_df
        if redirects is None
        else union_by_name(html_links_df, redirects.select("url", "target"))
    )
    links_df = links_df.select(
        "url", _resolve_url(F.col("url"), F.col("target")).alias("target")
    )
    edges_df = links_df.select(
        _normalize_url(F.col("url")).alias("a"),
        _normalize_url(F.col("target")).alias("b"),
    )
    edges_df = materialize(edges_df.filter("a <> b").distinct(), "links")

    addresses_df = union_by_name(
        parsed_df.select("address"),
        edges_df.selectExpr("explode(array(a, b)) AS address"),
    )
    matched_df = materialize(
        _match_rules(addresses_df.filter("address IS NOT NULL").distinct(), rules),
        "ruled",
    )
    inherited_blocks_df = materialize(
        _find_blocked_aliases(edges_df, matched_df).join(
            matched_df, "address", "left_anti"
        ),
        "aliases",
    )
    verdicts_df = lookup(
        parsed_df,
        union_by_name(matched_df, extend(inherited_blocks_df, verdict="'block'")),
        ["address"],
        spread_by="page_id",
    )
    return verdicts_df.select(
        "page_id",
        _extract_host(F.col("url")).alias("host"),
        _extract_url_part(F.col("url"), 2).alias("path"),
        "rule",
        F.expr("coalesce(verdict, 'allow') AS verdict"),
        "blocked_alias",
    )


def _match_rules(addresses_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching rule per address, if any, using an equi-join on the host and its parent domains."""
    valid_rules_df = rules.filter("host <> '' AND verdict IN ('allow', 'block')")
    valid_rules_df = valid_rules_df.select(
        "verdict",
        _ascii_lower(F.col("host")).alias("domain"),
        F.expr("coalesce(path, '') AS prefix"),
    )
    parsed_df = addresses_df.selectExpr(
        "address",
        "split(regexp_extract(address, '^[^/?]*', 0), '[.]') AS labels",
        "regexp_extract(address, '^[^/?]*([^?]*)', 1) AS path",
    )
    # Cap the explode at the deepest rule's label count, since a malicious hostname can have any number of labels.
    max_depth = valid_rules_df.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()[0]
    suffixes_expr = f"transform(sequence(1, least(size(labels), {max_depth})), n -> array_join(slice(labels, -n, n), '.'))"
    domain_matches_df = lookup(
        extend(parsed_df, domain=f"explode({suffixes_expr})"),
        valid_rules_df,
        ["domain"],
        "inner",
        spread_by="address",
    )
    path_matches_df = domain_matches_df.filter("startswith(path, prefix)")
    best_rule_expr = "max(struct(length(domain || prefix), verdict = 'allow', domain || prefix AS rule, verdict))"
    return aggregate(path_matches_df, ["address"], best=best_rule_expr).select(
        "address", "best.rule", "best.verdict"
    )


def _find_blocked_aliases(edges_df: DataFrame, matched_df: DataFrame) -> DataFrame:
    """Return the addresses connected to a blocked address by a path with no explicitly allowed address on it."""
    allowed_df = matched_df.filter("verdict = 'allow'")
    filtered_edges_df = edges_df
    for join_key, salt_col in (("a", "b"), ("b", "a")):
        filtered_edges_df = lookup(
            filtered_edges_df,
            allowed_df.selectExpr(f"address AS {join_key}"),
            [join_key],
            "left_anti",
            salt_col,
            edges_df,
        )
    components_df = connected_components(filtered_edges_df).withColumnRenamed(
        "node", "address"
    )
    blocked_df = components_df.join(matched_df.filter("verdict = 'block'"), "address")
    blocked_components_df = materialize(
        aggregate(blocked_df, ["component"], blocked_alias="min(address)"), "tainted"
    )
    return lookup(
        components_df,
        blocked_components_df,
        ["component"],
        "inner",
        spread_by="address",
    ).drop("component")


def _extract_alias_targets(html: Column) -> Column:
    """Extract the target URLs of canonical links and meta refresh tags, ignoring comments and scripts."""
    cleaned_html = F.regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")
    targets = F.concat(
        *(
            F.regexp_extract_all(cleaned_html, F.lit(pattern), 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    unescaped = F.transform(
        targets, lambda target: F.replace(target, F.lit("&amp;"), F.lit("&"))
    )
    return F.when(html.rlike(_ALIAS_PREFILTER_PATTERN), unescaped)


def _resolve_url(base: Column, target: Column) -> Column:
    """Resolve a possibly relative ``target`` against ``base``. Returns null for non-web or fragment-only targets."""
    authority = F.concat(F.lit("://"), _extract_url_part(base, 1))
    base_dir = F.regexp_extract(_extract_url_part(base, 2), r"(?s)^(.*)/", 1)
    path, query_and_fragment = F.regexp_extract(
        target, r"^[^?#]*", 0
    ), F.regexp_extract(target, r"(?s)[?#].*", 0)
    path = (
        F.when(path == "", _extract_url_part(base, 2))
        .when(path.startswith("/"), path)
        .otherwise(F.concat_ws("/", base_dir, path))
    )
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.lit(":"), target))
        .when(
            ~target.rlike(r"^(?:[A-Za-z][A-Za-z0-9+.-]*:|#|\z)"),
            F.concat(authority, _remove_dot_segments(path), query_and_fragment),
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to its lowercased host followed by its path and query. Returns null if it has no host."""
    return F.when(
        _extract_url_part(url, 1) != "",
        F.concat(
            _extract_host(url), _extract_url_part(url, 2), _extract_url_part(url, 3)
        ),
    )


def _extract_host(url: Column) -> Column:
    return _ascii_lower(_extract_url_part(url, 1))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
