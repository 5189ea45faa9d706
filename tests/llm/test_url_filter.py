"""Tests that rules apply first, then blocks propagate via redirects and canonical links but stop at allowlisted URLs."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from seatwright.llm import queries
from seatwright.llm.url_filter import (
    _normalize_url,
    _resolve_url,
    filter_urls,
    build_rule_table,
)
from seatwright.operators.frames import create_summary_df
from tests.llm.corpora import (
    collect_row_counts,
    find_connected_components,
    huge_text,
    with_conflicting_columns,
)

# All sites and pages in this module are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http:///es/",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://WWW.Example.ORG/es/a?b#c",
    "http://example.org/ES/",
    "http://badexample.org/es/",
    "http://example.org:80/es/",
    "http://example.org./es/",
    "http://.org/",
    "http://org/",
    "http://ÉCOLE.com/fr/\nx",
    "a?b://x.com/de/://y.org/",
    "http://example.org/en/19#/es/",
    "http://" + "a." * 20_000 + "com/de/",
]


def create_pages_df(spark, rows):
    return create_summary_df(spark, rows, "page_id long, url string, html string")


def expected_rule_match(page_id, url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host, matches = host.encode().lower().decode(), []
    for verdict, rule in queries.URL_RULES:
        domain, _, prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{prefix}"):
            matches.append((len(rule), rule, verdict))
    return page_id, host, path, *max(matches, default=(0, None, "allow"))[1:]


def make_canonical_html(target):
    return f'<head><link href="{target}" rel="canonical"></head>'


def test_edge_case_urls(crowded_spark):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (7, EDGE_CASE_URLS[7]),
        (None, EDGE_CASE_URLS[7]),
    ]
    pages_df = with_conflicting_columns(
        create_pages_df(crowded_spark, [(*row, None) for row in rows]).withColumn(
            "rule", F.lit(1)
        )
    )
    verdicts_df = filter_urls(
        pages_df, build_rule_table(crowded_spark, queries.URL_RULES)
    )
    assert collect_row_counts(verdicts_df.drop("blocked_alias")) == Counter(
        expected_rule_match(*row) for row in rows
    )


def test_blocks_propagate_to_aliases_but_stop_at_allowlisted_urls(spark):
    cases = [
        ("http://bad.test/a", make_canonical_html("https://good.test/"), "block", None),
        (
            "http://mirror.test/1",
            make_canonical_html("HTTPS://BAD.test/a#top"),
            "block",
            "bad.test/a",
        ),
        (
            "http://mirror.test/x/2",
            "<META HTTP-EQUIV=Refresh CONTENT='0; URL=../1'>",
            "block",
            "bad.test/a",
        ),
        ("http://short.test/s", None, "block", "bad.test/a"),
        ("http://good.test/", make_canonical_html("//bad.test/a"), "allow", None),
        (
            "http://friend.test/",
            make_canonical_html("http://good.test/"),
            "allow",
            None,
        ),
        ("http://cache.test/?a=1&b=2", "", "block", "bad.test/uncrawled"),
        (
            "http://copy.test/",
            make_canonical_html("http://cache.test/?a=1&amp;b=2"),
            "block",
            "bad.test/uncrawled",
        ),
        ("http://cache.test/?a=1", "", "allow", None),
        (
            "http://blog.test/",
            f"<!-- {make_canonical_html('http://bad.test/a')} --><a href='http://bad.test/a'>",
            "allow",
            None,
        ),
        ("http://loop.test/1", make_canonical_html("2"), "allow", None),
        ("http://loop.test/2", make_canonical_html("1"), "allow", None),
        ("http://tie.test/", None, "allow", None),
    ]
    redirect_chain = [
        "http://short.test/s",
        *(f"http://hop.test/{n}" for n in range(6)),
        "http://mirror.test/x/2",
    ]
    redirects = [
        *zip(redirect_chain, redirect_chain[1:]),
        ("http://bad.test/uncrawled", "http://cache.test/?a=1&b=2"),
        (None, None),
    ]
    rules = [
        ("block", "bad.test"),
        ("allow", "good.test"),
        ("block", "tie.test/"),
        ("allow", "tie.test/"),
    ]
    rules += [("perhaps", "test"), ("block", "/")]
    pages_df = create_pages_df(
        spark, [(page_id, url, html) for page_id, (url, html, *_) in enumerate(cases)]
    )
    verdicts_df = filter_urls(
        pages_df,
        build_rule_table(spark, rules),
        create_summary_df(spark, redirects, "url string, target string"),
    )
    assert collect_row_counts(
        verdicts_df, "page_id", "verdict", "blocked_alias"
    ) == Counter((n, *case[2:]) for n, case in enumerate(cases))


def test_random_graphs_match_union_find(crowded_spark):
    """Cover many small random graphs, long chains and two hubs, with randomly placed blocked and allowlisted URLs."""
    rng, n_urls = random.Random(0), 1_500
    sites = rng.choices(["bad", "good", "plain"], [2, 4, 94], k=n_urls)
    urls = [f"http://{site}.test/{n}" for n, site in enumerate(sites)]
    links = [
        (n, n - n % 10 + rng.randrange(10)) for n in range(600) if rng.random() < 0.8
    ]
    links += [rng.sample([n, n + 1], 2) for n in range(600, 1_100) if n % 125]
    links += [(n, 1_200 + n % 2) for n in range(1_202, n_urls)]
    canonical_links = dict(links[::2])
    redirects = [(urls[a], urls[b]) for a, b in links if canonical_links.get(a) != b]
    crawled_ids = [n for n in range(n_urls) if n in canonical_links or n % 3]
    pages_df = create_pages_df(
        crowded_spark,
        [
            (n, urls[n], make_canonical_html(urls[canonical_links.get(n, n)]))
            for n in crawled_ids
        ],
    )

    components = find_connected_components(
        range(n_urls), [(a, b) for a, b in links if "good" not in (sites[a], sites[b])]
    )
    expected = Counter()
    for n in crawled_ids:
        blocked_alias = min(
            (f"bad.test/{other}" for other in components[n] if sites[other] == "bad"),
            default=None,
        )
        expected[
            n,
            "block" if blocked_alias else "allow",
            blocked_alias if sites[n] == "plain" else None,
        ] += 1
    rules = build_rule_table(
        crowded_spark, [("block", "bad.test"), ("allow", "good.test")]
    )
    verdicts_df = filter_urls(
        pages_df,
        rules,
        create_summary_df(crowded_spark, redirects, "url string, target string"),
    )
    assert (
        collect_row_counts(verdicts_df, "page_id", "verdict", "blocked_alias")
        == expected
    )
    assert (
        200
        < sum(alias is not None for _, _, alias in expected)
        < len(crawled_ids) - 200
    )


def test_finds_canonical_link_at_end_of_large_html(spark):
    fillers = [
        huge_text(),
        "<link " * 500_000,
        f"<meta {'a ' * 1_000_000}>",
        "<!-- x --><script></script>" * 100_000,
    ]
    html_docs = [
        filler + make_canonical_html("http://bad.test/")
        for filler in [*fillers, "<!--" * 500_000]
    ]
    pages_df = create_pages_df(
        spark, [(n, f"http://plain.test/{n}", html) for n, html in enumerate(html_docs)]
    )
    verdicts_df = filter_urls(
        pages_df, build_rule_table(spark, [("block", "bad.test")])
    ).orderBy("page_id")
    assert [row.verdict for row in verdicts_df.collect()] == ["block"] * len(
        fillers
    ) + ["allow"]


def test_resolves_relative_urls(spark):
    expected = {
        "g": "a.test/b/c/g",
        "./g?y": "a.test/b/c/g?y",
        "/g": "a.test/g",
        "?y": "a.test/b/c/d?y",
        "..": "a.test/b/",
        "../../../g": "a.test/g",
        "/out?to=http://x.test/../": "a.test/out?to=http://x.test/../",
        "//G.test/x": "g.test/x",
        "#s": None,
        "mailto:x": None,
    }
    targets_df = create_summary_df(spark, zip(expected), "target string")
    resolved_url = _normalize_url(
        _resolve_url(F.lit("http://a.test/b/c/d?q"), F.col("target"))
    )
    assert dict(targets_df.select("target", resolved_url).collect()) == expected


@pytest.mark.parametrize("rows", [[], [(1, "http://a.test/", "")]])
def test_empty_pages_or_rules(spark, rows):
    verdicts_df = filter_urls(create_pages_df(spark, rows), build_rule_table(spark, []))
    assert collect_row_counts(verdicts_df, "verdict") == Counter(
        [("allow",)] * len(rows)
    )


def test_query_on_sample_data(spark, data_dir):
    pages = (
        queries.table(spark, data_dir("sf0.01"), "pages")
        .select("page_id", "url")
        .collect()
    )
    verdicts_df = queries.url_verdicts(spark, data_dir("sf0.01"))
    assert collect_row_counts(verdicts_df.drop("blocked_alias")) == Counter(
        expected_rule_match(*page) for page in pages
    )
