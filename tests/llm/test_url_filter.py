"""Tests for URL filtering. All hosts and pages are synthetic."""

import re
from urllib.parse import urldefrag, urljoin

import pytest
from pyspark.sql.functions import col

from postflow.llm import plans, urls
from postflow.llm.definitions import load_sql_definition
from postflow.llm.url_filter import (
    Rule,
    extract_declared_links,
    classify_urls,
    build_rule_table,
)
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import assert_matches_statement, with_extra_columns
from tests.samples import make_dataframe


def run_url_filter(spark, page_urls, rules=plans.URL_RULES, links=(), **options):
    pages_df = make_dataframe(
        spark, [(None, url) for url in page_urls], "page_id bigint, url string"
    )
    input_df = with_extra_columns(
        pages_df, "host", "rule", "verdict", "node", "size", "_salt"
    )
    edges_df = make_dataframe(spark, links, "url string, target string")
    return classify_urls(input_df, build_rule_table(spark, rules), edges_df, **options)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_applies_longest_rule_matching_host_or_parent_domain(
    spark, max_broadcast_bytes
):
    rules = [*plans.URL_RULES, Rule("block", "TIE.org"), Rule("allow", "tie.org")]
    rules += [
        Rule("block", "any.org", None),
        Rule("block", None),
        Rule(None, "com"),
        rules[0],
    ]
    long_host = "a." * 100_000 + "net"
    long_path = "/de/" + "x/" * 100_000
    expected = [
        (
            "HTTP://A.Example.NET/en/x?q=/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://É.planet/\n", "É.planet", "/\n", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("x?u=http://org/fr/://net/", "org", "/fr/://net/", "org/fr/", "allow"),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/de/",
            "block",
        ),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
        ("http://tie.org/", "tie.org", "/", "tie.org/", "allow"),
        ("http://any.org", "any.org", "", "any.org", "block"),
        ("http://any.org", "any.org", "", "any.org", "block"),
        *((url, "", "", None, "allow") for url in (None, "", "a.net/", "://")),
    ]
    page_urls = [row[0] for row in expected]
    result_df = run_url_filter(
        spark, page_urls, rules, max_broadcast_bytes=max_broadcast_bytes
    )
    assert_same_rows(
        collect_rows(result_df.select("url", "host", "path", "rule", "verdict")),
        expected,
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(crowded_spark):
    chain = [f"http://hop.org/{i}" for i in range(8)]
    mirrors = [f"http://mirror{i}.org/" for i in range(150)]
    links = [
        *zip(chain, chain[1:]),
        (chain[-1], "//BAD.net/x#top"),
        (None, "/"),
        (chain[0], None),
    ]
    links += [
        (url, "https://hop.org/3") for url in [*mirrors, "http://example.net/en/"]
    ]
    links += [("http://free.org/a", "b"), ("http://free.org/b", "http://free.org/a")]
    expected = [
        (url, "block", 159, "bad.net/x") for url in chain + mirrors + mirrors[:1] * 99
    ]
    expected += [
        ("http://example.net/en/", "allow", 159, None),
        ("http://free.org/a", "allow", 1, None),
    ]
    expected += [("http://hop.org/3?page=2", "allow", 0, None)]
    result_df = run_url_filter(crowded_spark, [row[0] for row in expected], links=links)
    assert_same_rows(
        collect_rows(result_df.select("url", "verdict", "n_aliases", "blocked_alias")),
        expected,
    )


def test_url_resolution_matches_urljoin(spark):
    hrefs = [
        "g",
        "./g/",
        "/g?x",
        "//g/h",
        "?y",
        "../../../g#s",
        "..",
        "g/./h/../i",
        "ftp://z/",
    ]
    pairs = [
        (base, link) for base in ("http://a/b/c/d?q", "http://a") for link in hrefs
    ]
    expected = [
        (*pair, re.sub(r"^\w+", "", urldefrag(urljoin(*pair)).url)) for pair in pairs
    ]
    expected += [("http://a/", link, None) for link in ("", "#top", "mailto:x", None)]
    links = make_dataframe(
        spark, [row[:2] for row in expected], "base string, link string"
    )
    resolved_df = links.select("*", urls.resolve(col("base"), col("link")))
    assert_same_rows(collect_rows(resolved_df), expected)


def test_extracts_canonical_and_meta_refresh_links_from_html(spark):
    pages = {
        "plain": '<link rel="stylesheet" href="no"><link rel="canonical" href="/a?x&amp;y">',
        "turned": "<LINK HREF='b' REL=canonical>",
        "both": '<link rel=canonical href=c><meta content="0; URL=\'d\'" http-equiv="Refresh">',
        "inert": "<!-- <link rel=canonical href=no> --><script>'<link rel=canonical href=no>'",
        "other": '<meta http-equiv="refresh" content="30"><link rel="canonical-not" href="no">',
        "bare": "<link rel=canonical> href=no " + "<link " * 20_000,
        "null": None,
    }
    links = extract_declared_links(
        make_dataframe(spark, pages.items(), "url string, html string")
    )
    assert collect_rows(links) == [
        ("both", "c"),
        ("both", "d"),
        ("plain", "/a?x&y"),
        ("turned", "b"),
    ]


def test_empty_input_returns_no_rows_and_empty_rules_allow_all(spark):
    assert run_url_filter(spark, []).collect() == []
    assert [
        row.verdict for row in run_url_filter(spark, ["http://a.net/"], []).collect()
    ] == ["allow"]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="allow or block"):
        run_url_filter(spark, [], [Rule("deny", "net")])


def test_plan_matches_sql_definition_without_python_udfs(spark, sample_dir):
    result_df = plans.url_verdicts(spark, sample_dir)
    assert_matches_statement(result_df, sample_dir, load_sql_definition("url_verdicts"))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
