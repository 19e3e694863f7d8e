"""Test URL rule matching and block propagation through aliases. The pages are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from edgewise.llm.queries import URL_RULE_MATCHES_SQL, url_verdicts
from edgewise.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tests.llm.support import (
    LONG_TEXT,
    PAGES_SCHEMA,
    assert_matches_sql,
    create_df,
    read_records,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

RULES = [
    Rule(BLOCK, "bad.test"),
    Rule(ALLOW, "bad.test", "/fine/"),
    Rule(ALLOW, "good.test"),
    Rule(BLOCK, "tie.test"),
    Rule(ALLOW, "tie.test"),
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "HTTP://WWW.Example.COM/en/x",
    "http://a.www.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com",
    "http://example.com?x=/en/",
    "http://example.com/EN/",
    "http://example.com:80/en/",
    "http://user@example.com/en/",
    "http://İ.É.net/fr/#a?b",
    "http://net/es/",
    "http://.net/es/",
    "x://a.org/r?u=http://a.net/es/",
    "http://a.net/es/\nnext",
]


def make_canonical_link_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_applies_rules_to_typical_and_edge_case_urls(spark, small_dir, tmp_path):
    urls = [
        *(page["url"] for page in read_records(small_dir, "pages")),
        *EDGE_CASE_URLS,
    ]
    corpus = write_corpus(
        tmp_path, pages=[*enumerate(urls), (0, urls[0]), (None, urls[1])]
    )
    result = url_verdicts(spark, corpus)
    assert_matches_sql(result, corpus, URL_RULE_MATCHES_SQL)
    block_rules = ("example.com/en/", "net/es/", "net/fr/")
    assert all(
        (verdict == BLOCK) == (rule in block_rules)
        for rule, verdict in rows(result["rule", "verdict"])
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, as_if_large):
    cases = [
        (
            "http://a.test/1",
            make_canonical_link_html("https://sub.bad.test/page#part"),
            BLOCK,
        ),
        ("https://A.test/1#same-address", None, BLOCK),
        (
            "http://a.test/dir/2",
            "<META HTTP-EQUIV=Refresh CONTENT='0; URL=../1'>",
            BLOCK,
        ),
        (
            "http://b.test/3",
            "<base href='//a.test/dir/'><link href=2 rel='alternate Canonical'>",
            BLOCK,
        ),
        ("http://c.test/?x=1&y=2", "pointed at by a blocked page", BLOCK),
        (
            "http://bad.test/4",
            LONG_TEXT + make_canonical_link_html("http://c.test?x=1&amp;y=2"),
            BLOCK,
        ),
        ("http://short.test/5", "redirected by the server", BLOCK),
        ("http://good.test/6", make_canonical_link_html("http://bad.test/4"), ALLOW),
        ("http://bad.test/fine/7", make_canonical_link_html("/4"), ALLOW),
        ("http://tie.test/", make_canonical_link_html("http://bad.test/"), ALLOW),
        ("http://c.test/?x=other", "", ALLOW),
        ("http://d.test/8", make_canonical_link_html("/9"), ALLOW),
        ("http://d.test/9", make_canonical_link_html("/8"), ALLOW),
        (
            "http://d.test/self",
            make_canonical_link_html("") + make_canonical_link_html("http://bad.test/"),
            ALLOW,
        ),
        (
            "http://e.test/",
            f"<!--{make_canonical_link_html('//bad.test')}--><script>{make_canonical_link_html('//bad.test')}</script>",
            ALLOW,
        ),
        (
            "http://f.test/",
            '<a rel="canonical" href="http://bad.test/">'
            + make_canonical_link_html("http://[broken"),
            ALLOW,
        ),
        (None, make_canonical_link_html("http://bad.test/"), ALLOW),
        ("no scheme", make_canonical_link_html("http://bad.test/"), ALLOW),
    ]
    cases += [
        (f"http://crowd.test/{i}", make_canonical_link_html("http://a.test/1"), BLOCK)
        for i in range(200)
    ]
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
    )
    redirects = spark.sql(
        "VALUES ('http://short.test/5', 'http://b.test/3'), (NULL, 'x') AS given(url, target)"
    )
    actual = sorted(
        classify_urls(with_conflicting_columns(pages), RULES, redirects).collect()
    )
    assert [(row.url, row.verdict) for row in actual] == [
        (url, verdict) for url, _, verdict in cases
    ]
    assert (actual[6].rule, actual[6].alias_group, actual[6].blocked_by) == (
        None,
        "a.test/1",
        "sub.bad.test/page",
    )
    assert (actual[7].rule, actual[7].blocked_by) == ("good.test", None)


def test_blocks_propagate_through_high_degree_hub_and_long_chain(spark, as_if_large):
    """Pages up to ID 10,000 link to one blocked page, those up to 10,999 form a chain to it, and the rest form pairs."""
    target_sql = """CASE WHEN id <= 10000 THEN 'http://bad.test/' WHEN id < 11000 THEN string(id - 1)
        ELSE string(id ^ 1) END"""
    pages = spark.range(30_000).selectExpr(
        "id AS page_id",
        "'http://a.test/' || id AS url",
        f"'<link rel=canonical href=\"' || {target_sql} || '\">' AS html",
    )
    by_verdict = classify_urls(pages, RULES).groupBy("verdict")
    summary_df = by_verdict.agg(
        F.max("page_id"), count("*"), count_distinct("alias_group")
    )
    assert rows(summary_df) == [
        (ALLOW, 29_999, 19_000, 9_500),
        (BLOCK, 10_999, 11_000, 1),
    ]


def test_rejects_rule_with_invalid_verdict():
    with pytest.raises(ValueError, match="verdict"):
        Rule("deny", "a.test")
