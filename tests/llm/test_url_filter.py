"""Tests for URL rules against handwritten cases and plain string matching. All URLs are synthetic."""

import duckdb

from isotherm.llm import recipe
from isotherm.llm.sql import URL_VERDICTS
from isotherm.llm.url_filter import apply_url_rules
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    table,
    with_clashing_columns,
)

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
CASES = [
    (
        "https://WWW.Example.ORG/es/1?x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/1315",
        "example.org",
        "/en/1315",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://example.org?to=/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("http://example.org.test/es/", "example.org.test", "/es/", None, "allow"),
    (
        "x://É.com/de/\nhttp://a.org/",
        "É.com",
        "/de/\nhttp://a.org/",
        "com/de/",
        "block",
    ),
    ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
    (
        f"http://{'a.' * 5_000}com/de/{'b/' * 5_000}",
        f"{'a.' * 5_000}com",
        f"/de/{'b/' * 5_000}",
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(i, *case) for i, case in enumerate(CASES)] + [
        (0, *CASES[0]),
        (None, *CASES[1]),
        (0, *CASES[2]),
    ]
    result_df = apply_url_rules(
        with_clashing_columns(table(spark, PAGES, rows)), recipe.build_url_rules(spark)
    )
    assert_same_rows(
        result_df.select("page_id", "url", "host", "path", "rule", "verdict"), rows
    )
    assert_extra_columns_preserved(result_df.collect(), "host", "rule")


def test_hash_prefix_collisions_and_host_skew_do_not_affect_verdicts(spark, scaled_out):
    rules = [(f"site{i}.test", "/", "block") for i in range(0, 2_000, 2)]
    rules += [
        ("SITE0.test", "/", "allow"),
        ("test", None, "allow"),
        (None, "/", "block"),
        ("test", "/", None),
    ]
    hosts = [*range(1_000), *[0] * 600]
    pages_df = table(
        spark, PAGES, enumerate(f"https://site{host}.test/page" for host in hosts)
    )
    result_df = apply_url_rules(
        pages_df, table(spark, RULES, rules), default="block", prefix_bytes=1
    )
    assert_same_rows(
        result_df.select("page_id", "verdict"),
        enumerate("allow" if host % 2 else "block" for host in hosts),
    )


def test_empty_pages_return_no_rows_and_empty_rules_use_default(spark):
    assert apply_url_rules(
        table(spark, PAGES, []), recipe.build_url_rules(spark)
    ).isEmpty()
    result_df = apply_url_rules(
        table(spark, PAGES, [(1, "http://a.org/")]),
        table(spark, RULES, []),
        default="block",
    )
    assert_same_rows(result_df.select("rule", "verdict"), [(None, "block")])
