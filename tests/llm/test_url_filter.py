"""Tests for URL filtering: parsing, rule precedence, hash collisions and edge-case rows."""

import random

import pytest

from framelens.llm import queries, url_filter
from framelens.llm.definitions import URL_VERDICTS_SQL
from framelens.llm.url_filter import UrlFilter
from framelens.runtime import create_local_df
from tests.support import assert_same_table, rows, run_duckdb_sql

RULES_SCHEMA = "host string, path string, verdict string"


def judge(spark, rules, urls, **options):
    pages = create_local_df(spark, enumerate(urls), "page_id bigint, url string")
    verdicts_df = UrlFilter.build(
        create_local_df(spark, rules, RULES_SCHEMA), **options
    ).judge(pages)
    return [row[1:] for row in rows(verdicts_df.drop("url"))]


def test_parses_urls_and_returns_expected_verdicts(spark):
    expected = {
        "http://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://É.org/fr/\nx://a.net/": (
            "É.org",
            "/fr/\nx://a.net/",
            "org/fr/",
            "allow",
        ),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "://net/" + "x" * 200_000: ("net", "/" + "x" * 200_000, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judge(spark, queries.URL_RULES, expected) == list(expected.values())


@pytest.mark.parametrize("options", [{}, {"digest_bits": 3, "shard_bytes": 500}])
def test_rule_lookup_matches_linear_search_despite_hash_collisions(spark, options):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xé/", k=rng.randint(0, 3)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    urls = [generate_host_and_path() for _ in range(500)]
    expected = []
    for host, path in urls:
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected.append((host, path, rule, verdict))
    assert (
        judge(spark, rules, [f"http://{h}{p}" for h, p in urls], **options) == expected
    )


def test_invalid_rules_never_match_and_null_path_matches_any_path(spark):
    invalid_rules = [
        (None, "/", "block"),
        ("a", "/", None),
        ("a", "x", "block"),
        ("", "", "block"),
    ]
    urls = ["http://a/x", None]
    assert [row[2] for row in judge(spark, invalid_rules, urls)] == [None, None]
    assert [row[2] for row in judge(spark, [("A", None, "block")], urls)] == ["a", None]


def test_handles_empty_input_duplicate_rows_and_column_name_collisions(spark):
    assert judge(spark, queries.URL_RULES, []) == []
    pages = create_local_df(
        spark, [("x://a.net/", 1, 2)] * 2, "url string, rule int, digest int"
    )
    verdicts_df = UrlFilter.build(
        create_local_df(spark, queries.URL_RULES, RULES_SCHEMA)
    ).judge(pages)
    assert (
        rows(verdicts_df.select("rule", "digest", "verdict"))
        == [("net/", 2, "block")] * 2
    )


def test_index_exceeding_executor_size_limit_raises(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_INDEX_BYTES", 10)
    with pytest.raises(ValueError, match="more than 10 bytes"):
        judge(spark, queries.URL_RULES, [])


@pytest.mark.parametrize("tables", ["data_dir", "holed_dir"])
def test_query_matches_reference_sql(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert_same_table(
        queries.url_verdicts(spark, input_dir),
        run_duckdb_sql(URL_VERDICTS_SQL, input_dir),
    )
