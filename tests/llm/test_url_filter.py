"""Tests for the Bloom filter cascade and URL rules against sets and SQL, using synthetic URLs."""

import random

import pytest
from pyspark.sql import functions as F

from monthwise.llm import queries, queries_sql
from monthwise.llm.bloom_cascade import build_cascade
from monthwise.llm.url_filter import filter_urls
from monthwise.sources.tables import literal_table
from tests.llm.corpus import assert_no_python_udfs, connect_database, documents
from tests.support import assert_matches_sql, physical_plan, rows

PAGES = "page_id bigint, url string, Host int"
RULES = "action string, host string, path string"


def run_url_filter(spark, urls, rules, **options):
    pages_df = documents(spark, [(n, url, 0) for n, url in enumerate(urls)], PAGES)
    return filter_urls(pages_df, literal_table(spark, rules, RULES), **options)


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(60_000).withColumn("key", F.col("id").cast("string"))
    cascade = build_cascade(universe_df.filter("id % 20 = 0"), universe_df)
    key = F.col("key")
    assert (
        len(cascade.levels) > 2
        and universe_df.filter(cascade.levels[0].admits(key)).count() > 3000
    )
    assert rows(universe_df.filter(cascade.contains(key)), "id") == [
        (n * 20,) for n in range(3000)
    ]
    assert sum(64 * len(level.words) for level in cascade.levels) < 16 * 3000
    with pytest.raises(ValueError, match="max_bits"):
        build_cascade(universe_df, universe_df, max_bits=1000)


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    long_path = "/en/" + "é" * 100_000
    cases = [
        (
            "HTTP://WWW.Example.COM/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        (
            f"x://a.example.com{long_path}",
            "a.example.com",
            long_path,
            "example.com/en/",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com?x=/en/", "example.com", "", None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None),
        ("://É\n.net/fr/a://b\n", "É\n.net", "/fr/a://b\n", "net/fr/"),
        *[(url, "", "", None) for url in (None, None, "", "example.com/en/")],
    ]
    result_df = run_url_filter(spark, [case[0] for case in cases], queries.URL_RULES)
    assert [
        row[1:] for row in rows(result_df, "page_id", "url", "host", "path", "rule")
    ] == cases
    assert rows(result_df.filter("verdict = 'block'"), "page_id") == [(1,), (6,)]
    assert "Join" not in physical_plan(result_df) and "Exchange" not in physical_plan(
        result_df
    )
    assert_no_python_udfs(result_df)


def test_large_rule_set_with_ties_matches_linear_scan(spark):
    rng = random.Random(6)

    def random_host(num_labels):
        return ".".join(rng.choices(["a", "b", "ab", "cd", "e", "fgh"], k=num_labels))

    def random_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    actions = ("allow", "block")
    rules = [
        (rng.choice(actions), random_host(rng.randrange(2, 5)), random_path())
        for _ in range(1500)
    ]
    url_parts = [(random_host(rng.randrange(1, 6)), random_path()) for _ in range(1500)]

    def reference_verdict(host, path):
        matches = [
            (len(suffix + prefix), action, suffix + prefix)
            for action, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return max(matches, default=(0, "block", None))[1:]

    urls = [f"https://{host}{path}" for host, path in url_parts]
    result_df = run_url_filter(
        spark, urls, [*rules, ("allow", None, None)], default="block"
    )
    expected = [(n, *reference_verdict(*parts)) for n, parts in enumerate(url_parts)]
    assert rows(result_df, "page_id", "verdict", "rule") == expected


def test_handles_empty_tables_and_rejects_malformed_rules(spark):
    assert run_url_filter(spark, [], queries.URL_RULES).count() == 0
    assert rows(run_url_filter(spark, ["http://a.com/"], []), "rule", "verdict") == [
        (None, "allow")
    ]
    with pytest.raises(Exception, match="not a URL rule"):
        run_url_filter(spark, [], [("deny", "com", "/")])


def test_url_verdicts_query_matches_sql(spark, sample):
    result_df = queries.url_verdicts(spark, sample)
    assert_matches_sql(result_df, queries_sql.URL_VERDICTS, connect_database(sample))
