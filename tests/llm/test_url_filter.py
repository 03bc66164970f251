"""Test the Bloom filter cascade against exact set membership, and URL rules on synthetic URLs."""

import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, get_query_plan
from tests.llm.texts import table, with_conflicting_columns
from waybill.llm import queries
from waybill.llm.bloom_cascade import BloomCascade
from waybill.llm.url_filter import classify_urls

RULE_SCHEMA = "host string, path string, verdict string"
RULES = [
    *queries.URL_RULES,
    ("Both.Test", None, "allow"),
    ("both.test", "", "block"),
    ("ab.test", "/", "allow"),
    ("test", "/abc", "block"),
    (None, "/", "block"),
    ("com", "/", None),
]
LONG_PATH = "/en/" + "x" * 100_000
CASES = [
    ("https://a.b.net/x?y#z", "a.b.net", "/x", "net/", "block"),
    ("https://a.b.net/x?y#z", "a.b.net", "/x", "net/", "block"),
    (
        "http://WWW.Example.NET/en/1",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    (
        "http://example.net" + LONG_PATH,
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net?to=/en/", "example.net", "", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://É.org/fr/http://x.net/", "É.org", "/fr/http://x.net/", "org/fr/", "allow"),
    ("http://both.test", "both.test", "", "both.test", "block"),
    ("http://ab.test/abc", "ab.test", "/abc", "ab.test/", "allow"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_bloom_cascade_is_compact_and_exact_for_known_keys(spark):
    universe_df = spark.range(0, 40_000, numPartitions=2).selectExpr(
        "string(id) AS key"
    )
    cascade = BloomCascade.build(
        universe_df.filter("key LIKE '%7'"), universe_df.union(universe_df), 40_000
    )
    keys = [str(n) for n in range(40_000)]
    assert list(cascade.holds(pa.array(keys))) == [key.endswith("7") for key in keys]
    assert len(cascade.levels) > 2
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 4_000


@pytest.mark.parametrize("rules_per_pass", [100, 4])
def test_longest_matching_rule_takes_precedence(spark, rules_per_pass):
    pages_df = table(
        spark, [(case[0], "old") for case in CASES], "url string, host string"
    )
    pages_df = with_conflicting_columns(pages_df)
    classified_df = classify_urls(
        pages_df, table(spark, RULES, RULE_SCHEMA), rules_per_pass=rules_per_pass
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), CASES
    )
    assert set(classified_df.columns) == {*pages_df.columns, "path", "rule", "verdict"}
    assert "Join" not in get_query_plan(
        classified_df
    ) and "Exchange" not in get_query_plan(classified_df)


def test_empty_tables(spark):
    pages_df = table(spark, [("http://a.net/",)], "url string")
    rules_df = table(spark, RULES, RULE_SCHEMA)
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []
    classified_df = classify_urls(pages_df, rules_df.limit(0), default="block")
    assert_rows_equal(classified_df.select("rule", "verdict"), [(None, "block")])


def test_query_matches_reference_sql(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts_df, queries.URL_VERDICTS_SQL, sample_dir)
