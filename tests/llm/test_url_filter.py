import pytest
from pyspark.sql.functions import col, length, lit

from lakeferry.llm import jobs
from lakeferry.llm.bloom_cascade import BloomCascade
from lakeferry.llm.url_filter import classify_urls
from tests.llm import corpus
from tests.support import assert_same_rows, create_dataframe

RULE_SCHEMA = "host string, path string, verdict string"

# Synthetic URLs, each with its expected host, path, rule and verdict.
URL_CASES = [
    (
        "https://A.Example.ORG/es/1?x=/en/",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/15#top",
        "example.org",
        "/en/15",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("http://bad.example.com/fr/1", "bad.example.com", "/fr/1", "com/fr/", "allow"),
    ("http://www.bad.example.com/en", "www.bad.example.com", "/en", None, "block"),
    ("http://bad.example.com:8080/en", "bad.example.com:8080", "/en", None, "block"),
    ("http://a@b@bad.example.com.:/", "a@b@bad.example.com.:", "/", None, "block"),
    ("http://bad.example.com./", "bad.example.com.", "/", None, "block"),
    (
        "http://bad.example.com@good.test/",
        "bad.example.com@good.test",
        "/",
        None,
        "allow",
    ),
    ("http://notbad.example.com/en", "notbad.example.com", "/en", None, "allow"),
    ("x://É.com/de/a\nb://c", "É.com", "/de/a\nb://c", "com/de/", "block"),
    (f"://{'a.' * 20_000}com/de/", f"{'a.' * 20_000}com", "/de/", "com/de/", "block"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def judged(spark, urls, rules, blocked_domains, **options):
    pages = corpus.with_conflicting_columns(
        create_dataframe(spark, "url string", zip(urls))
    )
    lookup_dfs = create_dataframe(spark, RULE_SCHEMA, rules), create_dataframe(
        spark, "host string", zip(blocked_domains)
    )
    return classify_urls(pages.withColumn("host", lit(1)), *lookup_dfs, **options)


@pytest.mark.parametrize("keys_per_cascade", [100, 3])
def test_applies_longest_matching_rule_with_blocklist_fallback(spark, keys_per_cascade):
    rules = [*jobs.URL_RULES, (None, "/", "block"), ("com", "/", "maybe")]
    urls = [case[0] for case in URL_CASES]
    blocked_domains = ["BAD.example.com", None, ""]
    result = judged(
        spark, urls, rules, blocked_domains, keys_per_cascade=keys_per_cascade
    )
    assert_same_rows(result.select("url", "host", "path", "rule", "verdict"), URL_CASES)
    corpus.assert_conflicting_columns_preserved(result)
    corpus.assert_no_python_udfs(result)
    assert "Join" not in result._jdf.queryExecution().executedPlan().toString()


def test_block_rule_wins_ties_and_empty_inputs_are_supported(spark):
    rules = [("a.test", None, "allow"), ("a.test", "", "block")]
    assert judged(spark, ["http://a.test"], rules, []).first()["verdict"] == "block"
    assert judged(spark, ["http://a.test"], [], []).first()["verdict"] == "allow"
    assert judged(spark, [], rules, ["b.test"]).count() == 0


def test_rule_does_not_match_across_host_path_boundary(spark):
    rules = [
        ("a.te", "st/", "block"),
        ("a.test/", "", "block"),
        ("b.test", "/", "block"),
    ]
    assert judged(spark, ["http://a.test/"], rules, []).first()["rule"] is None


def test_supports_thousands_of_distinct_rule_lengths(spark):
    rules = [("a.test", "/" + "é" * n, ("allow", "block")[n % 2]) for n in range(2000)]
    result = judged(
        spark, [f"http://a.test/{'é' * n}x" for n in (0, 7, 1500)], rules, []
    )
    expected = [(7, "allow"), (14, "block"), (1507, "allow")]
    assert_same_rows(result.select(length("rule"), "verdict"), expected)


def test_bloom_cascade_membership_is_exact_within_key_universe(spark):
    universe = spark.range(60_000).selectExpr("concat('k', id % 50000) AS key")
    included_keys = spark.range(0, 70_000, 7).selectExpr("concat('k', id) AS key")
    cascade = BloomCascade.build(included_keys, universe)
    assert len(cascade.levels) >= 3
    members = universe.filter(cascade.contains(col("key"))).distinct()
    assert_same_rows(members, [(f"k{i}",) for i in range(0, 50_000, 7)])
