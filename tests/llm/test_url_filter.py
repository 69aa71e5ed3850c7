import pytest
from pyspark.sql.functions import col

from knotwork.llm import url_filter
from knotwork.llm.url_filter import (
    ALLOW,
    BLOCK,
    Blocklist,
    UrlRule,
    canonical_url,
    filter_urls,
)
from knotwork.sources.tables import literal_table
from tests.llm.support import (
    assert_native_plan,
    physical_plan,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal


def create_urls_df(spark, urls):
    """Create a DataFrame with a single `url` column. All URLs in these tests are synthetic."""
    return literal_table(spark, [(url,) for url in urls], "url string")


def test_equivalent_urls_normalize_to_same_canonical_url(spark):
    url_variants = {
        "a.test": [
            "http://a.test",
            " HTTPS://user@WWW.A.Test.:443/ ",
            "http://a.test:80//index.html?utm_source=x#top",
        ],
        "a.test/P?x=1&y=2": [
            "http://a.test/P/?y=2&x=1",
            "http://a.test/P?x=1&gclid=9&&y=2",
        ],
        "a.test:8080/p": ["http://a.test:8080/p"],
        None: [None, "", "a.test/p", "file:///etc"],
    }
    expected = [
        (url, canonical) for canonical, urls in url_variants.items() for url in urls
    ]
    assert_rows_equal(
        create_urls_df(spark, dict(expected)).select("url", canonical_url(col("url"))),
        expected,
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    rules = [
        UrlRule(ALLOW, "org"),
        UrlRule(BLOCK, "a.org", "/es/"),
        UrlRule(ALLOW, "x.a.org", "/es/1"),
    ]
    expected = [
        ("http://A.org/es/1?q#f", "a.org", "/es/1", "a.org/es/", BLOCK),
        ("http://x.a.org/es/12", "x.a.org", "/es/12", "x.a.org/es/1", ALLOW),
        ("http://xa.org/es/", "xa.org", "/es/", "org/", ALLOW),
        ("http://a.org/ES/", "a.org", "/ES/", "org/", ALLOW),
        ("http://a.org?/es/", "a.org", "", None, ALLOW),
        ("http://listed.org/", "listed.org", "/", "org/", ALLOW),
        ("https://listed.net/a/", "listed.net", "/a/", None, BLOCK),
        ("https://listed.net/a/", "listed.net", "/a/", None, BLOCK),
        (
            "x://É.borg/a\nb://c" + "d" * 100_000,
            "É.borg",
            "/a\nb://c" + "d" * 100_000,
            None,
            ALLOW,
        ),
        *((url, "", "", None, ALLOW) for url in (None, "", "a.org/es/")),
    ]
    blocklist = Blocklist.of(
        create_urls_df(
            spark,
            ["http://listed.org", "http://listed.net/a", None, "", "a.org/es/"] * 2,
        )
    )
    pages_df = with_conflicting_columns(
        create_urls_df(spark, [row[0] for row in expected]),
        "host",
        "listed",
        "block",
        "words",
    )
    verdicts_df = filter_urls(pages_df, blocklist, rules).select(
        "url", "host", "path", "rule", "verdict", "block"
    )
    assert_rows_equal(verdicts_df, [(*row, "extra") for row in expected])


@pytest.mark.parametrize(
    "urls_per_block, false_positives", [(32, (0, 50)), (200, (5000, 18_000))]
)
def test_exact_join_removes_all_false_positives(spark, urls_per_block, false_positives):
    pages_df = spark.range(20_000).selectExpr(
        "id", "'http://a.test/' || id AS url", "'a.test/' || id AS canonical_url"
    )
    blocklist = Blocklist.of(pages_df.filter("id % 10 = 0"), urls_per_block)
    min_false_positives, max_false_positives = false_positives
    assert (
        min_false_positives
        <= blocklist.screen(pages_df).filter("listed").count() - 2000
        <= max_false_positives
    )
    verdicts_df = filter_urls(pages_df, blocklist)
    assert_rows_equal(
        verdicts_df.groupBy("verdict", col("id") % 10 == 0).count(),
        [(BLOCK, True, 2000), (ALLOW, False, 18_000)],
    )
    assert_native_plan(verdicts_df)
    assert "ShuffledHashJoin" in physical_plan(verdicts_df)


def test_oversized_blocklist_avoids_broadcast_and_shuffled_hash_joins(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(url_filter, "BROADCAST_BLOCKS", 2)
    monkeypatch.setattr(url_filter, "HASH_TABLE_BYTES", 100)
    pages_df = spark.range(1000).selectExpr("id", "'http://a.test/' || id AS url")
    verdicts_df = filter_urls(pages_df, Blocklist.of(pages_df.filter("id < 300")))
    assert "HashJoin" not in physical_plan(verdicts_df)
    assert_rows_equal(
        verdicts_df.groupBy("verdict").count(), [(BLOCK, 300), (ALLOW, 700)]
    )


def test_empty_blocklist_blocks_nothing_and_empty_input_returns_no_rows(spark):
    empty_blocklist = Blocklist.of(create_urls_df(spark, []))
    assert (
        filter_urls(create_urls_df(spark, ["http://a.test"]), empty_blocklist)
        .first()
        .verdict
        == ALLOW
    )
    assert filter_urls(create_urls_df(spark, []), empty_blocklist).collect() == []
