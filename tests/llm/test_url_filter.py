"""Tests for URL filtering. All URLs are synthetic."""

from pyspark.sql.functions import col, xxhash64

from starloft.llm.bloom import BloomFilter, probe_bloom_filter
from starloft.llm.corpus import read_corpus
from starloft.llm.queries import classify_pages
from starloft.llm.url_filter import Rule, classify_urls
from starloft.sources.literals import create_literal_df
from tests.compare import assert_matches_sql, assert_rows_equal, library_sql
from tests.llm.texts import (
    assert_extra_columns_preserved,
    with_extra_columns,
    write_corpus,
)


def make_urls_df(spark, *urls):
    return create_literal_df(spark, [(url,) for url in urls], "url string")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_in_spark_and_numpy(
    spark,
):
    keys_df = spark.range(20_000).select("id", xxhash64("id").alias("key"))
    bloom = BloomFilter.of(keys_df.where("id < 2000"), col("key"), bits_per_key=10)
    marked_pdf = bloom.mark(keys_df, col("key"), "passed").orderBy("id").toPandas()
    assert marked_pdf.passed[:2000].all() and 0 < marked_pdf.passed[2000:].mean() < 0.03
    assert list(
        probe_bloom_filter(bloom.to_array(), marked_pdf.key.to_numpy())
    ) == list(marked_pdf.id[marked_pdf.passed])


def test_exact_join_removes_false_positives_and_handles_skewed_url(skewed_spark):
    pages_df = skewed_spark.range(900).selectExpr(
        "id", "'http://site.test/' || if(id % 3 = 0, 0, id) AS url"
    )
    classified_df = classify_urls(
        pages_df, pages_df.where("id < 300"), max_filter_bytes=32
    )
    expected = [(n, "block" if n < 300 or n % 3 == 0 else "allow") for n in range(900)]
    assert_rows_equal(classified_df.select("id", "verdict"), expected)


def test_blocks_variants_of_blocklisted_url_unless_rule_overrides(spark):
    blocklist_df = make_urls_df(
        spark,
        *["http://bad.test/a/b?x=1&y=2"] * 2,
        "http://bad.test/ok/1",
        None,
        "",
        "http://www./",
    )
    expected = [
        ("HTTPS://user@WWW.Bad.Test:443//a/b/?y=2&utm_source=feed&x=1#top", "block"),
        *[("http://bad.test/a/b?x=1&y=2", "block")] * 2,
        *[
            (url, "allow")
            for url in (
                "http://bad.test/A/b?x=1&y=2",
                "http://bad.test/a/b?x=1",
                "http://bad.test/ok/1",
            )
        ],
        *[
            (url, "allow")
            for url in (
                None,
                "",
                "bad.test/a/b?x=1&y=2",
                "http://bad.test/" + "a/" * 50_000,
            )
        ],
        ("http://sub.worse.test/", "block"),
    ]
    rules = [
        Rule("allow", "bad.test", "/ok/"),
        Rule("block", "worse.test"),
        Rule("allow", "worse.test"),
    ]
    pages_df = with_extra_columns(
        make_urls_df(spark, *[url for url, _ in expected]),
        "query",
        "possible",
        "_block",
        "host",
        "listed",
    )
    classified_rows = classify_urls(
        pages_df, with_extra_columns(blocklist_df, "host"), rules
    ).collect()
    assert_extra_columns_preserved(classified_rows, "query", "possible", "_block")
    assert_rows_equal([(row.url, row.verdict) for row in classified_rows], expected)


def test_handles_empty_blocklist_and_empty_pages(spark):
    assert (
        classify_urls(make_urls_df(spark, "http://a.test/"), make_urls_df(spark))
        .first()
        .verdict
        == "allow"
    )
    assert classify_urls(
        make_urls_df(spark), make_urls_df(spark, "http://a.test/")
    ).isEmpty()


def test_hosts_paths_and_rules_match_reference_sql(spark, tmp_path):
    hosts = [
        "com",
        "Example.COM",
        "www.example.com",
        "a.www.example.com",
        "notexample.com",
        "É.net",
        "x.net:80",
        "",
    ]
    suffixes = [
        "",
        "/",
        "/en",
        "/en/1",
        "/EN/",
        "/es/?a=/fr/",
        "?/en/",
        "#/en/",
        "/fr/\n#x",
        "/go?to=http://x.net/es/",
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "://com/",
        *[f"http://{host}{suffix}" for host in hosts for suffix in suffixes],
    ]
    data_dir = write_corpus(tmp_path, pages=enumerate(urls))
    classified_df = classify_pages(
        read_corpus(spark, data_dir, "pages"), make_urls_df(spark)
    )
    assert_matches_sql(
        classified_df.select("page_id", "host", "path", "rule"),
        data_dir,
        library_sql("url_rules"),
    )
    blocking_rules = {
        row.rule for row in classified_df.where("verdict = 'block'").collect()
    }
    assert blocking_rules == {"example.com/en/", "net/es/", "net/fr/"}
