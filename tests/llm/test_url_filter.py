"""Tests for URL filter rules and the digest array that indexes them. All URLs are fictitious."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, format_string, lit

from forecourt.llm.digest_array import DigestArray, probe
from forecourt.llm.url_filter import build_rule_index, apply_url_rules
from forecourt.session import create_local_dataframe, session_settings
from tests.llm.corpus import collect_by_id, physical_plan, with_conflicting_columns

RULES = [
    ("org", "/", "allow"),
    ("Example.ORG", "/es/", "block"),
    ("a.example.org", "/e", "allow"),
    ("example.org", "/es/niño", "allow"),
    ("spam.test", None, "block"),
    ("both.test", "/", "allow"),
    ("both.test", "/", "block"),
    (None, "/", "block"),
    ("net", "/", None),
]
CASES = {
    "https://WWW.Example.org/es/1?x#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org/es/niños": (
        "example.org",
        "/es/niños",
        "example.org/es/niño",
        "allow",
    ),
    "http://a.example.org/es/": ("a.example.org", "/es/", "a.example.org/e", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?to=/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://É.spam.test": ("É.spam.test", "", "spam.test", "block"),
    "://both.test/a://b\nc": ("both.test", "/a://b\nc", "both.test/", "block"),
    "http://example.net/": ("example.net", "/", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"x://{'a.' * 200_000}org/": ("a." * 200_000 + "org", "/", "org/", "allow"),
}


def build_rules_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "host string, path string, verdict string"
    )


def pages(spark, urls):
    return create_local_dataframe(spark, enumerate(urls), "page_id long, url string")


def test_applies_longest_matching_rule_without_shuffle(spark):
    pages_df = with_conflicting_columns(
        pages(spark, [*CASES, *CASES]), "host", "PATH", "rule", "verdict"
    )
    result_df = apply_url_rules(
        pages_df,
        build_rule_index(
            with_conflicting_columns(build_rules_df(spark, RULES * 2), "key", "value")
        ),
    )
    expected = dict(enumerate([*CASES.values()] * 2))
    assert collect_by_id(result_df, "host", "path", "rule", "verdict") == expected
    assert "Exchange" not in physical_plan(result_df)


def test_empty_rule_set_uses_default_verdict(spark):
    index = build_rule_index(build_rules_df(spark, []))
    result_df = apply_url_rules(
        pages(spark, ["http://example.org/"]), index, default="block"
    )
    assert collect_by_id(result_df, "rule", "verdict") == {0: (None, "block")}
    assert apply_url_rules(pages(spark, []), index).collect() == []


def test_large_blocklist_matches_urls_and_enforces_size_limit(spark):
    host = concat(lit("h"), "id", lit(".test"))
    blocklist_df = spark.range(0, 120_000, 2).select(
        host.alias("host"), lit("/").alias("path"), lit("block").alias("verdict")
    )
    urls_df = spark.range(0, 120_000, 7).withColumn(
        "url", format_string("http://www.%s/x", host)
    )
    verdicts = collect_by_id(
        apply_url_rules(urls_df, build_rule_index(blocklist_df)), "verdict"
    )
    assert verdicts == {i: "allow" if i % 2 else "block" for i in range(0, 120_000, 7)}
    with pytest.raises(ValueError, match="max_bytes"):
        build_rule_index(blocklist_df, max_bytes=1000)


def test_builds_one_segment_per_partition_without_collecting_entries(
    spark, monkeypatch
):
    entries_df = spark.range(5000).selectExpr(
        "concat('ké', id) as key", "string(id) as value"
    )
    monkeypatch.setattr(
        type(entries_df), "toLocalIterator", lambda *_: pytest.fail("entries collected")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        index = DigestArray.build(entries_df)
    bounds = sorted((segment.lowest, segment.highest) for segment in index.segments)
    assert len(bounds) > 1 and all(prev[1] < curr[0] for prev, curr in pairwise(bounds))
    assert index.get([f"ké{i}" for i in range(6000)]) == {
        f"ké{i}": str(i) for i in range(5000)
    }


def test_probe_resolves_hash_collisions():
    strings = pa.array(["a", "1", "b", "2", "c", "3", "d", "4"])
    actual = probe(
        np.array([-5, 7, 7, 7]), strings, list("dbxaz"), np.array([7, 7, 7, -5, 9])
    )
    assert actual.to_pylist() == ["4", "2", None, "1", None]
