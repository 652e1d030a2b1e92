"""Tests for fuel-card checks, using dense transaction bursts and brute-force references."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, count, count_distinct, trunc

from forecourt.cards import behaviour, queries, sql, usage
from forecourt.cards.reuse import card_reuse_across_stations
from forecourt.sources.tables import read_table, table_path
from tests.building import at, day, table
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def bursts(spark, tmp_path_factory):
    """Return a data directory with a few cards used around midnight and many tied timestamps."""
    rng = random.Random(2)

    def generate_transaction():
        offset = timedelta(
            minutes=5 * rng.randrange(90), microseconds=rng.choice([0, 0, 1])
        )
        return {
            "pan": rng.choice(["HOT"] * 8 + ["CARD-1", "CARD-2", "", None]),
            "created_at": at("2025-05-02 20:00") + offset,
            "service_station_id": rng.choice([1, 1, 1, 2, 3, -4, None]),
            "amount": rng.choice([-100, 0, 2550, 99_999, None]),
            "company_id": rng.choice([1, 2, None]),
        }

    rows = [generate_transaction() for _ in range(900)]
    out_dir = str(tmp_path_factory.mktemp("bursts"))
    card_df = table(spark, "card_transaction", *rows, *rows[:50], {"created_at": None})
    card_df.write.parquet(table_path(out_dir, "card_transaction"))
    return out_dir


def test_features_use_only_strictly_earlier_sales(spark):
    timestamps = ["2025-05-02 23:30", "2025-05-03 01:00", "2025-05-03 01:00"]
    card_df = table(
        spark, "card_transaction", created_at=timestamps, amount=[1000, 2000, 6000]
    )
    expected = [
        (10, 0, 1, None, None, 0),
        (20, 1, 2, 10, 1.5, 1),
        (60, 1, 2, 10, 1.5, 1),
    ]
    features_df = behaviour.fuel_card_features(card_df)
    assert_rows_equal(features_df.drop("pan", "created_at", "company_id"), expected)


@pytest.mark.parametrize(
    "hot_rows", [0, 200, 10_000], ids=["all hot", "one hot", "none hot"]
)
def test_features_are_independent_of_hot_key_threshold(spark, bursts, hot_rows):
    features_df = behaviour.fuel_card_features(
        read_table(spark, bursts, "card_transaction"), hot_rows
    )
    assert assert_matches_sql(features_df, sql.FUEL_CARD_FEATURES_SQL, bursts) > 600


def test_alert_requires_two_triggered_rules(spark):
    card_df = table(
        spark,
        "card_transaction",
        {"created_at": "2025-01-01 08:00", "amount": 50_000},
        {"created_at": "2025-01-01 09:00", "amount": 50_001, "company_id": None},
        {"created_at": "2025-04-01 09:00", "amount": 90_000},
    )
    features_df = behaviour.fuel_card_features(card_df)
    expected = [
        (
            "CARD-1",
            day("2025-01-01"),
            None,
            None,
            1,
            500.01,
            0.16,
            at("2025-01-01 09:00"),
        )
    ]
    assert_rows_equal(
        behaviour.fuel_card_risk_alerts(features_df, table(spark, "company", {})),
        expected,
    )


def test_reuse_lookback_is_exactly_ten_minutes(spark):
    timestamps = ["2025-05-05 09:55", "2025-05-05 10:05", "2025-05-05 10:15:00.000001"]
    card_df = table(
        spark, "card_transaction", created_at=timestamps, service_station_id=[1, 2, 3]
    )
    expected = [("CARD-1", at(timestamps[1]), 2, 1, 1, at(timestamps[0]), 1)]
    assert_rows_equal(card_reuse_across_stations(card_df), expected)


def test_reuse_in_dense_bursts_matches_brute_force(spark, bursts):
    reuse_df = queries.card_reuse_across_stations(spark, bursts)
    assert (
        assert_matches_sql(reuse_df, sql.CARD_REUSE_ACROSS_STATIONS_SQL, bursts) > 300
    )


def test_links_holders_transitively_and_counts_unshared_cards(spark):
    holder_cards = [
        (5, "a"),
        (3, "a"),
        (3, "b"),
        (9, "b"),
        (9, "b"),
        (9, "own"),
        (7, "alone"),
    ]
    holder_cards += [(7, None), (5, None), (None, "alone")]
    rows = [{"customer_id": holder, "pan": pan} for holder, pan in holder_cards]
    card_df = table(
        spark, "card_transaction", *rows, {"customer_id": 7, "pan": "a", "deleted": 1}
    )
    assert_rows_equal(
        usage.linked_card_holders(card_df), [(holder, 3, 3, 3) for holder in (3, 5, 9)]
    )


def test_no_holders_are_linked_without_shared_cards(spark):
    assert_rows_equal(
        usage.linked_card_holders(table(spark, "card_transaction", {})), []
    )


def assert_close_to_exact_counts(estimates, debits_df):
    exact_df = debits_df.cube("service_station_id", trunc("created_at", "MM")).agg(
        count("*"), count_distinct("pan")
    )
    exact_counts = {
        (station, month): counts for station, month, *counts in exact_df.collect()
    }
    assert len(estimates) == len(exact_counts)
    for level, station, month, transactions, cards in estimates:
        dimensions = ["station"] * (station is not None) + ["month"] * (
            month is not None
        )
        assert level == ("_".join(dimensions) or "all")
        assert exact_counts[station, month] == [
            transactions,
            pytest.approx(cards, rel=0.04),
        ]


def test_card_estimates_count_only_complete_debits(spark, data_dir):
    debits_df = read_table(spark, data_dir, "card_transaction").filter(
        "deleted = 0 AND debit_txn = 1"
    )
    complete_df = debits_df["pan", "created_at", "service_station_id"].dropna()
    assert_close_to_exact_counts(
        queries.approx_active_cards(spark, data_dir).collect(), complete_df
    )


def test_card_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    card_df = spark.range(120_000).selectExpr(
        "0 AS deleted",
        "1 AS debit_txn",
        "if(id < 5, 2, 1) AS service_station_id",
        "make_timestamp_ntz(2025, 1 + id % 3, 1, 0, 0, 0) AS created_at",
        "if(id = 0, '', string(id % 70001)) AS pan",
    )
    estimates = usage.approx_active_cards(card_df).collect()
    assert_close_to_exact_counts(estimates, card_df)
    doubled_df = usage.approx_active_cards(card_df.union(card_df).repartition(5))
    assert_rows_equal(
        doubled_df.withColumn("transactions", col("transactions") / 2), estimates
    )
