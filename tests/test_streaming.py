"""Tests for streaming queries: restarts between batches, late and duplicate rows, and failure recovery."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from forecourt.fraud.models import save_model, train_on_all
from forecourt.fraud.scoring import score_new_payments
from forecourt.session import session_settings
from forecourt.sources import stored_table
from forecourt.sources.stored_table import StoredTable
from forecourt.sources.tables import read_table, table_path
from forecourt.streaming.feeds import StreamSink, read_feed
from forecourt.streaming.fraud import start_card_velocity
from forecourt.streaming.queries import run_stream
from forecourt.streaming.sales import start_company_fuel, start_coupon_redemptions
from tests.building import AS_OF, at, collect_sorted_column, day, table
from tests.comparing import assert_rows_equal

MAY_5 = day("2025-05-05")


class StreamHarness:
    """Write input files to a source directory and run streaming queries against it."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.data_dir = str(base_dir / "in")
        self.out_dir = str(base_dir / "out")

    def deliver(self, table_name, *rows):
        writer = table(self.spark, table_name, *rows).coalesce(1).write
        writer.parquet(table_path(self.data_dir, table_name), mode="append")

    def run(self, stream_name, until=AS_OF, **options):
        return run_stream(
            self.spark, stream_name, self.data_dir, self.out_dir, until=until, **options
        )

    def fail_after_writing(self, stream_name):
        """Write a micro-batch to the sink table, then fail before Spark commits it to the checkpoint."""
        original_merge = StoredTable.merge

        def merge_then_fail(*args):
            original_merge(*args)
            raise RuntimeError("power cut")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(StoredTable, "merge", merge_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                self.run(stream_name)


@pytest.fixture
def feeds(spark, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamHarness(spark, tmp_path)


def test_channel_totals_are_idempotent_on_batch_replay(feeds):
    feeds.deliver("coupon_transaction")
    feeds.deliver("card_transaction", {})
    feeds.deliver("cash_sale", {"litres": None}, {"transacted_at": "2025-06-01"})
    feeds.deliver("swipe_transaction", {"litres": 250})
    feeds.fail_after_writing("channel_litres")
    feeds.deliver("card_transaction", {}, {"created_at": "2024-09-09"})
    expected = [
        (MAY_5, "Card", 40, 60),
        (MAY_5, "Cash", 0, 30),
        (MAY_5, "Swipe", 2.5, 30),
    ]
    assert_rows_equal(
        feeds.run("channel_litres"), [*expected, (day("2024-09-09"), "Card", 20, 30)]
    )


def test_redemptions_are_deduplicated_regardless_of_lateness(feeds):
    old_row = {
        "created_at": "2020-01-01 10:59:59",
        "service_station_id": None,
        "product": None,
    }
    feeds.deliver(
        "coupon_transaction",
        old_row,
        old_row,
        {"created_at": "2031-01-01"},
        {"deleted": 1},
    )
    hour = at("2020-01-01 10:00")
    future_totals = (at("2031-01-01"), 1, 1, 1, 0, 20)

    def run_hourly_report():
        return feeds.run("coupon_redemptions").drop("exact_litres")

    assert_rows_equal(run_hourly_report(), [(hour, None, 1, 1, 0, 20), future_totals])
    feeds.deliver(
        "coupon_transaction", old_row, old_row | {"response_description": None}
    )
    feeds.fail_after_writing("coupon_redemptions")
    feeds.deliver("coupon_transaction", old_row | {"response_description": None})
    assert_rows_equal(run_hourly_report(), [(hour, None, 2, 1, 1, 20), future_totals])


@pytest.mark.parametrize(
    ("source", "start"),
    [
        ("card_transaction", start_card_velocity),
        ("coupon_transaction", start_coupon_redemptions),
    ],
)
def test_batch_reads_do_not_grow_with_data_from_other_days(
    feeds, monkeypatch, source, start
):
    original_read_partitions = stored_table.read_partitions
    read_row_counts = []

    def spy_read_partitions(*args):
        read_row_counts.append(original_read_partitions(*args).count())
        return original_read_partitions(*args)

    def measure_batch(*event_times):
        feeds.deliver(
            source, *({"created_at": f"2025-05-{time}"} for time in event_times)
        )
        query = start(
            read_feed(feeds.spark, feeds.data_dir, source), StreamSink(feeds.out_dir)
        )
        query.awaitTermination()
        (state,) = query.lastProgress.stateOperators
        lookups = state.customMetrics["rocksdbGetCount"]
        return (
            query.lastProgress.numInputRows,
            lookups,
            state.numRowsUpdated,
            read_row_counts[-1],
        )

    monkeypatch.setattr(stored_table, "read_partitions", spy_read_partitions)
    measure_batch(*(f"05 10:{minute}" for minute in range(10, 30)))
    baseline_metrics = measure_batch("05 10:40")
    measure_batch(
        *(
            f"{other_day} {hour}:00"
            for other_day in range(10, 31)
            for hour in range(10, 23)
        )
    )
    assert measure_batch("05 10:50") == baseline_metrics


def test_days_without_until_raises_before_writing_output(feeds, tmp_path):
    with pytest.raises(ValueError, match="until must be given"):
        feeds.run("company_fuel", until=None, days=300)
    assert not (tmp_path / "out").exists()


@pytest.fixture(params=["10m", "-1"])
def any_broadcast_limit(request, spark):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


@pytest.mark.usefixtures("any_broadcast_limit")
def test_discounts_are_appended_once_per_source_row(feeds):
    feeds.deliver("company", {})
    feeds.deliver("card_holder", {})
    feeds.deliver("card_transaction", {"discount_litre": 10})
    assert_rows_equal(feeds.run("discounted_transactions"), [])
    feeds.deliver("card_transaction", {}, {}, {"company_id": 9})
    for _ in range(2):
        names_df = feeds.run("discounted_transactions")["name", "first_name"]
        assert_rows_equal(names_df, [("Acme", "Sam"), ("Acme", "Sam"), (None, "Sam")])


def test_null_sum_for_null_company_name_is_updated_by_later_batch(feeds):
    def run_report():
        return feeds.run("company_fuel")[
            "company_name", "diesel_usd_amount", "diesel_usd_litres"
        ]

    feeds.deliver("company", {"name": None}, {"id": 2, "name": None})
    feeds.deliver("card_transaction", {"product": "USD DIESEL", "litres": None})
    assert_rows_equal(run_report(), [(None, 30, None)])
    feeds.deliver("card_transaction", {"product": "USD DIESEL", "company_id": 2})
    assert_rows_equal(run_report(), [(None, 60, 20)])


def test_running_stream_without_run_date_processes_new_files_of_any_date(spark, feeds):
    feeds.deliver("card_transaction", {"created_at": "2000-01-01"})
    card_stream = read_feed(spark, feeds.data_dir, "card_transaction")
    sink = StreamSink(feeds.out_dir, interval="100 milliseconds")
    query = start_company_fuel(
        card_stream, table(spark, "company", {}), date.max, sink, days=None
    )
    try:
        query.processAllAvailable()
        feeds.deliver("card_transaction", {"created_at": "2031-01-01 09:00"})
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_column(sink.read(spark), "date") == [
        day("2000-01-01"),
        day("2031-01-01"),
    ]


def test_latest_stock_sums_same_day_readings_and_ignores_older_ones(feeds):
    feeds.deliver("site_stock", {"amount": 100}, {"product": "PETROL", "amount": 1})
    feeds.run("latest_stock")
    feeds.deliver(
        "site_stock",
        {"amount": 250},
        {"date": "2025-05-04"},
        {"date": "2025-06-01"},
        {"date": "2025-05-06", "amount": None},
        {"date": "2025-05-06", "product": "PETROL", "amount": 7},
    )
    feeds.fail_after_writing("latest_stock")
    stock_df = feeds.run("latest_stock")[
        "product", "reading_date", "closing_stock_litres", "readings"
    ]
    assert_rows_equal(
        stock_df, [("DIESEL", MAY_5, 350, 2), ("PETROL", day("2025-05-06"), 7, 1)]
    )


def test_velocity_alert_fires_on_eleventh_sale_and_updates_with_late_data(feeds):
    def build_sales(*hours, station=1):
        event_times = (f"2025-05-05 {hour:02}:00" for hour in hours)
        return [
            {"created_at": time, "service_station_id": station} for time in event_times
        ]

    feeds.deliver(
        "card_transaction",
        *build_sales(*range(10, 20)),
        {"amount": None},
        {"pan": "CARD-2"},
    )
    assert_rows_equal(feeds.run("card_velocity"), [])
    feeds.deliver("card_transaction", *build_sales(20, station=None))
    assert_rows_equal(
        feeds.run("card_velocity"),
        [("CARD-1", MAY_5, 11, 330, 1, at("2025-05-05 20:00"))],
    )
    feeds.deliver("card_transaction", *build_sales(1, 1, station=2))
    feeds.fail_after_writing("card_velocity")
    assert_rows_equal(
        feeds.run("card_velocity"),
        [("CARD-1", MAY_5, 13, 390, 2, at("2025-05-05 18:00"))],
    )


def test_streaming_scores_match_batch_scores(spark, feeds, tmp_path):
    train_df = table(
        spark, "fraud_transaction", transaction_amount=[5, 9, 700], is_fraud=[0, 0, 1]
    )
    model = train_on_all(train_df)
    model_dir = str(tmp_path / "model")
    save_model(model, model_dir)
    unlabelled = {"is_fraud": None}
    feeds.deliver(
        "fraud_transaction",
        unlabelled,
        {"is_fraud": 1},
        unlabelled | {"account_age_days": None},
    )
    assert feeds.run("fraud_scoring", model_dir=model_dir).count() == 2
    feeds.deliver(
        "fraud_transaction", unlabelled | {"txn_id": 9, "merchant_category": "unseen"}
    )
    expected_df = score_new_payments(
        model, read_table(spark, feeds.data_dir, "fraud_transaction")
    )
    actual_df = feeds.run("fraud_scoring", model_dir=model_dir)
    assert_rows_equal(actual_df, expected_df.drop("model_used").collect())
