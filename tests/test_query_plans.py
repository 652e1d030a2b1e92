"""Tests for the query plan properties that let the jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, to_date

from forecourt.accounts import queries as accounts
from forecourt.archive.parsing import parse_valid_lines, validate_lines
from forecourt.cards import behaviour
from forecourt.cards import queries as cards
from forecourt.cards.reuse import card_reuse_across_stations
from forecourt.fraud import queries as fraud
from forecourt.plans.dashboard import dashboard_refresh
from forecourt.quality import queries as quality
from forecourt.reports.catalog import REPORTS, sort_report
from forecourt.reports.customers import discounted_transactions, expired_coupons
from forecourt.sales import queries as sales
from forecourt.session import session_settings
from forecourt.sources.tables import ParquetTables
from forecourt.stock import queries as stock
from forecourt.streaming.fraud import velocity_alerts
from tests.building import AS_OF, table

BROADCAST_DISABLED_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_DISABLED_CONFIG = {"spark.sql.adaptive.skewJoin.enabled": "false"}


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan as text."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield explain


@pytest.fixture
def written(spark, monkeypatch):
    """Return a list that captures every DataFrame a job writes."""
    written_dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def capture_write(df):
        written_dfs.append(df)
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_write))
    return written_dfs


@pytest.fixture
def sources(spark, data_dir):
    return ParquetTables(spark, data_dir)


@pytest.fixture
def one_busy_card(spark):
    """Yield 60,000 transactions, a third of which share one card and card holder.

    AQE size thresholds are lowered so that a few kilobytes are enough to count as skew.
    """
    hot_key_condition = "id % 3 = 0"
    defaults_df = table(spark, "card_transaction", {})
    generated_cols = {
        "pan": expr(f"if({hot_key_condition}, 'BUSY', string(id))"),
        "customer_id": expr(f"if({hot_key_condition}, 1, id)"),
        "created_at": expr(
            "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, int(id))"
        ),
        "service_station_id": col("id") % 7,
    }
    default_cols = {
        f.name: lit(v).cast(f.dataType)
        for f, v in zip(defaults_df.schema, defaults_df.first())
    }
    skew_config = BROADCAST_DISABLED_CONFIG | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, skew_config):
        yield spark.range(60_000, numPartitions=8).withColumns(
            default_cols | generated_cols
        )


def max_task_row_fraction(df):
    """Return the largest fraction of rows produced by one task, materializing all columns."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("report", REPORTS)
def test_report_date_filters_are_pushed_down(plan, sources, report):
    plan_text = plan(REPORTS[report].compute(sources, AS_OF))
    assert re.search(
        r"PushedFilters: \[[^\]]*Than(OrEqual)?\(\w+,20\d\d-\d\d-\d\d", plan_text
    )


def test_date_range_is_pushed_down_to_all_four_scans(plan, spark, data_dir):
    plan_text = plan(sales.sales_detail(spark, data_dir))
    assert (
        len(re.findall(r"GreaterThanOrEqual\(\w+_at,2024-10-01T00:00\)", plan_text))
        == 4
    )


def test_daily_litres_shuffles_once_and_prunes_unused_columns(plan, spark, data_dir):
    plan_text = plan(sales.daily_litres_by_channel(spark, data_dir))
    assert plan_text.count("Exchange") == 1
    assert not re.search(r"ReadSchema: .*(site|station|product|amount)", plan_text)


def test_stratified_split_assignment_does_not_shuffle(plan, spark, data_dir):
    assert " Exchange" not in plan(fraud.stratified_split(spark, data_dir))


def test_archive_lines_are_tokenized_once(plan, sources):
    plan_text = plan(parse_valid_lines(validate_lines(sources["export_archive"])))
    assert plan_text.count("regexp_extract_all") == 1


def test_validation_avoids_output_reads_and_repeated_full_staging_scans(
    plan, written, spark, data_dir
):
    original_config = spark.conf.getAll
    assert "FileScan" not in plan(quality.validate_sales_sources(spark, data_dir))
    partition_filters = re.findall(
        r"/staging-.* PartitionFilters: \[(.*?)\]", "".join(map(plan, written))
    )
    assert len(partition_filters) == 8 and partition_filters.count("") == 4
    assert spark.conf.getAll == original_config


def test_discount_report_scans_transactions_once_for_large_lookups(
    plan, written, spark, sources
):
    with session_settings(spark, BROADCAST_DISABLED_CONFIG):
        report_df = REPORTS["discounted_transactions"].compute(sources, AS_OF)
        plan_text = "".join(map(plan, [*written, report_df]))
    assert plan_text.count("card_transaction.parquet") == 1
    assert not re.search("service_station|transaction_type", plan_text)


def test_discount_report_skips_staging_for_small_lookups(written, sources):
    REPORTS["discounted_transactions"].compute(sources, AS_OF)
    assert not written


def test_dashboard_scans_company_fuel_export_once(plan, written, spark, data_dir):
    dashboard_refresh(spark, data_dir)
    plan_text = "".join(map(plan, written))
    assert len(re.findall(r"FileScan csv .*/exports/company_fuel\]", plan_text)) == 1


def test_velocity_alerts_apply_partial_top_k_before_single_shuffle(plan, sources):
    transactions_df = sources["card_transaction"].withColumn(
        "sale_date", to_date("created_at")
    )
    _, pre_shuffle_plan = plan(velocity_alerts(transactions_df)).split("Exchange")
    assert re.search(r"partial_collect_top_k\(created_at#\d+, 11,", pre_shuffle_plan)


@pytest.mark.parametrize(
    "job",
    [
        accounts.company_monthly_statement,
        accounts.idle_companies,
        cards.card_reuse_across_stations,
        cards.fuel_card_risk_alerts,
        quality.card_report_reconciliation,
        quality.orphan_references,
        sales.litres_moving_average,
        sales.top_sites_by_month,
        sales.year_on_year_growth,
        stock.competitor_price_gap,
        stock.pump_price_periods,
        stock.stock_reconciliation,
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_single_partition_or_python_udf(
    plan, spark, data_dir, job
):
    with session_settings(spark, BROADCAST_DISABLED_CONFIG):
        plan_text = plan(job(spark, data_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|Pandas", plan_text)


def test_coupon_ageing_broadcasts_only_bounded_hot_key_list(plan, spark, data_dir):
    with session_settings(spark, BROADCAST_DISABLED_CONFIG):
        plan_text = plan(accounts.expired_coupon_ageing(spark, data_dir))
    broadcast_inputs = re.findall(
        r"BroadcastExchange .*\n(?:\W*(?:Project|Filter) .*\n)*\W*(\w+)", plan_text
    )
    assert set(broadcast_inputs) == {"TakeOrderedAndProject"}
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition|Python|Pandas", plan_text
    )


def test_skewed_card_key_is_distributed_across_tasks(one_busy_card):
    assert (
        max_task_row_fraction(
            behaviour.fuel_card_features(one_busy_card, hot_rows=1000)
        )
        < 0.2
    )
    assert max_task_row_fraction(card_reuse_across_stations(one_busy_card)) < 0.2


@pytest.mark.parametrize("busy_id", ["1", "NULL"])
def test_skewed_or_null_holder_key_is_distributed_without_aqe_skew_join(
    spark, one_busy_card, busy_id
):
    card_df = one_busy_card.withColumn(
        "customer_id", expr(f"if(id % 3 = 0, {busy_id}, id)")
    )
    holders_df = spark.range(60_000).selectExpr("id", "'Sam' AS first_name")
    with session_settings(spark, SKEW_JOIN_DISABLED_CONFIG):
        report_df = discounted_transactions(
            card_df, table(spark, "company", {}), holders_df, AS_OF
        )
        assert max_task_row_fraction(report_df) < 0.2


def test_skewed_booklet_key_is_distributed_without_aqe_skew_join(spark, one_busy_card):
    coupons_df = one_busy_card.selectExpr(
        "string(id) AS barcode",
        "customer_id AS coupon_booklet_id",
        "TIMESTAMP_NTZ '2025-01-01' AS activation_date",
        "'ACTIVE' AS status",
    )
    booklets_df = spark.range(60_000).selectExpr(
        "id", "'B' AS booklet_number", "id % 2 AS company_id"
    )
    # The company table is small enough to broadcast, so the booklet join is the last shuffle.
    with session_settings(
        spark,
        SKEW_JOIN_DISABLED_CONFIG | {"spark.sql.autoBroadcastJoinThreshold": "1k"},
    ):
        report_df = expired_coupons(
            coupons_df, booklets_df, table(spark, "company", id=[0, 1]), AS_OF
        )
        assert max_task_row_fraction(report_df) < 0.2 and report_df.count() == 60_000


def test_sorted_export_distributes_single_date_across_tasks(one_busy_card):
    report_df = one_busy_card.select(lit(AS_OF).alias("sale_date"), "created_at")
    assert max_task_row_fraction(sort_report(report_df, "cash_sales")) < 0.2
