"""Incrementally update the stored daily cash report from till records, which may be weeks late.

Each row stores exact sums alongside its metrics, so a load can be merged into the affected monthly
partitions without rereading earlier till records.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, when

from forecourt.reports.daily_sales import (
    SITE_DAY_KEYS,
    cash_lines,
    site_metric_columns,
    aggregate_site_sales,
)
from forecourt.settings import DEFAULT_RUN_DATE
from forecourt.sources.stored_table import StoredTable, read_stored_table
from forecourt.sources.tables import read_table

_SUM_COLUMNS = ("litres", "amount")


def build_cash_report(cash: DataFrame, path: str, as_of: date) -> None:
    """Build and store the report from the initial load of till records. Idempotent."""
    _upsert_load(cash, path, as_of, load="first load", change="unchanged")


def upsert_cash_load(cash: DataFrame, path: str, as_of: date, load: str) -> None:
    """Merge new till records into the report, unless the named ``load`` was already applied."""
    _upsert_load(cash, path, as_of, load, change="inserted")


def read_cash_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored report. ``change`` is each row's change type since the initial load."""
    return read_stored_table(spark, path).drop(*_SUM_COLUMNS)


def load_cash_records(
    spark: SparkSession,
    load_dir: str,
    report_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    load: str | None = None,
) -> DataFrame:
    """Merge the till records in ``load_dir`` into the stored cash report, and return the report.

    Omit ``load`` for the initial load, which builds the report. Later loads need unique names.
    """
    cash = read_table(spark, load_dir, "cash_sale")
    if load is None:
        build_cash_report(cash, report_dir, as_of)
    else:
        upsert_cash_load(cash, report_dir, as_of, load)
    return read_cash_report(spark, report_dir)


def _upsert_load(
    cash: DataFrame, path: str, as_of: date, load: str, change: str
) -> None:
    totals = aggregate_site_sales(cash_lines(cash, as_of)).withColumn(
        "change", lit(change)
    )
    StoredTable.by_month(cash.sparkSession, path, "sale_date").merge(
        load, totals, _merge_totals
    )


def _merge_totals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    change_type = (
        when(bool_and(col("change") == "unchanged"), "unchanged")
        .when(bool_and(col("change") == "inserted"), "inserted")
        .otherwise("updated")
    )
    return (
        stored.select(*arrived.columns)
        .unionByName(arrived)
        .groupBy(*SITE_DAY_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            change_type.alias("change")
        )
        .select(
            *SITE_DAY_KEYS,
            *site_metric_columns(price_in_cents=True),
            "change",
            *_SUM_COLUMNS
        )
    )
