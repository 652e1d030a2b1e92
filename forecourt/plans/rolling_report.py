"""Incrementally update the stored card report to a new run date.

The table is a ring buffer with one partition per day of the report window. Each new day overwrites
the partition of the day that expires, so the table holds only the current report, and unaffected
partitions are neither read nor written. The run date is stored alongside the data, so any session
can advance the report.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, unix_date, when

from forecourt.operators.filters import filter_present
from forecourt.operators.joins import union_all
from forecourt.reports.daily_sales import (
    STATION_DAY_KEYS,
    card_lines,
    card_sales,
    build_station_report,
)
from forecourt.session import create_local_dataframe, map_concurrently
from forecourt.settings import DEFAULT_RUN_DATE, LOOKBACK_DAYS
from forecourt.sources.files import join_path, list_directory, write_record
from forecourt.sources.stored_table import StoredTable, read_partitions
from forecourt.sources.tables import read_table
from forecourt.sources.workspace import materialize, resolve_output_dir, write_table

log = logging.getLogger(__name__)

_METRIC_COLUMNS = ("total_litres", "total_amount", "avg_price")
_RUNS_DIR = "_runs"


def get_last_run_date(spark: SparkSession, path: str) -> date | None:
    """Return the date of the last completed run at ``path``, or None if there is none."""
    return max(
        map(date.fromisoformat, list_directory(spark, join_path(path, _RUNS_DIR))),
        default=None,
    )


def create_card_report(card_df: DataFrame, path: str, as_of: date) -> None:
    """Write the card report for a run date to ``path``, readable with ``read_stored_table``."""
    if get_last_run_date(card_df.sparkSession, path):
        raise FileExistsError(f"{path} already holds a card report")
    _ring_buffer_table(card_df.sparkSession, path).replace_partitions(
        card_sales(card_df, as_of)
    )
    _record_run(card_df.sparkSession, path, as_of)


def advance_card_report(
    card_df: DataFrame, path: str, as_of: date, restate_days: int = 0
) -> DataFrame:
    """Advance the stored report to ``as_of`` and return the changed rows.

    ``change`` is ``deleted``, ``inserted`` or ``updated``. The last run date is always recomputed,
    because that run included only the first instant of the day. The preceding ``restate_days`` are
    also recomputed to pick up late-arriving transactions. The run date is recorded last, so
    retrying after a partial failure produces the same table.
    """
    spark = card_df.sparkSession
    table = _ring_buffer_table(card_df.sparkSession, path)
    last_run_date = get_last_run_date(spark, path)
    if last_run_date is None:
        raise FileNotFoundError(f"no card report has been stored at {path}")
    if as_of < last_run_date:
        raise ValueError(
            f"{path} is already at {last_run_date} and cannot go back to {as_of}"
        )
    if restate_days < 0:
        raise ValueError("restate_days must not be negative")

    days = min((as_of - last_run_date).days + restate_days, LOOKBACK_DAYS)
    has_new_transactions = (F.max("created_at") > lit(last_run_date)).alias("grown")
    recomputed_df = materialize(
        build_station_report(card_lines(card_df, as_of, days), has_new_transactions)
    )
    new_df = recomputed_df.drop("grown")
    dates_df = create_local_dataframe(
        spark, [(as_of - timedelta(n),) for n in range(days + 1)], "sale_date date"
    )
    slot = table.partition.alias(table.partition_by)
    old_df = read_partitions(spark, path, new_df.schema, dates_df.select(slot))
    changes_df = materialize(_diff_reports(old_df, recomputed_df))

    def write_empty_partition(slot_id: int) -> None:
        write_table(new_df.limit(0), join_path(path, f"{table.partition_by}={slot_id}"))

    stale_slots = [
        slot_id
        for (slot_id,) in old_df.select(slot).subtract(new_df.select(slot)).collect()
    ]
    map_concurrently(spark, write_empty_partition, stale_slots)
    table.replace_partitions(new_df)
    _record_run(spark, path, as_of)
    return changes_df


def roll_report_window(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    restate_days: int = 0,
) -> DataFrame:
    """Advance the table ``<out_dir>/card_report`` to the run date and return the changed rows.

    If the table does not exist, it is first created as of a week earlier. The ``restate_days``
    before the last run date are recomputed to pick up late-arriving transactions.
    """
    card_df = read_table(spark, data_dir, "card_transaction")
    path = join_path(resolve_output_dir(spark, out_dir), "card_report")
    if get_last_run_date(spark, path) is None:
        create_card_report(card_df, path, as_of - timedelta(weeks=1))
    return advance_card_report(card_df, path, as_of, restate_days)


def _ring_buffer_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(
        spark, path, "slot", pmod(unix_date("sale_date"), LOOKBACK_DAYS + 1)
    )


def _record_run(spark: SparkSession, path: str, as_of: date) -> None:
    write_record(spark, join_path(path, _RUNS_DIR, as_of.isoformat()), {})
    log.info("The card report at %s is now that of %s", path, as_of)


def _diff_reports(old_df: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    metrics = struct(*_METRIC_COLUMNS)
    change_type = (
        when(col("new").isNull(), "deleted")
        .when(col("old").isNull(), "inserted")
        .when(col("grown") | (col("old") != col("new")), "updated")
    )
    return (
        union_all(
            [
                old_df.withColumn("old", metrics),
                recomputed_df.withColumn("new", metrics),
            ]
        )
        .groupBy(*STATION_DAY_KEYS)
        .agg(*(F.max(name).alias(name) for name in ("old", "new", "grown")))
        .withColumns({"shown": coalesce("new", "old"), "change": change_type})
        .transform(filter_present, "change")
        .select(*STATION_DAY_KEYS, "shown.*", "change")
    )
