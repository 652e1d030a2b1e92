"""Backfill the full sales ledger history in batches of months."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day, lit

from forecourt.functions.dates import month_start
from forecourt.sales.channels import (
    build_channel_reports,
    build_sale_lines,
    sales_ledger,
)
from forecourt.sales.trends import monthly_ledger_totals
from forecourt.settings import DEFAULT_RUN_DATE
from forecourt.sources.files import join_path, list_directory, read_record, write_record
from forecourt.sources.stored_table import StoredTable, declare_table, read_stored_table
from forecourt.sources.tables import ParquetTables, Tables
from forecourt.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)

MONTHS_PER_STEP = 48


def list_sale_months(tables: Tables, as_of: date) -> list[date]:
    """Return the first day of every month with a sale in any channel, oldest first."""
    months = (
        build_sale_lines(tables, as_of, days=None)
        .select(month_start("sale_date"))
        .distinct()
    )
    return sorted(month for (month,) in months.collect())


def get_completed_months(
    spark: SparkSession, path: str, as_of: date, restate_days: int = 0
) -> set[date]:
    """Return the months checkpointed as complete in the history table at ``path``.

    A month written for a different run date counts only if it ended more than ``restate_days``
    days before both run dates.
    """
    checkpoint_dir = join_path(path, "_complete")
    records = (
        read_record(spark, join_path(checkpoint_dir, name))
        for name in list_directory(spark, checkpoint_dir)
    )
    completed = set()
    for record in filter(None, records):
        record_as_of = date.fromisoformat(record["as_of"])
        restate_from = min(record_as_of, as_of) - timedelta(restate_days)
        first_open_month = (
            date.max if record_as_of == as_of else restate_from.replace(day=1)
        )
        completed |= {
            m for m in map(date.fromisoformat, record["months"]) if m < first_open_month
        }
    return completed


def run_backfill_step(
    tables: Tables,
    as_of: date,
    months: Sequence[date],
    path: str,
    limit: int,
    restate_days: int = 0,
) -> int:
    """Write the oldest ``limit`` pending months and return how many remain.

    Months are checkpointed only after they are written, and each write overwrites whole
    partitions, so the next step can safely retry one that fails partway.
    """
    if limit < 1:
        raise ValueError("a step must write at least one month")
    ledger = sales_ledger(build_channel_reports(tables, as_of, days=None))
    spark = ledger.sparkSession
    history = StoredTable.by_month(spark, path, "sale_date")
    declare_table(spark, path, ledger.schema)
    pending = sorted(
        set(months) - get_completed_months(spark, path, as_of, restate_days)
    )
    batch = pending[:limit]
    if batch:
        # The plain range predicate is the one that gets pushed down to the source scans.
        in_range = col("sale_date").between(batch[0], last_day(lit(batch[-1])))
        history.replace_partitions(
            ledger.filter(in_range & month_start("sale_date").isin(batch))
        )
        record = {
            "as_of": as_of.isoformat(),
            "months": [month.isoformat() for month in batch],
        }
        write_record(spark, join_path(path, "_complete", f"from-{batch[0]}"), record)
        log.info("Wrote %d of %d pending months to %s", len(batch), len(pending), path)
    return len(pending) - len(batch)


def backfill_sales_history(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    months_per_step: int = MONTHS_PER_STEP,
    restate_days: int = 0,
) -> DataFrame:
    """Build or resume ``<out_dir>/sales_history`` and return its totals per month and channel.

    Each step writes up to ``months_per_step`` months and resumes from the table's checkpoints,
    just like a restart after a failure. For a new run date, the months from ``restate_days``
    before the previous run date onward are rewritten to include late-arriving rows.
    """
    tables = ParquetTables(spark, data_dir)
    path = join_path(resolve_output_dir(spark, out_dir), "sales_history")
    months = list_sale_months(tables, as_of)
    while run_backfill_step(tables, as_of, months, path, months_per_step, restate_days):
        continue
    return monthly_ledger_totals(read_stored_table(spark, path), "channel")
