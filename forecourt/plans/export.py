"""Export job that writes all standard reports for a run date to CSV."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, length, lit

from forecourt.functions.dates import sale_day
from forecourt.functions.measures import sum_or_zero
from forecourt.operators.joins import union_all
from forecourt.reports.catalog import (
    DASHBOARD_REPORTS,
    REPORTS,
    read_report_csv,
    write_report_csv,
)
from forecourt.session import create_local_dataframe, map_concurrently
from forecourt.settings import DEFAULT_RUN_DATE
from forecourt.sources.files import join_path
from forecourt.sources.schemas import TEXT
from forecourt.sources.tables import ParquetTables, Tables
from forecourt.sources.workspace import resolve_output_dir, publishing

log = logging.getLogger(__name__)


def run_reports(
    spark: SparkSession,
    tables: Tables,
    as_of: date,
    out_dir: str,
    reports: Sequence[str] = tuple(REPORTS),
) -> DataFrame:
    """Export reports to ``<out_dir>/<report>`` and return the row count of each.

    All reports are staged before any export is replaced, so a broken source or a full disk
    leaves the previous exports intact. An interrupted run is safe to retry.
    """
    with publishing(spark, out_dir) as staging_dir:

        def export_report(report: str) -> tuple[str, int]:
            report_df = REPORTS[report].compute(tables, as_of)
            return report, write_report_csv(
                report_df, join_path(staging_dir, report), report
            )

        manifest = map_concurrently(spark, export_report, reports)
    log.info("Published %d reports for %s to %s", len(manifest), as_of, out_dir)
    return create_local_dataframe(spark, manifest, "report string, row_count bigint")


def describe_exports(
    spark: SparkSession, exports_dir: str, reports: Sequence[str]
) -> DataFrame:
    """Read the exports back and return control totals: row count, date range and text length."""

    def read_row_metrics(report: str) -> DataFrame:
        spec = REPORTS[report]
        text = concat_ws("", *(f.name for f in spec.schema if f.dataType == TEXT))
        return read_report_csv(spark, join_path(exports_dir, report), report).select(
            lit(report).alias("report"),
            sale_day(spec.date_column).alias("day"),
            length(text).alias("length"),
        )

    # Placeholder rows keep empty reports in the output without affecting the totals.
    placeholder_df = create_local_dataframe(
        spark, [(report,) for report in reports], "report string"
    )
    return (
        union_all([placeholder_df, *map(read_row_metrics, reports)])
        .groupBy("report")
        .agg(
            count("length").alias("row_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            sum_or_zero("length").alias("text_length"),
        )
    )


def export_all_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export all eleven reports from ``data_dir`` and return their row counts."""
    return run_reports(
        spark, ParquetTables(spark, data_dir), as_of, resolve_output_dir(spark, out_dir)
    )


def report_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the dashboard's nine reports, read them back and return their control totals."""
    exports_dir = resolve_output_dir(spark, out_dir)
    run_reports(
        spark, ParquetTables(spark, data_dir), as_of, exports_dir, DASHBOARD_REPORTS
    )
    return describe_exports(spark, exports_dir, DASHBOARD_REPORTS)
