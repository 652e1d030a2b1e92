"""Entry points for running a single report against a data directory.

Each function writes its report as CSV to ``<out_dir>/<report>``, overwriting the previous export,
and returns the report as a DataFrame.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.reports.catalog import REPORTS, write_report_csv
from forecourt.settings import DEFAULT_RUN_DATE
from forecourt.sources.files import join_path
from forecourt.sources.tables import ParquetTables
from forecourt.sources.workspace import materialize, resolve_output_dir, publishing


def _export_report(
    report_name: str,
    spark: SparkSession,
    data_dir: str,
    as_of: date,
    out_dir: str | None,
) -> DataFrame:
    # Materialize so the sort's sampling pass, the export and the caller share one source scan.
    report_df = materialize(
        REPORTS[report_name].compute(ParquetTables(spark, data_dir), as_of)
    )
    with publishing(spark, resolve_output_dir(spark, out_dir)) as staging_dir:
        write_report_csv(report_df, join_path(staging_dir, report_name), report_name)
    return report_df


def coupon_sales(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export daily coupon redemptions per station and product for the last 300 days."""
    return _export_report("coupon_sales", spark, data_dir, as_of, out_dir)


def card_sales(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export daily fuel-card debits per station and product for the last 300 days."""
    return _export_report("card_sales", spark, data_dir, as_of, out_dir)


def cash_sales(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export daily cash sales per site and product from 300 days ago onward, oldest first."""
    return _export_report("cash_sales", spark, data_dir, as_of, out_dir)


def swipe_sales(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export daily bank-card sales per site and product from 300 days ago onward, oldest first."""
    return _export_report("swipe_sales", spark, data_dir, as_of, out_dir)


def closing_stock(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export daily closing stock per station and product for the last 300 days, newest first."""
    return _export_report("closing_stock", spark, data_dir, as_of, out_dir)


def price_history(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export mean competitor prices per site and product for the last 300 days, newest first."""
    return _export_report("price_history", spark, data_dir, as_of, out_dir)


def discounted_transactions(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the last 300 days' discounted card transactions with account names, newest first."""
    return _export_report("discounted_transactions", spark, data_dir, as_of, out_dir)


def expired_coupons(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the coupons that are still active three months after activation."""
    return _export_report("expired_coupons", spark, data_dir, as_of, out_dir)


def lubricants_cash(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export cash sales of lubricants for the last five years."""
    return _export_report("lubricants_cash", spark, data_dir, as_of, out_dir)


def lubricants_card(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export card sales of non-fuel products for the last five years."""
    return _export_report("lubricants_card", spark, data_dir, as_of, out_dir)


def company_fuel(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Export each company's daily diesel and petrol purchases, by date and company name."""
    return _export_report("company_fuel", spark, data_dir, as_of, out_dir)
