"""Metrics for the sales dashboard.

``lines_df`` is the output of ``build_sale_lines`` or ``reports_to_sale_lines``. Date ranges are
inclusive, a bound of None means unbounded, and a sum over no values is 0.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from forecourt.functions.columns import as_rows, named
from forecourt.functions.measures import format_measure, from_hundredths, sum_or_zero
from forecourt.operators.filters import filter_date_range
from forecourt.sales.channels import channel_litres


def sales_date_bounds(lines_df: DataFrame, as_of: date) -> DataFrame:
    """Return the default range, from the earliest sale (or run date if none) to the run date."""
    return lines_df.agg(
        coalesce(F.min("sale_date"), lit(as_of)).alias("start_date"),
        lit(as_of).alias("end_date"),
    )


def sales_kpis(lines_df: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Return litres by channel, total litres and unconverted revenue, both raw and formatted."""
    metrics = {
        **channel_litres(),
        "total_litres": sum_or_zero("litres").cast("double"),
        "total_revenue": from_hundredths(sum_or_zero("amount")),
    }
    styles = dict.fromkeys(metrics, "whole") | {"total_revenue": "dollars"}
    return (
        filter_date_range(lines_df, "sale_date", start, end)
        .agg(*named(metrics))
        .select(
            as_rows(
                {
                    "metric": name,
                    "value": col(name),
                    "display": format_measure(name, style),
                }
                for name, style in styles.items()
            )
        )
    )


def daily_litres_by_channel(
    lines_df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Sum litres by day and channel. Days without sales are omitted."""
    return _sum_litres_by(lines_df, start, end, "sale_date", "channel")


def litres_by_channel(
    lines_df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Sum litres by channel. Channels without sales are omitted."""
    return _sum_litres_by(lines_df, start, end, "channel")


def daily_litres(
    lines_df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Sum litres by day across all channels."""
    return _sum_litres_by(lines_df, start, end, "sale_date")


def company_fuel_in_range(
    report_df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter the company fuel report to a date range."""
    return filter_date_range(report_df, "date", start, end)


def daily_usd_fuel_sales(
    report_df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Sum daily USD diesel and USD petrol revenue across all companies in the report."""
    amounts = {
        name: sum_or_zero(name) for name in ("diesel_usd_amount", "petrol_usd_amount")
    }
    return (
        company_fuel_in_range(report_df, start, end)
        .groupBy("date")
        .agg(*named(amounts))
    )


def _sum_litres_by(
    lines_df: DataFrame, start: date | None, end: date | None, *keys: str
) -> DataFrame:
    return (
        filter_date_range(lines_df, "sale_date", start, end)
        .groupBy(*keys)
        .agg(sum_or_zero("litres").cast("double").alias("total_litres"))
    )
