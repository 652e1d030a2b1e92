"""Run sales analytics against a data directory. Queries cover the last 300 days unless noted."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.filters import filter_date_range
from forecourt.quality.names import match_site_and_product_names
from forecourt.reports.catalog import REPORTS
from forecourt.sales import channels, currency, figures, forecast, trends
from forecourt.settings import DEFAULT_RANGE_END, DEFAULT_RANGE_START, DEFAULT_RUN_DATE
from forecourt.sources.files import join_path
from forecourt.sources.tables import ParquetTables
from forecourt.sources.text_files import write_csv
from forecourt.sources.workspace import materialize, resolve_output_dir, publishing


def sales_date_bounds(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the dashboard's default date range, from the earliest sale to the run date."""
    return figures.sales_date_bounds(_load_sale_lines(spark, data_dir, as_of), as_of)


def sales_kpis(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the volume and revenue KPIs up to the run date."""
    return figures.sales_kpis(_load_sale_lines(spark, data_dir, as_of), None, as_of)


def daily_litres_by_channel(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return litres by day and channel up to the run date."""
    return figures.daily_litres_by_channel(
        _load_sale_lines(spark, data_dir, as_of), None, as_of
    )


def litres_by_channel(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return litres by channel up to the run date."""
    return figures.litres_by_channel(
        _load_sale_lines(spark, data_dir, as_of), None, as_of
    )


def daily_litres(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return litres by day up to the run date."""
    return figures.daily_litres(_load_sale_lines(spark, data_dir, as_of), None, as_of)


def union_channels(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Union all four daily sales reports with a ``channel`` column."""
    return channels.union_channels(_load_channel_reports(spark, data_dir, as_of))


def sales_detail(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    start: date | None = DEFAULT_RANGE_START,
    end: date | None = DEFAULT_RANGE_END,
) -> DataFrame:
    """Return the rows of all four daily sales reports from ``start`` to ``end``.

    If None, ``start`` falls back to the reports' first day and ``end`` to the run date.
    """
    return channels.sales_detail(
        _load_channel_reports(spark, data_dir, as_of), start, end or as_of
    )


def company_fuel_in_range(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    start: date | None = DEFAULT_RANGE_START,
    end: date | None = DEFAULT_RANGE_END,
) -> DataFrame:
    """Return the company fuel report from ``start`` to ``end``.

    If None, ``start`` falls back to the report's first day and ``end`` to the run date.
    """
    report_df = REPORTS["company_fuel"].compute(ParquetTables(spark, data_dir), as_of)
    return figures.company_fuel_in_range(report_df, start, end or as_of)


def daily_usd_fuel_sales(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return daily USD diesel and petrol sales to companies in the dashboard's default range."""
    start, end = sales_date_bounds(spark, data_dir, as_of).first()
    report_df = REPORTS["company_fuel"].compute(ParquetTables(spark, data_dir), as_of)
    return figures.daily_usd_fuel_sales(report_df, start, end)


def sales_ledger(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the ledger of all channels as CSV to ``<out_dir>/sales_ledger`` and return it."""
    return _export(_load_ledger(spark, data_dir, as_of), out_dir, "sales_ledger")


def yearly_product_totals(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the ledger's totals as CSV to ``<out_dir>/yearly_product_totals`` and return them."""
    totals_df = trends.yearly_product_totals(_load_sale_lines(spark, data_dir, as_of))
    return _export(totals_df, out_dir, "yearly_product_totals")


def year_on_year_growth(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return year-on-year growth in monthly sales by product, over all history to the run date."""
    lines_df = channels.build_sale_lines(
        ParquetTables(spark, data_dir), as_of, days=None
    )
    return trends.year_on_year_growth(_until(lines_df, as_of))


def sales_subtotals(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return sales by month, channel and product up to the run date, with all subtotals."""
    return trends.sales_subtotals(_until(_load_ledger(spark, data_dir, as_of), as_of))


def sales_by_standard_name(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    days: int | None = None,
) -> DataFrame:
    """Return monthly sales by standardized site and product name, merging spelling variants.

    Covers all history up to the run date, or only the last ``days`` days if given.
    """
    tables = ParquetTables(spark, data_dir)
    lines_df = _until(channels.build_sale_lines(tables, as_of, days), as_of)
    return trends.sales_by_standard_name(
        lines_df, materialize(match_site_and_product_names(tables))
    )


def litres_moving_average(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each site's daily litres up to the run date, with 7-day and 28-day moving averages."""
    return trends.litres_moving_average(_load_sale_lines(spark, data_dir, as_of), as_of)


def top_sites_by_month(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the top five sites by litres sold for each month up to the run date."""
    return trends.top_sites_by_month(
        _until(_load_sale_lines(spark, data_dir, as_of), as_of)
    )


def approx_fill_sizes(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return approximate fill size percentiles by channel and month."""
    return trends.approx_fill_sizes(_load_sale_lines(spark, data_dir, as_of))


def lubricant_sales_by_month(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return five years of monthly lubricant revenue, with separate cash and card columns."""
    tables = ParquetTables(spark, data_dir)
    return trends.lubricant_sales_by_month(
        REPORTS["lubricants_cash"].compute(tables, as_of),
        REPORTS["lubricants_card"].compute(tables, as_of),
    )


def revenue_in_one_currency(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return daily revenue up to the run date, with foreign-currency swipes converted."""
    return currency.normalize_revenue_currency(
        _load_sale_lines(spark, data_dir, as_of), as_of
    )


def forecast_site_litres(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Backtest the forecast against actuals for the two weeks before the run date."""
    forecast_start = as_of - timedelta(forecast.HORIZON_DAYS)
    return forecast.forecast_site_litres(
        _load_sale_lines(spark, data_dir, as_of), forecast_start
    )


def _load_sale_lines(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return channels.build_sale_lines(ParquetTables(spark, data_dir), as_of)


def _load_channel_reports(
    spark: SparkSession, data_dir: str, as_of: date
) -> channels.ChannelReports:
    return channels.build_channel_reports(ParquetTables(spark, data_dir), as_of)


def _load_ledger(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return channels.sales_ledger(_load_channel_reports(spark, data_dir, as_of))


def _until(sales_df: DataFrame, end: date) -> DataFrame:
    return filter_date_range(sales_df, "sale_date", None, end)


def _export(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    spark = df.sparkSession
    materialized_df = materialize(df)
    with publishing(spark, resolve_output_dir(spark, out_dir)) as staging_dir:
        write_csv(materialized_df, join_path(staging_dir, name))
    return materialized_df
