"""Sales aggregations by period, product and site. ``sale_lines`` comes from ``build_sale_lines``."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    grouping_id,
    lag,
    lit,
    month,
    rank,
    row_number,
    struct,
    when,
    year,
)

from forecourt.functions.columns import named
from forecourt.functions.dates import month_start
from forecourt.functions.measures import ratio, sum_or_zero
from forecourt.functions.text import normalize_name
from forecourt.operators.filters import filter_present
from forecourt.operators.joins import union_all
from forecourt.operators.profiling import approx_quantiles
from forecourt.operators.series import forward_fill
from forecourt.quality.names import standardize_names
from forecourt.sales.channels import channel_litres, line_totals
from forecourt.sources.workspace import materialize

FILL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def yearly_product_totals(sale_lines: DataFrame) -> DataFrame:
    """Sum litres and revenue by year and raw product name."""
    return sale_lines.groupBy(year("sale_date").alias("year"), "product").agg(
        *line_totals()
    )


def monthly_ledger_totals(ledger: DataFrame, *keys: str) -> DataFrame:
    """Count ledger rows and sum litres and revenue by month and ``keys``."""
    return ledger.groupBy(month_start("sale_date").alias("month"), *keys).agg(
        count("*").alias("ledger_rows"), *_ledger_aggregates()
    )


def sales_subtotals(ledger: DataFrame) -> DataFrame:
    """Compute subtotals for every grouping set of month, channel and product.

    ``level`` is the grouping ID, a bitmask of the rolled-up dimensions: month = 4, channel = 2,
    product = 1. The ledger is pre-aggregated to limit the number of rows the cube expands.
    """
    dimensions = ("month", "channel", "product")
    return (
        monthly_ledger_totals(ledger, "channel", "product")
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("ledger_rows").alias("ledger_rows"),
            *_ledger_aggregates(),
        )
        .select("level", *dimensions, "ledger_rows", "total_litres", "total_amount")
    )


def year_on_year_growth(sale_lines: DataFrame) -> DataFrame:
    """Compare monthly litres and revenue per product with the same month of the prior year."""
    monthly_totals = sale_lines.groupBy(
        month_start("sale_date").alias("month"),
        normalize_name("product").alias("product"),
    ).agg(*line_totals())
    month_index = 12 * year("month") + month("month")
    prior_year_window = (
        Window.partitionBy("product").orderBy(month_index).rangeBetween(-12, -12)
    )
    prior_totals = first(struct("total_litres", "total_amount")).over(prior_year_window)
    return monthly_totals.withColumn("prior", prior_totals).select(
        *monthly_totals.columns,
        col("prior.total_litres").alias("prior_litres"),
        col("prior.total_amount").alias("prior_amount"),
        ratio("total_litres", "prior.total_litres").alias("litres_ratio"),
        ratio("total_amount", "prior.total_amount").alias("amount_ratio"),
    )


def sales_by_standard_name(sale_lines: DataFrame, name_matches: DataFrame) -> DataFrame:
    """Sum monthly litres and revenue by standardized site and product name.

    ``name_matches`` comes from ``match_site_and_product_names``. Sales are pre-aggregated by raw
    name, so names are looked up once per group rather than once per sale.
    """
    group_keys = ("month", "site_name", "product")
    return (
        sale_lines.withColumn("month", month_start("sale_date"))
        .groupBy(*group_keys)
        .agg(F.sum("litres").alias("litres"), F.sum("amount").alias("amount"))
        .transform(standardize_names, "site_name", name_matches, "site")
        .transform(standardize_names, "product", name_matches, "product")
        .groupBy(*group_keys)
        .agg(*line_totals())
    )


def site_litres_series(sale_lines: DataFrame, end_date: date) -> DataFrame:
    """Return daily litres per site from its first sale to ``end_date``, filling gaps with 0.

    ``days_without_sales`` is the number of days since the site's last sale.
    """
    daily_litres = (
        _with_normalized_site(sale_lines)
        .groupBy("site", "sale_date")
        .agg(sum_or_zero("litres").alias("litres"))
    )
    return forward_fill(daily_litres, ["site"], "sale_date", end_date).select(
        "site",
        "sale_date",
        when(col("days_stale") == 0, col("litres")).otherwise(0).alias("litres"),
        col("days_stale").alias("days_without_sales"),
    )


def litres_moving_average(sale_lines: DataFrame, end_date: date) -> DataFrame:
    """Return gap-filled daily litres per site with 7-day and 28-day moving averages.

    Each average is null until its window is full.
    """
    site_window = Window.partitionBy("site").orderBy("sale_date")

    def moving_average(days: int) -> Column:
        rolling_sum = col("to_date") - lag("to_date", days, 0).over(site_window)
        return when(
            row_number().over(site_window) >= days, rolling_sum.cast("double") / days
        )

    return (
        site_litres_series(sale_lines, end_date)
        .withColumn("to_date", F.sum("litres").over(site_window).cast("decimal(36,14)"))
        .select(
            "site",
            "sale_date",
            col("litres").cast("double"),
            moving_average(7).alias("avg_7d"),
            moving_average(28).alias("avg_28d"),
            "days_without_sales",
        )
    )


def top_sites_by_month(sale_lines: DataFrame, places: int = 5) -> DataFrame:
    """Return each month's top sites by litres, with their channel mix and share of monthly litres.

    Sites that tie to six decimal places share a rank, and all of them are included.
    """
    channel_aggregates = channel_litres()
    site_monthly_totals = materialize(
        _with_normalized_site(sale_lines)
        .groupBy(month_start("sale_date").alias("month"), "site")
        .agg(sum_or_zero("litres").alias("litres"), *named(channel_aggregates))
    )
    monthly_totals = site_monthly_totals.groupBy("month").agg(
        F.sum("litres").alias("month_litres")
    )
    rank_window = Window.partitionBy("month").orderBy(F.round("litres", 6).desc())
    return (
        site_monthly_totals.withColumn("position", rank().over(rank_window))
        .filter(col("position") <= places)
        .join(monthly_totals, "month")
        .select(
            "month",
            "site",
            "position",
            col("litres").cast("double").alias("total_litres"),
            *channel_aggregates,
            ratio("litres", "month_litres").alias("share"),
        )
    )


def approx_fill_sizes(sale_lines: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of litres per sale, by channel and month."""
    return (
        sale_lines.filter(col("litres") > 0)
        .withColumn("litres", col("litres").cast("double"))
        .groupBy("channel", month_start("sale_date").alias("month"))
        .agg(
            count("*").alias("fills"),
            *approx_quantiles("litres", FILL_QUANTILES),
            F.max("litres").alias("max_litres"),
        )
    )


def lubricant_sales_by_month(
    cash_report: DataFrame, card_report: DataFrame
) -> DataFrame:
    """Sum cash and card lubricant revenue by month and product, in major currency units."""
    sales = union_all(
        [
            cash_report.withColumns(
                {"by_cash": lit(True), "amount": col("amount") / 100}
            ),
            card_report.withColumn("by_cash", lit(False)),
        ]
    )
    is_cash = col("by_cash")
    ytd_window = Window.partitionBy("product", year("month")).orderBy("month")
    return (
        sales.groupBy(
            month_start("created_at").alias("month"),
            normalize_name("product").alias("product"),
        )
        .agg(
            count_if(is_cash).alias("cash_rows"),
            count_if(~is_cash).alias("card_rows"),
            sum_or_zero("amount", is_cash).alias("cash_amount"),
            sum_or_zero("amount", ~is_cash).alias("card_amount"),
        )
        .withColumn("total_amount", col("cash_amount") + col("card_amount"))
        .withColumn("year_to_date_amount", F.sum("total_amount").over(ytd_window))
    )


def _ledger_aggregates() -> list[Column]:
    return named({name: sum_or_zero(name) for name in ("total_litres", "total_amount")})


def _with_normalized_site(sale_lines: DataFrame) -> DataFrame:
    return filter_present(sale_lines, "site_name").withColumn(
        "site", normalize_name("site_name")
    )
