"""Tank stock levels over time and their reconciliation against sales.

``readings`` holds rows of the ``site_stock`` table; ``sale_lines`` comes from ``build_sale_lines``.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, lag, max_by, when

from forecourt.functions.columns import named
from forecourt.functions.measures import EXACT_LITRES, ratio, sum_or_zero
from forecourt.operators.filters import filter_present, project_columns
from forecourt.operators.joins import union_all
from forecourt.operators.series import forward_fill
from forecourt.stock.site_fuel import SITE_FUEL_KEYS, with_site_and_fuel

RATE_OF_SALE_DAYS = 28


def stock_daily_filled(closing_stock: DataFrame, end_date: date) -> DataFrame:
    """Forward-fill the closing stock report to one row per station, product and day."""
    keys = ["service_station", "product"]
    readings = filter_present(closing_stock, *keys, "closing_stock_litres")
    return forward_fill(readings, keys, "date", end_date).select(
        *keys,
        "date",
        date_sub("date", "days_stale").alias("reading_date"),
        col("closing_stock_litres").alias("stock_litres"),
        "days_stale",
    )


def stock_reconciliation(readings: DataFrame, sale_lines: DataFrame) -> DataFrame:
    """Reconcile each stock change against the litres sold since the previous reading.

    ``net_inflow`` is the change not explained by sales: a delivery if positive, a loss if negative.
    """
    return filter_present(stock_periods(readings, sale_lines), "previous_date")


def stock_periods(readings: DataFrame, sale_lines: DataFrame) -> DataFrame:
    """Compute opening stock, closing stock, sales and net inflow between consecutive readings.

    Unlike ``stock_reconciliation``, this includes the first reading per site and fuel, whose
    ``previous_date`` is null.
    """
    site_fuel_window = Window.partitionBy(*SITE_FUEL_KEYS).orderBy("date")
    sold_in_period = col("sold_to_date") - lag("sold_to_date").over(site_fuel_window)
    # Cast below the maximum decimal precision so Spark does not reduce the scale when adding these.
    periods = (
        _daily_stock_and_sales(readings, sale_lines)
        .withColumn(
            "sold_to_date", F.sum("sold").over(site_fuel_window).cast("decimal(34,14)")
        )
        .transform(filter_present, "stock")
        .withColumns(
            {
                "previous_date": lag("date").over(site_fuel_window),
                "opening": lag("stock").over(site_fuel_window),
                "sold": sold_in_period.cast("decimal(34,12)"),
            }
        )
    )
    measures = {
        "opening_litres": col("opening"),
        "closing_litres": col("stock"),
        "sold_litres": col("sold"),
        "net_inflow": col("stock") - col("opening") + col("sold"),
    }
    decimal_columns = named(
        {name: value.cast(EXACT_LITRES) for name, value in measures.items()}
    )
    return periods.select(*SITE_FUEL_KEYS, "date", "previous_date", *decimal_columns)


def stock_days_of_cover(
    readings: DataFrame, sale_lines: DataFrame, lookback_days: int = RATE_OF_SALE_DAYS
) -> DataFrame:
    """Compute days of cover as the latest stock level divided by average daily litres sold.

    Sales are averaged over the ``lookback_days`` ending on the date of the latest reading.
    """
    reading_date = when(col("stock").isNotNull(), col("date"))
    days_of_cover = when(col("daily_litres") > 0, ratio("stock_litres", "daily_litres"))
    return (
        _daily_stock_and_sales(readings, sale_lines)
        .withColumn(
            "reading_date",
            F.max(reading_date).over(Window.partitionBy(*SITE_FUEL_KEYS)),
        )
        .filter(datediff("reading_date", "date").between(0, lookback_days - 1))
        .groupBy(*SITE_FUEL_KEYS, "reading_date")
        .agg(
            max_by("stock", "date").cast("double").alias("stock_litres"),
            (F.sum("sold").cast("double") / lookback_days).alias("daily_litres"),
        )
        .withColumn("days_of_cover", days_of_cover)
    )


def _daily_stock_and_sales(readings: DataFrame, sale_lines: DataFrame) -> DataFrame:
    """Sum ``stock`` and ``sold`` by site and fuel for each day with a reading or a sale.

    ``stock`` is null on days without a reading.
    """
    stock_levels = project_columns(
        readings,
        {
            "site": "service_station",
            "product": "product",
            "date": "date",
            "stock": "amount",
        },
    )
    sales = project_columns(
        sale_lines,
        {
            "site": "site_name",
            "product": "product",
            "date": "sale_date",
            "sold": "litres",
        },
    )
    return (
        with_site_and_fuel(union_all([stock_levels, sales]), "site")
        .groupBy(*SITE_FUEL_KEYS, "date")
        .agg(F.sum("stock").alias("stock"), sum_or_zero("sold").alias("sold"))
    )
