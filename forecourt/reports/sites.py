"""Daily tank stock and competitor prices. Names are not normalized and gaps are not filled."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.measures import mean
from forecourt.operators.filters import filter_trailing
from forecourt.settings import LOOKBACK_DAYS


def closing_stock(
    stock: DataFrame, as_of: date, days: int | None = LOOKBACK_DAYS
) -> DataFrame:
    """Sum closing stock in litres across tanks, by day, station and product."""
    return (
        filter_trailing(stock, "date", as_of, days)
        .groupBy("date", "service_station", "product")
        .agg(F.sum("amount").cast("double").alias("closing_stock_litres"))
    )


def price_history(
    prices: DataFrame, as_of: date, days: int | None = LOOKBACK_DAYS
) -> DataFrame:
    """Compute the mean competitor price by day, site and product."""
    return (
        filter_trailing(prices, "date", as_of, days)
        .groupBy("date", "site", "product")
        .agg(mean("competitor_price").alias("price"))
    )
