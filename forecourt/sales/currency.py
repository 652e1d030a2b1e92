"""Normalize revenue to a base currency, as some sites' bank terminals charge in a foreign one.

Payments record neither currency nor exchange rate, so both are inferred from fuel prices, which
are similar across channels. A site is classified as foreign-currency if most of its swipes are
priced several times higher or lower than that day's coupon, card and cash sales. The daily
exchange rate is the median price ratio at those sites.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    log,
    when,
)

from forecourt.functions.columns import named
from forecourt.functions.measures import ratio, sum_or_zero
from forecourt.functions.text import classify_fuel, normalize_name
from forecourt.operators.filters import filter_date_range, filter_present
from forecourt.operators.joins import union_all
from forecourt.sales.channels import CHANNELS
from forecourt.sources.workspace import materialize

# Prices within this factor of each other are assumed to be in the same currency.
FOREIGN_PRICE_FACTOR = 3.0
# Smaller payments are terminal test transactions and are excluded from price estimates.
MIN_PRICED_CENTS = 100


def normalize_revenue_currency(
    lines_df: DataFrame, end: date, factor: float = FOREIGN_PRICE_FACTOR
) -> DataFrame:
    """Compute daily revenue up to ``end`` in the base currency of coupon, card and cash sales.

    Each channel's ``*_revenue`` and ``total_revenue`` are converted. ``reported_revenue`` is the
    unconverted total and ``foreign_amount`` is its foreign-currency portion. ``exchange_rate`` is
    in foreign units per base unit, and is null on days with no foreign-currency payments.

    A swipe is divided by the rate if its price ratio is close to that rate, or if it has no usable
    price and comes from a foreign-currency site. Missing daily base prices and rates are
    forward-filled, then backward-filled.
    """
    lines_df = filter_date_range(lines_df, "sale_date", None, end).withColumn(
        "fuel", classify_fuel("product")
    )
    is_swipe = col("channel") == "Swipe"
    has_base_price = (
        ~is_swipe & (col("litres") > 0) & (col("amount") >= MIN_PRICED_CENTS)
    )
    daily_df = materialize(
        lines_df.groupBy("sale_date", "channel", "fuel").agg(
            sum_or_zero("amount").cast("double").alias("cents"),
            sum_or_zero("amount", has_base_price).alias("priced_cents"),
            sum_or_zero("litres", has_base_price).alias("priced_litres"),
        )
    )
    swipes_df = materialize(
        _aggregate_swipes_by_price_ratio(
            lines_df.filter(is_swipe), _base_currency_prices(daily_df), factor
        )
    )
    price_ratio = col("multiple")
    rate = col("rate")
    matches_rate = _is_within_factor(price_ratio, rate, factor) & ~_is_within_factor(
        price_ratio, 1, factor
    )
    is_foreign = when(price_ratio.isNull(), col("foreign_site")).otherwise(matches_rate)
    # Safe to broadcast: the rates have one row per calendar day, regardless of sales volume.
    with_rates_df = swipes_df.join(
        broadcast(_estimate_daily_exchange_rates(swipes_df, factor)), "sale_date"
    )

    converted_cents = col("cents") / coalesce(rate, lit(1.0))
    cents_aggs = {
        **{
            f"{c.lower()}_revenue": sum_or_zero(converted_cents, col("channel") == c)
            for c in CHANNELS
        },
        "total_revenue": sum_or_zero(converted_cents),
        "reported_revenue": sum_or_zero("cents"),
        "foreign_amount": sum_or_zero("cents", rate.isNotNull()),
    }
    return (
        union_all(
            [
                daily_df.filter(~is_swipe),
                with_rates_df.withColumn("rate", when(is_foreign, rate)),
            ]
        )
        .groupBy("sale_date")
        .agg(
            *named({name: expr / 100 for name, expr in cents_aggs.items()}),
            F.max(rate).alias("exchange_rate"),
        )
    )


def _is_within_factor(
    value: Column, reference: Column | float, factor: float
) -> Column:
    return value.between(reference / factor, reference * factor)


def _forward_backward_fill(col_name: str, partition_key: str) -> Column:
    """Forward-fill a column by ``sale_date`` per partition, then backward-fill leading nulls."""
    base_window = Window.partitionBy(partition_key)
    windows = (base_window.orderBy("sale_date"), base_window.orderBy(desc("sale_date")))
    return coalesce(
        *(last(col_name, ignorenulls=True).over(window) for window in windows)
    )


def _base_currency_prices(daily_df: DataFrame) -> DataFrame:
    """Compute the base price in cents per litre for each fuel and day with sales in any channel."""
    return (
        filter_present(daily_df, "fuel")
        .groupBy("fuel", "sale_date")
        .agg(ratio(F.sum("priced_cents"), F.sum("priced_litres")).alias("home_price"))
        .withColumn("home_price", _forward_backward_fill("home_price", "fuel"))
    )


def _aggregate_swipes_by_price_ratio(
    swipes_df: DataFrame, prices_df: DataFrame, factor: float
) -> DataFrame:
    """Aggregate swipes by site, day and log price ratio, in bins of width 0.1.

    ``multiple`` is the ratio to the base price, and is null for payments with no usable price.
    """
    cents = col("amount").cast("double")
    price_ratio = ratio(cents, col("litres").cast("double") * col("home_price"))
    has_price = (price_ratio > 0) & (F.abs(cents) >= MIN_PRICED_CENTS)
    is_base_currency = _is_within_factor(col("multiple"), 1, factor)
    foreign_votes = when(is_base_currency, -col("swipes")).when(
        ~is_base_currency, col("swipes")
    )
    return (
        # Safe to broadcast: the prices have two rows per calendar day, regardless of sales volume.
        swipes_df.join(broadcast(prices_df), ["fuel", "sale_date"], "left")
        .withColumns(
            {
                "site": normalize_name("site_name"),
                "multiple": when(has_price, price_ratio),
            }
        )
        .groupBy(
            "channel", "site", "sale_date", F.round(log("multiple"), 1).alias("step")
        )
        .agg(
            sum_or_zero("amount").cast("double").alias("cents"),
            count("*").alias("swipes"),
            avg("multiple").alias("multiple"),
        )
        .withColumn(
            "foreign_site", F.sum(foreign_votes).over(Window.partitionBy("site")) > 0
        )
    )


def _estimate_daily_exchange_rates(swipes_df: DataFrame, factor: float) -> DataFrame:
    is_foreign = col("foreign_site") & ~_is_within_factor(col("multiple"), 1, factor)
    return (
        swipes_df.withColumn("rate", when(is_foreign, col("multiple")))
        .groupBy("channel", "sale_date")
        .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY rate)").alias("rate"))
        .select("sale_date", _forward_backward_fill("rate", "channel").alias("rate"))
    )
