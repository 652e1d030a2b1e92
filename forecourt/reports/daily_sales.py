"""Daily sales by site and product for the four sales channels.

Each channel has a ``*_lines`` function that filters its transactions and renames their columns,
and a ``*_sales`` report that aggregates them. Sale lines store ``litres`` in litres and ``amount``
in cents, both as exact decimals. Streaming input is supported, and ``days=None`` disables the
lookback window.

The date windows differ intentionally: coupon and card sales end at 00:00 on the run date, while
cash and swipe sales have no upper bound.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from forecourt.functions.dates import sale_day
from forecourt.functions.measures import (
    from_hundredths,
    mean,
    price_per_litre,
    whole_units,
)
from forecourt.operators.filters import filter_contains, filter_equals, filter_trailing
from forecourt.settings import LOOKBACK_DAYS

STATION_DAY_KEYS = (
    "sale_date",
    "service_station_id",
    "service_station_name",
    "product",
)
SITE_DAY_KEYS = ("sale_date", "site_id", "site_name", "product")

# Substrings matching redeemed coupons (case-insensitive) and bank-card payments (case-sensitive).
REDEEMED_TOKEN = "SUCCESS"
SWIPE_TOKEN = "SWIPE"


def is_card_debit() -> Column:
    """Return a predicate matching card debits that have not been soft-deleted."""
    return (col("deleted") == 0) & (col("debit_txn") == 1)


def coupon_lines(
    coupon_txn: DataFrame,
    as_of: date,
    days: int | None = LOOKBACK_DAYS,
    word_start: bool = False,
) -> DataFrame:
    """Return successful redemptions. Also matches ``Unsuccessful`` unless ``word_start`` is set."""
    return (
        filter_equals(coupon_txn, deleted=0)
        .transform(filter_trailing, "created_at", as_of, days)
        .transform(
            filter_contains,
            "response_description",
            REDEEMED_TOKEN,
            ignore_case=True,
            word_start=word_start,
        )
        .withColumn("sale_date", sale_day("created_at"))
        .select(*STATION_DAY_KEYS, "litres", "amount", "unit_price")
    )


def card_lines(
    card: DataFrame, as_of: date, days: int | None = LOOKBACK_DAYS
) -> DataFrame:
    """Return fuel-card debits for all products and transaction types."""
    return (
        filter_trailing(card.filter(is_card_debit()), "created_at", as_of, days)
        .withColumn("sale_date", sale_day("created_at"))
        .withColumnRenamed("service_station", "service_station_name")
        .select(*STATION_DAY_KEYS, "litres", "amount", "unit_price", "created_at")
    )


def cash_lines(
    cash: DataFrame, as_of: date, days: int | None = LOOKBACK_DAYS
) -> DataFrame:
    """Return cash sales for all products, dated by ``transacted_at``."""
    return filter_trailing(cash, "transacted_at", as_of, days, bounded=False).select(
        sale_day("transacted_at").alias("sale_date"),
        col("service_stationid").cast("string").alias("site_id"),
        col("service_station").alias("site_name"),
        "product",
        "litres",
        "amount",
    )


def swipe_lines(
    swipe: DataFrame, as_of: date, days: int | None = LOOKBACK_DAYS
) -> DataFrame:
    """Return bank-card payments.

    Terminals identify sites by name only and record volume in hundredths of a litre.
    """
    return (
        filter_contains(swipe, "type", SWIPE_TOKEN)
        .transform(filter_trailing, "created_at", as_of, days, bounded=False)
        .select(
            sale_day("created_at").alias("sale_date"),
            col("site").alias("site_id"),
            col("site").alias("site_name"),
            "product",
            whole_units("litres").alias("litres"),
            "amount",
        )
    )


def coupon_sales(
    coupon_txn: DataFrame,
    as_of: date,
    days: int | None = LOOKBACK_DAYS,
    word_start: bool = False,
) -> DataFrame:
    """Compute daily litres, revenue and unweighted mean price for coupon redemptions."""
    return build_station_report(coupon_lines(coupon_txn, as_of, days, word_start))


def card_sales(
    card: DataFrame, as_of: date, days: int | None = LOOKBACK_DAYS
) -> DataFrame:
    """Compute daily litres, revenue and unweighted mean price for fuel-card debits."""
    return build_station_report(card_lines(card, as_of, days))


def cash_sales(
    cash: DataFrame,
    as_of: date,
    days: int | None = LOOKBACK_DAYS,
    price_in_cents: bool = True,
) -> DataFrame:
    """Compute daily litres, revenue and price per litre for cash sales.

    Revenue is in major currency units, but price is in cents unless ``price_in_cents`` is False.
    """
    totals_df = aggregate_site_sales(cash_lines(cash, as_of, days))
    return totals_df.select(*SITE_DAY_KEYS, *site_metric_columns(price_in_cents))


def swipe_sales(
    swipe: DataFrame, as_of: date, days: int | None = LOOKBACK_DAYS
) -> DataFrame:
    """Compute daily bank-card litres, revenue and price per litre, in the site's currency."""
    totals_df = aggregate_site_sales(swipe_lines(swipe, as_of, days))
    return totals_df.select(*SITE_DAY_KEYS, *site_metric_columns(price_in_cents=False))


def aggregate_site_sales(lines_df: DataFrame) -> DataFrame:
    """Sum cash or swipe ``litres`` and ``amount`` by day, site and product, as exact decimals."""
    return lines_df.groupBy(*SITE_DAY_KEYS).agg(
        F.sum("litres").alias("litres"), F.sum("amount").alias("amount")
    )


def site_metric_columns(price_in_cents: bool) -> list[Column]:
    """Return the litres, revenue and price expressions for ``aggregate_site_sales`` output."""
    amount_col = col("amount") if price_in_cents else whole_units("amount")
    return [
        col("litres").cast("double").alias("total_litres"),
        from_hundredths("amount").alias("total_amount"),
        price_per_litre(amount_col, "litres").alias("avg_price"),
    ]


def build_station_report(lines_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate coupon or card sale lines by day, station and product.

    The result has total litres, revenue and mean price, followed by any ``extra_aggs``.
    """
    return lines_df.groupBy(*STATION_DAY_KEYS).agg(
        F.sum("litres").cast("double").alias("total_litres"),
        from_hundredths(F.sum("amount")).alias("total_amount"),
        (mean("unit_price") / 100).alias("avg_price"),
        *extra_aggs,
    )
