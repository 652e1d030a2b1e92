"""Account customer reports: discounted transactions, expired coupons and fuel purchases."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, upper, when

from forecourt.functions.columns import named
from forecourt.functions.dates import sale_day
from forecourt.functions.measures import from_hundredths
from forecourt.functions.text import FUEL_BUCKETS, FuelBucket, in_fuel_bucket
from forecourt.operators.filters import (
    filter_contains,
    filter_discounted,
    filter_older_than,
    filter_present,
    filter_trailing,
)
from forecourt.operators.joins import (
    join_account_names,
    join_company_sales,
    join_coupon_owner,
)
from forecourt.settings import COUPON_VALID_MONTHS, LOOKBACK_DAYS

# Status substring that identifies a redeemable coupon.
ACTIVE_TOKEN = "ACTIVE"


def is_company_sale() -> Column:
    """Return a predicate matching company card purchases, including soft-deleted rows."""
    return (col("debit_txn") == 1) & (upper("transaction_type") == "SALE")


def filter_discounted_postings(
    card: DataFrame,
    as_of: date,
    days: int | None = LOOKBACK_DAYS,
    numeric: bool = False,
) -> DataFrame:
    """Keep terminal card transactions with a per-litre discount; see ``filter_discounted``."""
    return (
        filter_trailing(card, "created_at", as_of, days)
        .transform(filter_present, "tid")
        .transform(filter_discounted, numeric=numeric)
    )


def discounted_transactions(
    card: DataFrame,
    company: DataFrame,
    card_holder: DataFrame,
    as_of: date,
    days: int | None = LOOKBACK_DAYS,
    numeric: bool = False,
) -> DataFrame:
    """Return discounted transactions with company and holder names. Card numbers are unmasked."""
    detail_cols = {
        "description": col("description"),
        "amount": from_hundredths("amount"),
        "discount": from_hundredths("discount"),
        "discount_type": col("discount_type"),
        "litres": col("litres").cast("double"),
        "pan": col("pan"),
        "unit_price": from_hundredths("unit_price"),
        "discount_litre": from_hundredths("discount_litre"),
    }
    discounted_df = filter_discounted_postings(card, as_of, days, numeric).select(
        "created_at", "company_id", "customer_id", *named(detail_cols)
    )
    return join_account_names(discounted_df, company, card_holder).select(
        "created_at", col("company_name").alias("name"), "first_name", *detail_cols
    )


def expired_coupons(
    coupon: DataFrame,
    booklet: DataFrame,
    company: DataFrame,
    as_of: date,
    months: int = COUPON_VALID_MONTHS,
    word_start: bool = False,
) -> DataFrame:
    """Return coupons still marked active ``months`` after activation, with booklet and company.

    The status filter also matches ``INACTIVE`` unless ``word_start`` is set.
    """
    past_expiry_df = filter_older_than(coupon, "activation_date", as_of, months)
    expired_df = filter_contains(
        past_expiry_df, "status", ACTIVE_TOKEN, ignore_case=True, word_start=word_start
    )
    return join_coupon_owner(expired_df, booklet, company).select(
        "barcode",
        "booklet_number",
        "activation_date",
        "company_name",
        col("status").alias("coupon_status"),
    )


def company_fuel(
    company: DataFrame,
    card: DataFrame,
    as_of: date,
    days: int | None = LOOKBACK_DAYS,
    buckets: Sequence[FuelBucket] = FUEL_BUCKETS,
) -> DataFrame:
    """Aggregate sales by day and company name, with amount and litres columns per fuel bucket.

    Buckets overlap, so this uses conditional sums rather than a pivot. Companies with the same
    name are grouped together, and a company whose purchases match no bucket gets a row of zeros.
    """
    sales_df = filter_trailing(card, "created_at", as_of, days).filter(
        is_company_sale()
    )
    sales_df = sales_df.withColumn("date", sale_day("created_at"))
    if not sales_df.isStreaming:
        # Pre-aggregate to cut rows before the join and bucketing. Streams can aggregate only once.
        sales_df = sales_df.groupBy("date", "company_id", "product").agg(
            F.sum("amount").alias("amount"), F.sum("litres").alias("litres")
        )
    agg_exprs = []
    for bucket in buckets:
        in_bucket = in_fuel_bucket("product", bucket)
        cents = F.sum(when(in_bucket, col("amount")).otherwise(0))
        litres = F.sum(when(in_bucket, col("litres")).otherwise(0))
        agg_exprs.append(from_hundredths(cents).alias(f"{bucket.name}_amount"))
        agg_exprs.append(litres.cast("double").alias(f"{bucket.name}_litres"))
    return (
        join_company_sales(company, sales_df)
        .groupBy("date", "company_name")
        .agg(*agg_exprs)
    )
