"""Audits that show where the reports drop, misclassify or double-count rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from forecourt.functions.columns import any_of, named
from forecourt.functions.dates import sale_day
from forecourt.functions.measures import (
    EXACT_MONEY,
    is_multiple_of_ten_units,
    sum_or_zero,
    whole_units,
)
from forecourt.functions.text import FUEL_BUCKETS, has_token, in_fuel_bucket
from forecourt.operators.filters import filter_present, filter_trailing
from forecourt.operators.joins import union_all
from forecourt.reports.customers import ACTIVE_TOKEN, is_company_sale
from forecourt.reports.daily_sales import REDEEMED_TOKEN, SWIPE_TOKEN, is_card_debit
from forecourt.reports.lubricants import CASH_NON_LUBRICANT_TOKENS
from forecourt.settings import LOOKBACK_DAYS
from forecourt.sources.tables import Tables

# (source table, foreign key column, target table whose id it references)
FOREIGN_KEYS = (
    ("card_transaction", "company_id", "company"),
    ("card_transaction", "customer_id", "card_holder"),
    ("coupon", "coupon_booklet_id", "coupon_booklet"),
    ("coupon_booklet", "company_id", "company"),
)


def find_orphan_references(tables: Tables) -> DataFrame:
    """Return unmatched foreign key values, including null, with the row count of each."""
    return union_all(
        tables[table]
        .groupBy(
            lit(table).alias("source_table"),
            lit(column).alias("source_column"),
            col(column).alias("missing_id"),
        )
        .agg(count("*").alias("row_count"))
        .join(tables[target], col("missing_id") == col("id"), "left_anti")
        for table, column, target in FOREIGN_KEYS
    )


def find_duplicate_coupon_barcodes(coupon_df: DataFrame) -> DataFrame:
    """Return barcodes shared by multiple coupons, which could be redeemed more than once.

    Exact duplicate rows are treated as resends of the same coupon and counted once.
    """
    is_active = has_token("status", ACTIVE_TOKEN, ignore_case=True, word_start=True)
    return (
        filter_present(coupon_df, "barcode")
        .distinct()
        .groupBy("barcode")
        .agg(
            count("*").alias("coupons"),
            count_if(is_active).alias("active_coupons"),
            F.min("coupon_booklet_id").alias("first_booklet_id"),
            F.max("coupon_booklet_id").alias("last_booklet_id"),
        )
        .filter(col("coupons") > 1)
    )


def audit_text_rules(tables: Tables) -> DataFrame:
    """Return values likely misclassified by the reports' loose text matching, with row counts."""
    discount = col("discount_litre")
    rules = {
        "coupon_success": (
            "coupon_transaction",
            "response_description",
            _matches_only_mid_word("response_description", REDEEMED_TOKEN),
        ),
        "coupon_active": (
            "coupon",
            "status",
            _matches_only_mid_word("status", ACTIVE_TOKEN),
        ),
        "discount_zero": (
            "card_transaction",
            "discount_litre",
            (discount != 0) & is_multiple_of_ten_units(discount),
        ),
        "swipe_case": (
            "swipe_transaction",
            "type",
            _matches_only_ignoring_case("type", SWIPE_TOKEN),
        ),
        "lubricant_case": (
            "cash_sale",
            "product",
            _matches_only_ignoring_case("product", *CASH_NON_LUBRICANT_TOKENS),
        ),
    }
    flagged_df = union_all(
        tables[table]
        .filter(is_misclassified)
        .select(lit(rule).alias("rule"), col(column).cast("string").alias("value"))
        for rule, (table, column, is_misclassified) in rules.items()
    )
    return flagged_df.groupBy("rule", "value").agg(count("*").alias("row_count"))


def reconcile_card_reports(
    card_df: DataFrame, company_df: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Reconcile daily revenue between the card sales and company fuel reports.

    ``company_fuel_amount`` is exactly ``card_sales_amount`` minus ``only_card_sales``, plus
    ``only_company_fuel``, plus ``counted_again`` for products that match multiple buckets.
    """
    bucket_count = sum(
        in_fuel_bucket("product", bucket).cast("int") for bucket in FUEL_BUCKETS
    )
    in_card_sales = col("in_card_sales")
    in_company_fuel = col("in_company_fuel")
    amount = col("amount")
    match_count = col("hits")
    totals_cents = {
        "card_sales_amount": sum_or_zero(amount, in_card_sales),
        "company_fuel_amount": sum_or_zero(amount * match_count),
        "only_card_sales": sum_or_zero(amount, in_card_sales & (match_count == 0)),
        "only_company_fuel": sum_or_zero(amount, ~in_card_sales & (match_count > 0)),
        "counted_again": sum_or_zero(amount * (match_count - 1), match_count > 1),
    }
    return (
        filter_trailing(card_df, "created_at", as_of, days)
        .join(company_df.select("id"), col("company_id") == col("id"), "left")
        .withColumn("in_card_sales", is_card_debit().eqNullSafe(True))
        .withColumn("in_company_fuel", is_company_sale() & col("id").isNotNull())
        .filter(in_card_sales | in_company_fuel)
        .withColumn("sale_date", sale_day("created_at"))
        # Pre-aggregate so that bucket matching runs per product and day, not per transaction.
        .groupBy("sale_date", "product", in_card_sales, in_company_fuel)
        .agg(F.sum(amount).alias("amount"))
        .withColumn("hits", when(in_company_fuel, bucket_count).otherwise(0))
        .groupBy("sale_date")
        .agg(
            *named(
                {
                    name: whole_units(value).cast(EXACT_MONEY)
                    for name, value in totals_cents.items()
                }
            )
        )
    )


def _matches_only_mid_word(column: str, token: str) -> Column:
    contains_token = has_token(column, token, ignore_case=True)
    return contains_token & ~has_token(column, token, ignore_case=True, word_start=True)


def _matches_only_ignoring_case(column: str, *tokens: str) -> Column:
    matches_case = any_of(has_token(column, token) for token in tokens)
    return ~matches_case & any_of(
        has_token(column, token, ignore_case=True) for token in tokens
    )
