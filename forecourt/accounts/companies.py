"""Aggregate metrics per company account.

Transactions can be heavily skewed towards one company, so they are always aggregated before
joining company names or computing running totals.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
)

from forecourt.functions.columns import named
from forecourt.functions.dates import lookback_start, month_start, sale_day
from forecourt.functions.measures import (
    EXACT_LITRES,
    EXACT_MONEY,
    from_hundredths,
    ratio,
    is_multiple_of_ten_units,
    sum_or_zero,
    whole_units,
)
from forecourt.operators.filters import filter_equals, filter_trailing
from forecourt.operators.joins import join_company_name
from forecourt.reports.customers import filter_discounted_postings, is_company_sale
from forecourt.settings import LOOKBACK_DAYS


def company_monthly_statement(
    card_txns: DataFrame, companies: DataFrame, as_of: date
) -> DataFrame:
    """Return exact monthly transaction totals and the running balance for each known company."""
    is_debit = col("debit_txn") == 1
    is_credit = col("debit_txn") == 0
    monthly_totals = (
        filter_equals(card_txns, deleted=0)
        .transform(filter_trailing, "created_at", as_of)
        .filter(is_debit | is_credit)
        .groupBy("company_id", month_start("created_at").alias("month"))
        .agg(
            count("*").alias("transactions"),
            count_distinct("pan").alias("cards"),
            sum_or_zero("litres", is_debit).cast(EXACT_LITRES).alias("litres"),
            sum_or_zero("amount", is_debit).alias("debit_cents"),
            sum_or_zero("amount", is_credit).alias("credit_cents"),
            sum_or_zero("discount", is_debit).alias("discount_cents"),
        )
    )
    window = Window.partitionBy("company_id").orderBy("month")
    money_cols = {
        "debits": whole_units("debit_cents"),
        "credits": whole_units("credit_cents"),
        "discounts": whole_units("discount_cents"),
        "balance": F.sum(whole_units(col("credit_cents") - col("debit_cents"))).over(
            window
        ),
    }
    return join_company_name(monthly_totals, companies, "inner").select(
        "company_id",
        "month",
        "company_name",
        "transactions",
        "cards",
        "litres",
        *named({name: expr.cast(EXACT_MONEY) for name, expr in money_cols.items()}),
    )


def discount_cost_by_company(
    card_txns: DataFrame, companies: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Aggregate discount costs by company and discount type.

    ``unreported_discount`` is the amount missing from the discount report, which treats a
    discount such as 10.00 or 20.00 cents per litre as zero.
    """
    aggregations = {
        "transactions": count("*"),
        "litres": sum_or_zero("litres").cast("double"),
        "amount": from_hundredths(sum_or_zero("amount")),
        "discount": from_hundredths(sum_or_zero("discount")),
        "unreported_discount": from_hundredths(
            sum_or_zero("discount", is_multiple_of_ten_units("discount_litre"))
        ),
    }
    costs = (
        filter_discounted_postings(card_txns, as_of, days, numeric=True)
        .groupBy("company_id", "discount_type")
        .agg(*named(aggregations))
    )
    return join_company_name(costs, companies).select(
        "company_id",
        "discount_type",
        "company_name",
        *aggregations,
        ratio("discount", "litres").alias("discount_per_litre"),
    )


def idle_companies(
    companies: DataFrame, card_txns: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return companies with no purchases in the last ``days`` days.

    The company fuel report omits these companies.
    """
    purchase_stats = (
        filter_trailing(card_txns, "created_at", as_of)
        .filter(is_company_sale())
        .groupBy("company_id")
        .agg(count("*").alias("sales"), F.max("created_at").alias("last_sale_at"))
    )
    last_sale = col("last_sale_at")
    return (
        join_company_name(purchase_stats, companies, "right")
        .filter(last_sale.isNull() | (last_sale < lookback_start(as_of, days)))
        .select(
            "company_id",
            "company_name",
            coalesce("sales", lit(0)).alias("earlier_sales"),
            "last_sale_at",
            datediff(lit(as_of), sale_day(last_sale)).alias("idle_days"),
        )
    )


def expired_coupon_ageing(expired_coupons: DataFrame, as_of: date) -> DataFrame:
    """Count expired coupon report rows per company, bucketed by time since activation."""
    is_recent = col("activation_date") >= lookback_start(as_of, months=6)
    is_old = col("activation_date") < lookback_start(as_of, months=12)
    return expired_coupons.groupBy("company_name").agg(
        count("*").alias("coupons"),
        count_if(is_recent).alias("up_to_6_months"),
        count_if(~is_recent & ~is_old).alias("from_6_to_12_months"),
        count_if(is_old).alias("over_12_months"),
        count_distinct("barcode").alias("barcodes"),
        count_distinct("booklet_number").alias("booklets"),
        F.min("activation_date").alias("oldest_activation"),
    )
