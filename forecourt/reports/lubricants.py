"""Lubricant sales reports. The source data identifies lubricants only as non-fuel products."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.functions.measures import from_hundredths
from forecourt.operators.filters import (
    filter_contains,
    filter_excludes,
    filter_present,
    filter_trailing,
)
from forecourt.settings import LUBRICANT_LOOKBACK_YEARS

# Product substrings to exclude: case-sensitive for cash sales, case-insensitive for card sales.
CASH_NON_LUBRICANT_TOKENS = ("PETROL", "DIESEL", "BATT")
CARD_NON_LUBRICANT_TOKENS = ("PETROL", "DIESEL")


def lubricants_cash(
    cash: DataFrame, as_of: date, years: int = LUBRICANT_LOOKBACK_YEARS
) -> DataFrame:
    """Return cash sales excluding fuel and batteries.

    Sales are dated by ``created_at``, and amounts remain in cents.
    """
    return (
        filter_trailing(cash, "created_at", as_of, years=years)
        .transform(filter_excludes, "product", CASH_NON_LUBRICANT_TOKENS)
        .select("created_at", "product", col("amount").cast("double"))
    )


def lubricants_card(
    card: DataFrame, as_of: date, years: int = LUBRICANT_LOOKBACK_YEARS
) -> DataFrame:
    """Return non-fuel card sales made at a terminal, including batteries and soft-deleted rows."""
    return (
        filter_trailing(card, "created_at", as_of, years=years)
        .transform(filter_present, "tid")
        .transform(
            filter_excludes, "product", CARD_NON_LUBRICANT_TOKENS, ignore_case=True
        )
        .transform(filter_contains, "description", "SALE", ignore_case=True)
        .select(
            "created_at",
            "description",
            "product",
            from_hundredths("amount").alias("amount"),
        )
    )
