"""Joins from transactions and coupons to their accounts, and unions by column name.

The holder and booklet tables grow with the business, so they are broadcast only while they fit the
broadcast threshold. Above it, ``join_lookup`` salts hot or null company, holder and booklet keys.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame

from forecourt.operators.filters import project_columns
from forecourt.operators.skew import can_broadcast, join_lookup
from forecourt.sources.workspace import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Iterable[str]
) -> list[Column]:
    """Build a join condition that treats null keys as equal, as ``groupBy`` does."""
    return [left[name].eqNullSafe(right[name]) for name in keys]


def join_company_name(
    df: DataFrame, company: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``company_name`` to aggregated rows by joining on ``company_id``."""
    return df.join(_company_names(company), "company_id", how)


def join_account_names(
    card: DataFrame, company: DataFrame, card_holder: DataFrame
) -> DataFrame:
    """Add ``company_name`` and the holder's ``first_name`` to card rows, or null if unmatched.

    A non-broadcast join reads its input twice, so the rows are materialized first to avoid
    recomputing them. Pass only the rows and columns that are needed.
    """
    holders = project_columns(
        card_holder, {"customer_id": "id", "first_name": "first_name"}
    )
    spread_by = ["created_at", "pan"]
    for key, lookup in (
        ("company_id", _company_names(company)),
        ("customer_id", holders),
    ):
        if not (card.isStreaming or can_broadcast(lookup)):
            card = materialize(card)
        card = join_lookup(card, lookup, [key], "left", spread_by)
    return card


def join_company_sales(company: DataFrame, card: DataFrame) -> DataFrame:
    """Inner join card rows to companies, adding ``company_name`` and dropping unmatched rows."""
    return join_company_name(card, company, "inner")


def join_coupon_owner(
    coupon: DataFrame, booklet: DataFrame, company: DataFrame
) -> DataFrame:
    """Add ``booklet_number``, ``company_id`` and ``company_name``, dropping unmatched coupons."""
    booklets = booklet.withColumnRenamed("id", "coupon_booklet_id")
    spread_by = ["barcode", "activation_date"]
    with_booklet = join_lookup(
        coupon, booklets, ["coupon_booklet_id"], "inner", spread_by
    )
    return join_lookup(
        with_booklet, _company_names(company), ["company_id"], "inner", spread_by
    )


def _company_names(company: DataFrame) -> DataFrame:
    return project_columns(company, {"company_id": "id", "company_name": "name"})
