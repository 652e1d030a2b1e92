"""Tests for company account metrics."""

from decimal import Decimal

from forecourt.accounts import companies
from forecourt.reports.catalog import REPORTS
from tests.building import AS_OF, at, day, table, build_source_tables
from tests.comparing import assert_rows_equal


def test_running_balance_is_exact_across_months(spark):
    card_df = table(
        spark,
        "card_transaction",
        {"created_at": "2021-01-05", "debit_txn": 0, "amount": 10_000, "pan": None},
        {"created_at": "2021-01-06", "amount": "0.01"},
        {"amount": 3000},
        {"amount": None, "litres": None, "discount": None, "pan": "CARD-2"},
        {"deleted": 1},
        {"debit_txn": 2},
        {"company_id": 9},
        {"created_at": "2025-05-31 00:00:01"},
    )
    statement_df = companies.company_monthly_statement(
        card_df, table(spark, "company", {}), AS_OF
    )
    expected = [
        (
            1,
            day("2021-01-01"),
            "Acme",
            2,
            1,
            20,
            Decimal("0.0001"),
            100,
            1,
            Decimal("99.9999"),
        ),
        (1, day("2025-05-01"), "Acme", 2, 2, 20, 30, 0, 1, Decimal("69.9999")),
    ]
    assert_rows_equal(statement_df, expected)


def test_discount_cost_includes_discounts_omitted_from_report(spark):
    card_df = table(
        spark,
        "card_transaction",
        {"discount_litre": 5, "discount": 100},
        {"discount_litre": 10, "discount": 200},
        {"discount_litre": 0},
        {"company_id": None, "discount_type": None, "litres": None},
    )
    costs_df = companies.discount_cost_by_company(
        card_df, table(spark, "company", {}), AS_OF
    )
    known_company_row = (1, "PER_LITRE", "Acme", 2, 40, 60, 3, 2, 0.075)
    assert_rows_equal(
        costs_df, [known_company_row, (None, None, None, 1, 0, 30, 1, 0, None)]
    )


def test_company_is_idle_without_purchases_in_window(spark):
    timestamps = ["2024-08-04 00:00:00", "2024-08-03 23:59:59", "2025-06-01", None]
    card_df = table(
        spark, "card_transaction", company_id=[1, 2, 2, 3], created_at=timestamps
    )
    idle_df = companies.idle_companies(
        table(spark, "company", id=[1, 2, 3]), card_df, AS_OF
    )
    assert_rows_equal(
        idle_df, [(2, "Acme", 1, at(timestamps[1]), 301), (3, "Acme", 0, None, None)]
    )


def test_coupon_ageing_buckets_change_at_midnight(spark):
    timestamps = [
        "2024-11-30",
        "2024-11-29 23:59:59",
        "2024-05-31",
        "2024-05-30 23:59:59",
    ]
    coupons = [
        {"activation_date": t, "barcode": b}
        for t, b in zip(timestamps, ["1", "01", "1", None])
    ]
    sources = build_source_tables(
        spark, coupon=coupons, coupon_booklet=[{}], company=[{"name": None}]
    )
    expired_df = REPORTS["expired_coupons"].compute(sources, AS_OF)
    ageing_df = companies.expired_coupon_ageing(expired_df, AS_OF)
    assert_rows_equal(ageing_df, [(None, 4, 1, 2, 1, 2, 1, at(timestamps[-1]))])
