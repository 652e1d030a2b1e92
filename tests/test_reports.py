"""Tests for the standard reports' business rules, using hand-calculated expected results."""

import pytest

from forecourt.functions.text import FuelBucket
from forecourt.reports import queries
from forecourt.reports.catalog import REPORTS
from forecourt.reports.customers import (
    company_fuel,
    discounted_transactions,
    expired_coupons,
)
from forecourt.reports.daily_sales import (
    card_sales,
    cash_sales,
    coupon_sales,
    swipe_sales,
)
from forecourt.reports.lubricants import lubricants_card, lubricants_cash
from forecourt.reports.sites import closing_stock, price_history
from forecourt.session import session_settings
from tests.building import (
    AS_OF,
    at,
    collect_sorted_column,
    read_csv_records,
    day,
    table,
    build_source_tables,
)
from tests.comparing import assert_rows_equal

METRIC_COLUMNS = ("total_litres", "total_amount", "avg_price")

# Timestamps around both window boundaries. Litres are powers of two, so each sum
# identifies the rows it includes.
WINDOW_BOUNDARY_CASES = {
    "2024-08-03 23:59:59": 1,
    "2024-08-04 00:00:00": 2,
    "2025-05-31 00:00:00": 4,
    "2025-05-31 00:00:01": 8,
    "2031-01-01 00:00:00": 16,
    None: 32,
}


@pytest.fixture(scope="module")
def accounts(spark):
    return table(spark, "company", {}), table(spark, "card_holder", {})


@pytest.mark.parametrize(
    ("report", "source", "time", "litres"),
    [
        (coupon_sales, "coupon_transaction", "created_at", [2, 4]),
        (card_sales, "card_transaction", "created_at", [2, 4]),
        (cash_sales, "cash_sale", "transacted_at", [2, 12, 16]),
        (swipe_sales, "swipe_transaction", "created_at", [0.02, 0.12, 0.16]),
    ],
)
def test_only_coupon_and_card_windows_end_at_run_date(
    spark, report, source, time, litres
):
    df = table(
        spark,
        source,
        **{time: list(WINDOW_BOUNDARY_CASES)},
        litres=list(WINDOW_BOUNDARY_CASES.values())
    )
    assert collect_sorted_column(report(df, AS_OF), "total_litres") == litres


def test_unbounded_lookback_excludes_only_null_timestamps(spark):
    cash_df = table(
        spark,
        "cash_sale",
        transacted_at=list(WINDOW_BOUNDARY_CASES),
        litres=list(WINDOW_BOUNDARY_CASES.values()),
    )
    assert collect_sorted_column(
        cash_sales(cash_df, AS_OF, days=None), "total_litres"
    ) == [1, 2, 12, 16]


def test_success_filter_matches_unsuccessful_unless_word_start_is_set(spark):
    responses = ["success", "Unsuccessful", "Declined", "", None]
    coupons_df = table(spark, "coupon_transaction", response_description=responses)
    assert collect_sorted_column(coupon_sales(coupons_df, AS_OF), "total_litres") == [
        40
    ]
    assert collect_sorted_column(
        coupon_sales(coupons_df, AS_OF, word_start=True), "total_litres"
    ) == [20]


def test_card_price_is_unweighted_mean_of_non_deleted_debits(spark):
    card_df = table(
        spark,
        "card_transaction",
        {"litres": 10, "amount": 1000, "unit_price": 100},
        {"litres": 30, "amount": 6000, "unit_price": 200},
        {"litres": None, "amount": -500, "unit_price": None},
        {"deleted": 1},
        {"deleted": None},
        {"debit_txn": 0},
    )
    assert_rows_equal(
        card_sales(card_df, AS_OF),
        [(day("2025-05-05"), 1, "North", "DIESEL", 40, 65, 1.5)],
    )


def test_grouping_keys_match_exactly_and_include_null(spark):
    card_df = table(
        spark, "card_transaction", product=["OIL", "OIL", "Oil", "OIL ", None, None]
    )
    report_df = card_sales(card_df, AS_OF).select("product", "total_litres")
    assert_rows_equal(report_df, [("OIL", 40), ("Oil", 20), ("OIL ", 20), (None, 40)])


def test_cash_price_defaults_to_cents(spark):
    cash_df = table(
        spark, "cash_sale", product=["DIESEL", "OIL", "MAP"], litres=[20, 0, None]
    )
    expected = [(20, 30, 150), (0, 30, None), (None, 30, None)]
    assert_rows_equal(cash_sales(cash_df, AS_OF).select(*METRIC_COLUMNS), expected)
    assert collect_sorted_column(
        cash_sales(cash_df, AS_OF, price_in_cents=False), "avg_price"
    ) == [None, None, 1.5]


def test_swipe_sales_convert_centilitres_and_match_type_case_sensitively(spark):
    swipes_df = table(
        spark, "swipe_transaction", type=["POS SWIPE", "swipe", None], litres=[2000] * 3
    )
    expected = [(day("2025-05-05"), "NORTH", "NORTH", "DIESEL", 20, 30, 1.5)]
    assert_rows_equal(swipe_sales(swipes_df, AS_OF), expected)


def test_closing_stock_sums_tanks_within_inclusive_date_range(spark):
    dates = ["2024-08-03", "2024-08-04", "2025-05-31", "2025-05-31", "2025-06-01"]
    stock_df = table(spark, "site_stock", date=dates, amount=[1, None, 100, 250, 2])
    assert collect_sorted_column(
        closing_stock(stock_df, AS_OF), "closing_stock_litres"
    ) == [None, 350]


def test_competitor_price_is_an_unrounded_mean(spark):
    prices_df = table(spark, "price_comparisons", competitor_price=[1, 0, 0, None])
    assert collect_sorted_column(price_history(prices_df, AS_OF), "price") == [1 / 3]


def test_discount_filter_drops_multiples_of_ten_unless_numeric_is_set(spark, accounts):
    card_df = table(
        spark, "card_transaction", discount_litre=[0, 0.5, 5, 10, -20, 100.01, None]
    )
    text_filtered_df = discounted_transactions(card_df, *accounts, AS_OF)
    numeric_filtered_df = discounted_transactions(
        card_df, *accounts, AS_OF, numeric=True
    )
    assert collect_sorted_column(text_filtered_df, "discount_litre") == [
        0.005,
        0.05,
        1.0001,
    ]
    assert collect_sorted_column(numeric_filtered_df, "discount_litre") == [
        -0.2,
        0.005,
        0.05,
        0.1,
        1.0001,
    ]


def test_discount_report_includes_deleted_rows_and_unmatched_accounts(spark, accounts):
    rows = [
        {"deleted": 1, "tid": ""},
        {"company_id": 9},
        {"customer_id": None},
        {"tid": None},
    ]
    report_df = discounted_transactions(
        table(spark, "card_transaction", *rows), *accounts, AS_OF
    )
    assert_rows_equal(
        report_df["name", "first_name"],
        [("Acme", "Sam"), (None, "Sam"), ("Acme", None)],
    )


def test_staged_discount_report_preserves_null_keys_null_strings_and_duplicates(
    spark, accounts
):
    null_row = {"company_id": None, "customer_id": None, "pan": None, "amount": None}
    card_df = table(
        spark,
        "card_transaction",
        {},
        {},
        null_row,
        null_row,
        {"customer_id": 9, "pan": ""},
    )
    expected = [("Acme", "Sam", "CARD-1", 30), (None,) * 4] * 2 + [
        ("Acme", None, "", 30)
    ]
    broadcast_join_rows = discounted_transactions(card_df, *accounts, AS_OF).collect()
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = discounted_transactions(card_df, *accounts, AS_OF)
        assert_rows_equal(report_df["name", "first_name", "pan", "amount"], expected)
        assert_rows_equal(report_df, broadcast_join_rows)
        assert_rows_equal(
            discounted_transactions(card_df.limit(0), *accounts, AS_OF), []
        )


def test_expired_coupons_use_exclusive_cutoff_and_require_matching_company(
    spark, accounts
):
    coupons_df = table(
        spark,
        "coupon",
        {"barcode": "007", "activation_date": "2025-02-27 23:59:59"},
        {"barcode": "008", "status": "Inactive"},
        {"activation_date": "2025-02-28"},
        {"activation_date": None},
        {"status": "REDEEMED"},
        {"coupon_booklet_id": 2},
        {"coupon_booklet_id": 3},
    )
    lookup_dfs = (
        table(spark, "coupon_booklet", id=[1, 2], company_id=[1, 9]),
        accounts[0],
    )
    assert collect_sorted_column(
        expired_coupons(coupons_df, *lookup_dfs, AS_OF), "barcode"
    ) == ["007", "008"]
    assert_rows_equal(
        expired_coupons(coupons_df, *lookup_dfs, AS_OF, word_start=True),
        [("007", "B-1", at("2025-02-27 23:59:59"), "Acme", "ACTIVE")],
    )


def test_lubricant_reports_differ_in_battery_filter_case_sensitivity_and_units(spark):
    column_values = {
        "product": ["BATTERY", "OIL", "Diesel Additive", "PETROL", None],
        "amount": [500] * 5,
    }
    cash_report_df = lubricants_cash(table(spark, "cash_sale", **column_values), AS_OF)
    card_report_df = lubricants_card(
        table(spark, "card_transaction", **column_values), AS_OF
    )
    assert_rows_equal(
        cash_report_df["product", "amount"], [("OIL", 500), ("Diesel Additive", 500)]
    )
    assert_rows_equal(card_report_df["product", "amount"], [("OIL", 5), ("BATTERY", 5)])


def test_company_fuel_allows_overlapping_buckets_and_groups_by_company_name(spark):
    names = ["Twin", "Twin", "Oil", None, "Idle"]
    company_df = table(spark, "company", id=[1, 2, 3, 4, 5], name=names)
    card_df = table(
        spark,
        "card_transaction",
        {"company_id": 1, "product": "usd diesel litres", "deleted": 1},
        {"company_id": 2, "product": "USD PETROL", "transaction_type": "sale"},
        {"company_id": 3, "product": "ENGINE OIL"},
        {"company_id": 4, "product": "PETROL LITRES", "litres": None},
        {"company_id": 5, "transaction_type": "SALE "},
        {"company_id": 9, "product": "USD DIESEL"},
    )
    expected = [
        ("Twin", 30, 20, 30, 20, 30, 20, 0, 0),
        ("Oil", 0, 0, 0, 0, 0, 0, 0, 0),
        (None, 0, 0, 0, 0, 0, 0, 30, None),
    ]
    assert_rows_equal(company_fuel(company_df, card_df, AS_OF).drop("date"), expected)


def test_company_fuel_accepts_custom_buckets(spark, accounts):
    card_df = table(
        spark, "card_transaction", product=["ENGINE OIL", "Grease", "DIESEL"]
    )
    report_df = company_fuel(
        accounts[0], card_df, AS_OF, buckets=[FuelBucket("oil", "OIL", ("GREASE",))]
    )
    assert_rows_equal(report_df["oil_amount", "oil_litres"], [(60, 40)])


def test_reports_match_declared_schemas(spark):
    empty_sources = build_source_tables(spark)
    for name, report in REPORTS.items():
        expected_dtypes = [
            (field.name, field.dataType.simpleString()) for field in report.schema
        ]
        assert report.compute(empty_sources, AS_OF).dtypes == expected_dtypes, name


@pytest.mark.parametrize(
    ("export", "sorted_by", "descending"),
    [
        (queries.cash_sales, 1, False),
        (queries.discounted_transactions, 1, True),
        (queries.company_fuel, 2, False),
    ],
)
def test_exports_are_sorted_across_files(
    spark, data_dir, tmp_path, export, sorted_by, descending
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        report_df = export(spark, data_dir, out_dir=str(tmp_path))
    export_dir = tmp_path / export.__name__
    header, records = read_csv_records(export_dir)
    sort_keys = [record[:sorted_by] for record in records]
    assert len(list(export_dir.glob("*.csv"))) > 1
    assert (header, len(records)) == (report_df.columns, report_df.count())
    assert sort_keys == sorted(sort_keys, reverse=descending)
