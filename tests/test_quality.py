"""Tests for data validation, audits and name matching."""

import pytest
from pyspark.sql.functions import lit

from forecourt.quality import audits, queries
from forecourt.quality.names import match_site_and_product_names, standardize_names
from forecourt.quality.validation import validate_sales
from forecourt.sources.schemas import SALES_TABLES, SchemaMismatchError
from forecourt.sources.tables import read_table, read_table_with_file_schema, table_path
from tests.building import AS_OF, collect_sorted_column, day, table, build_source_tables
from tests.comparing import assert_rows_equal


def test_rows_pass_validation_or_are_quarantined_with_first_failed_rule(
    spark, tmp_path
):
    rows = [{"litres": None}] * 3 + [{"transacted_at": None, "amount": None}] * 2
    rows += [
        {"transacted_at": "2025-05-31 23:59:59", "amount": -100, "created_at": None},
        {"transacted_at": "2025-06-01", "service_station": None},
        {"service_station": "  ", "amount": None},
        {"amount": None},
    ]
    cash_df = table(spark, "cash_sale", *rows)
    totals_df = validate_sales(cash_df, "cash_sale", AS_OF, str(tmp_path))
    expected = [
        ("ok", 2, 29),
        ("repeated", 2, 60),
        ("no_time", 2, 0),
        ("future_time", 1, 30),
    ]
    assert_rows_equal(
        totals_df.drop("source_table"),
        [*expected, ("no_site", 1, 0), ("no_amount", 1, 0)],
    )
    clean_df = read_table_with_file_schema(spark, str(tmp_path / "clean"), "cash_sale")
    quarantine_df = read_table_with_file_schema(
        spark, str(tmp_path / "quarantine"), "cash_sale"
    )
    assert_rows_equal(clean_df.union(quarantine_df.drop("verdict")), cash_df.collect())
    assert clean_df.schema == cash_df.schema
    rerun_totals_df = validate_sales(
        clean_df, "cash_sale", AS_OF, str(tmp_path / "again")
    )
    assert_rows_equal(rerun_totals_df, [("cash_sale", "ok", 2, 29)])


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([{"site": None}, {"site": ""}, {"site": ""}], [("no_site", 3, 90)]),
        ([{"product": None}] * 3, [("ok", 1, 30), ("repeated", 2, 60)]),
        ([{"product": None}, {"product": ""}, {"product": " "}], [("ok", 3, 90)]),
    ],
)
def test_validation_reports_and_stores_only_verdicts_from_current_run(
    spark, tmp_path, rows, expected
):
    name = "swipe_transaction"
    validate_sales(table(spark, name, {}, {}), name, AS_OF, str(tmp_path))
    swipes_df = table(spark, name, *rows)
    assert_rows_equal(
        validate_sales(swipes_df, name, AS_OF, str(tmp_path)).drop("source_table"),
        expected,
    )
    clean_df = read_table_with_file_schema(spark, str(tmp_path / "clean"), name)
    quarantine_df = read_table_with_file_schema(
        spark, str(tmp_path / "quarantine"), name
    )
    assert_rows_equal(
        clean_df.union(quarantine_df.drop("verdict")), swipes_df.collect()
    )


def test_schema_mismatch_fails_validation_before_writing(spark, tmp_path):
    for name in SALES_TABLES:
        df = table(spark, name, {})
        if name == "swipe_transaction":
            df = df.drop("type").withColumn("amount", lit(1.0))
        df.write.parquet(table_path(str(tmp_path), name))
    with pytest.raises(
        SchemaMismatchError, match="type .* is missing; amount .* is double"
    ):
        queries.validate_sales_sources(
            spark, str(tmp_path), out_dir=str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_orphan_audit_checks_foreign_keys_independently_and_flags_nulls(spark):
    sources = build_source_tables(
        spark,
        card_transaction=[
            {"company_id": 9, "deleted": 1},
            {"company_id": 9, "customer_id": None},
        ],
        coupon=[{}],
        coupon_booklet=[{"company_id": 8}],
        company=[{}],
        card_holder=[{}],
    )
    expected = [
        ("card_transaction", "company_id", 9, 2),
        ("card_transaction", "customer_id", None, 1),
        ("coupon_booklet", "company_id", 8, 1),
    ]
    assert_rows_equal(audits.find_orphan_references(sources), expected)


def test_exact_duplicate_coupons_do_not_count_as_barcode_reuse(spark):
    coupons_df = table(
        spark,
        "coupon",
        barcode=["07", "07", "7", "7", "7", None, None],
        coupon_booklet_id=[1, 1, 1, 1, 2, 1, 2],
        status=["ACTIVE"] * 4 + ["INACTIVE"] * 3,
    )
    assert_rows_equal(
        audits.find_duplicate_coupon_barcodes(coupons_df), [("7", 2, 1, 1, 2)]
    )


def test_text_rule_audit_reports_only_misclassified_values(spark):
    def build_rows(column, *values):
        return [{column: value} for value in (*values, None)]

    sources = build_source_tables(
        spark,
        coupon_transaction=build_rows(
            "response_description", "Unsuccessful", "Unsuccessful; success"
        ),
        coupon=build_rows("status", "inactive", "inactive", " ACTIVE"),
        card_transaction=build_rows("discount_litre", -10, 0, 5),
        swipe_transaction=build_rows("type", "Swipe", "swipe SWIPE"),
        cash_sale=build_rows("product", "Battery Water", "Petrol/DIESEL", "OIL"),
    )
    expected = [
        ("coupon_success", "Unsuccessful", 1),
        ("coupon_active", "inactive", 2),
        ("discount_zero", "-10.00", 1),
        ("swipe_case", "Swipe", 1),
        ("lubricant_case", "Battery Water", 1),
    ]
    assert_rows_equal(audits.audit_text_rules(sources), expected)


def test_reconciliation_accounts_for_full_difference_between_card_reports(spark):
    card_df = table(
        spark,
        "card_transaction",
        {"amount": 100, "product": "USD DIESEL"},
        {"amount": 200, "product": "USD DIESEL LITRES"},
        {"amount": 400, "product": None},
        {"amount": 800, "product": "USD PETROL", "company_id": 9},
        {"amount": 1600, "product": "USD PETROL", "deleted": None},
        {"created_at": "2025-05-06", "deleted": 1, "transaction_type": None},
    )
    reconciliation_df = audits.reconcile_card_reports(
        card_df, table(spark, "company", {}), AS_OF
    )
    assert_rows_equal(reconciliation_df, [(day("2025-05-05"), 15, 21, 12, 16, 2)])


@pytest.fixture(scope="module")
def matches(spark):
    def build_station_rows(station_id, name, row_count, created_at="2025-05-05"):
        return [
            {
                "service_station_id": station_id,
                "service_station": name,
                "created_at": created_at,
            }
        ] * row_count

    product_counts = {"OIL 5L": 30, "OIL 1L": 1, "DEISEL": 6, "DEISL": 1, "diesel ": 1}
    sources = build_source_tables(
        spark,
        card_transaction=[
            *build_station_rows(1, "Côte Road", 20, "2024-01-01"),
            *build_station_rows(1, "Harbour View", 5),
            *build_station_rows(1, "Harbor View", 2, "2025-05-30"),
            *build_station_rows(2, "Milton", 30),
            *build_station_rows(3, "Hilton", 2),
        ],
        swipe_transaction=[
            {"site": name} for name in ("COTE  ROAD", "MILTN", "Depot", " ", None)
        ],
        site_stock=[
            {"service_station": "MILTON", "product": name}
            for name, row_count in product_counts.items()
            for _ in range(row_count)
        ],
    )
    return match_site_and_product_names(sources)


def test_sites_match_by_formatting_misspelling_and_id_without_merging_stations(matches):
    expected = [
        ("Côte Road", "Harbour View", 1, "station_id", 20),
        ("COTE  ROAD", "Harbour View", 1, "station_id", 1),
        ("Harbour View", "Harbour View", 1, "exact", 5),
        ("Harbor View", "Harbour View", 1, "misspelling", 2),
        ("Milton", "MILTON", 2, "formatting", 30),
        ("MILTON", "MILTON", 2, "exact", 39),
        ("MILTN", "MILTON", 2, "misspelling", 1),
        ("Hilton", "Hilton", 3, "exact", 2),
        ("Depot", "Depot", None, "exact", 1),
        (" ", None, None, "blank", 1),
    ]
    assert_rows_equal(matches.filter("kind = 'site'").drop("kind"), expected)


def test_product_misspellings_resolve_transitively_without_merging_sizes(
    spark, matches
):
    input_df = table(
        spark, "cash_sale", product=["DEISL", "DEISEL", "OIL 1L", "New", None]
    )
    standardized_df = standardize_names(input_df, "product", matches, "product")
    assert standardized_df.columns == input_df.columns
    assert collect_sorted_column(standardized_df, "product") == [
        None,
        "DIESEL",
        "DIESEL",
        "New",
        "OIL 1L",
    ]


def test_standardized_site_names_map_one_to_one_to_station_ids(spark, data_dir):
    matches_df = queries.match_site_and_product_names(spark, data_dir)
    card_df = read_table(spark, data_dir, "card_transaction")[
        "service_station_id", "service_station"
    ]
    standardized_df = standardize_names(
        card_df.dropna(), "service_station", matches_df, "site"
    )
    pairs = standardized_df.distinct().collect()
    ids, names = map(set, zip(*pairs))
    assert len(pairs) == len(ids) == len(names)
    assert (
        set(collect_sorted_column(matches_df.filter("kind = 'site'"), "standard_name"))
        == names
    )
