"""End-to-end job tests covering outputs, failure handling and reruns."""

import shutil
from datetime import timedelta

import pytest
from pyspark.sql.functions import raise_error

from forecourt.plans import backfill, cash_report, rolling_report
from forecourt.plans.dashboard import refresh_pages
from forecourt.plans.export import describe_exports, run_reports
from forecourt.reports import catalog
from forecourt.reports.catalog import DASHBOARD_REPORTS, REPORTS, read_report_csv
from forecourt.reports.daily_sales import card_sales
from forecourt.sales.channels import build_channel_reports, sales_ledger
from forecourt.sources.stored_table import read_stored_table
from forecourt.sources.tables import ParquetTables, table_path
from forecourt.sources.text_files import write_csv
from tests.building import (
    AS_OF,
    read_csv_records,
    get_parquet_mtimes,
    day,
    table,
    build_source_tables,
)
from tests.comparing import assert_rows_equal


def test_reports_round_trip_through_csv_export(spark, data_dir, tmp_path):
    sources = ParquetTables(spark, data_dir)
    counts = dict(run_reports(spark, sources, AS_OF, str(tmp_path)).collect())
    for name, report in REPORTS.items():
        rows = report.compute(sources, AS_OF).replace("", None).collect()
        assert_rows_equal(read_report_csv(spark, str(tmp_path / name), name), rows)
        header, records = read_csv_records(tmp_path / name)
        assert (header, len(records), counts[name]) == (
            report.schema.names,
            len(rows),
            len(rows),
        )


def test_exports_are_overwritten_only_if_all_reports_succeed(spark, tmp_path):
    def run_export(sources):
        return run_reports(
            spark, sources, AS_OF, str(tmp_path), ["cash_sales", "closing_stock"]
        )

    run_export(build_source_tables(spark, cash_sale=[{"product": "OLD"}]))
    before = read_csv_records(tmp_path / "cash_sales")
    sources = build_source_tables(
        spark, cash_sale=[{"product": "NEW"}], site_stock=[{}]
    )
    failing_col = raise_error("source went away").cast("decimal(24,12)")
    with pytest.raises(Exception, match="source went away"):
        run_export(
            sources
            | {"site_stock": sources["site_stock"].withColumn("amount", failing_col)}
        )
    assert read_csv_records(tmp_path / "cash_sales") == before
    assert_rows_equal(
        describe_exports(spark, str(tmp_path), ["closing_stock"]),
        [("closing_stock", 0, None, None, 0)],
    )

    assert_rows_equal(run_export(sources), [("cash_sales", 1), ("closing_stock", 1)])
    _, records = read_csv_records(tmp_path / "cash_sales")
    assert records == [["2025-05-05", "1", "North", "NEW", "20.0", "30.0", "150.0"]]


def test_csv_write_failure_preserves_previous_exports(spark, tmp_path, monkeypatch):
    def run_export(product):
        sources = build_source_tables(
            spark, cash_sale=[{"product": product}], site_stock=[{"product": product}]
        )
        run_reports(
            spark, sources, AS_OF, str(tmp_path), ["cash_sales", "closing_stock"]
        )

    def failing_write_csv(df, path):
        write_csv(df, path)
        if path.endswith("closing_stock"):
            raise OSError("disk full")

    run_export("OLD")
    before = {path.name: read_csv_records(path) for path in tmp_path.iterdir()}
    monkeypatch.setattr(catalog, "write_csv", failing_write_csv)
    with pytest.raises(OSError, match="disk full"):
        run_export("NEW")
    assert {path.name: read_csv_records(path) for path in tmp_path.iterdir()} == before


@pytest.mark.parametrize(
    ("file", "line_end"), [("{}/export.csv", "\n"), ("{}.csv", "\r\n")]
)
def test_dashboard_handles_empty_exports_invalid_dates_and_date_range(
    spark, tmp_path, file, line_end
):
    exports_dir = tmp_path / "exports"
    pages_dir = tmp_path / "pages"
    records = {
        "cash_sales": [
            "2025-05-01,1,A,X,10,1,1",
            "2025-05-02,1,A,X,,2,1",
            "junk,1,A,X,99,9,1",
        ],
        "expired_coupons": ["007,B,junk,Acme,ACTIVE"],
    }

    def write_export(name, *lines):
        path = exports_dir / file.format(name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            line_end.join([",".join(REPORTS[name].schema.names), *lines, ""]).encode()
        )

    for name in DASHBOARD_REPORTS:
        write_export(name, *records.get(name, []))

    def refresh(**date_range):
        manifest = refresh_pages(
            spark, str(exports_dir), str(pages_dir), AS_OF, **date_range
        ).collect()
        return {name: tuple(rest) for name, *rest in manifest}

    first_day = day("2025-05-01")
    second_day = day("2025-05-02")
    manifest = refresh()
    assert len(manifest) == 9
    assert manifest["sales_detail"] == (2, first_day, AS_OF)
    assert manifest["company_fuel_in_range"] == (0, first_day, AS_OF)
    assert manifest["expired_coupons"] == (1, None, None)
    assert refresh(start=second_day, end=second_day)["daily_litres"] == (
        1,
        second_day,
        second_day,
    )
    write_export("expired_coupons", "007,cut short")
    with pytest.raises(Exception, match="expired_coupons"):
        refresh()
    assert_rows_equal(
        spark.read.parquet(str(pages_dir / "daily_litres")), [(second_day, 0)]
    )


def test_daily_usd_sales_include_duplicates_and_null_company_names(spark, tmp_path):
    # Synthetic records: one duplicated, two with empty fields, two without a valid date
    # and one after the run date.
    purchases = ["2025-05-01,Acme,1.5,,,,2,,,"] * 2 + [
        "2025-05-01,,4,,,,,,,",
        "2025-05-02,,,,,,,,,",
    ]
    purchases += [
        f"{date_str},Acme,9,,,,9,,," for date_str in ("junk", "", "2025-06-01")
    ]
    for name in DASHBOARD_REPORTS:
        records = purchases if name == "company_fuel" else []
        header = ",".join(REPORTS[name].schema.names)
        (tmp_path / f"{name}.csv").write_text("\n".join([header, *records, ""]))

    def refresh_daily_sales(start):
        refresh_pages(spark, str(tmp_path), str(tmp_path / "pages"), AS_OF, day(start))
        return spark.read.parquet(str(tmp_path / "pages" / "daily_usd_fuel_sales"))

    assert_rows_equal(
        refresh_daily_sales("2025-05-01"),
        [(day("2025-05-01"), 7, 4), (day("2025-05-02"), 0, 0)],
    )
    assert_rows_equal(refresh_daily_sales("2025-05-03"), [])


def test_upsert_of_late_cash_sales_is_idempotent(spark, tmp_path):
    path = str(tmp_path)
    march_sale = {"transacted_at": "2025-03-03", "product": None}
    initial_df = table(
        spark,
        "cash_sale",
        march_sale | {"litres": None},
        {"transacted_at": "2025-04-04"},
    )
    cash_report.build_cash_report(initial_df, path, AS_OF)
    april_mtimes = get_parquet_mtimes(tmp_path / "month=2025-04-01")
    for load_id in ("late", "later", "late"):
        cash_report.upsert_cash_load(
            table(spark, "cash_sale", march_sale, {}, {}), path, AS_OF, load_id
        )
    cash_report.build_cash_report(initial_df, path, AS_OF)
    expected = [
        (day("2025-03-03"), None, 40, 90, 225, "updated"),
        (day("2025-04-04"), "DIESEL", 20, 30, 150, "unchanged"),
        (day("2025-05-05"), "DIESEL", 80, 120, 150, "inserted"),
    ]
    assert_rows_equal(
        cash_report.read_cash_report(spark, path).drop("site_id", "site_name"), expected
    )
    assert (
        april_mtimes
        and get_parquet_mtimes(tmp_path / "month=2025-04-01") == april_mtimes
    )


@pytest.fixture
def rolling(spark, tmp_path):
    """Return card transactions and the path of their report, built a week before the run date."""
    transactions = [
        ("2024-07-28 00:00", "EXPIRES"),
        ("2024-08-04 00:00", "STAYS"),
        ("2025-05-24 00:00", "MIDNIGHT"),
        ("2025-05-24 00:00", None),
        ("2025-05-24 09:00", None),
        ("2025-05-24 09:00", "MORNING"),
        ("2025-05-31 00:00", "LAST"),
        ("2025-05-31 09:00", "TOO NEW"),
    ]
    card_df = table(
        spark,
        "card_transaction",
        *({"created_at": t, "product": p} for t, p in transactions),
    )
    path = str(tmp_path / "card_report")
    rolling_report.create_card_report(card_df, path, AS_OF - timedelta(7))
    return card_df, path


def assert_stored_report(spark, path, card_df, as_of):
    rebuilt_df = card_sales(card_df, as_of)
    assert_rows_equal(
        spark.read.parquet(path).select(*rebuilt_df.columns), rebuilt_df.collect()
    )


def test_incremental_refresh_matches_rebuild_and_skips_unchanged_partitions(
    spark, rolling
):
    card_df, path = rolling

    def get_mid_window_file_metadata():
        return (
            spark.read.parquet(path)
            .filter("product = 'STAYS'")
            .select("_metadata")
            .first()
        )

    metadata_before = get_mid_window_file_metadata()
    changes_df = rolling_report.advance_card_report(card_df, path, AS_OF)
    expected = [("EXPIRES", 20, "deleted"), (None, 40, "updated")]
    expected += [("MORNING", 20, "inserted"), ("LAST", 20, "inserted")]
    assert_rows_equal(changes_df["product", "total_litres", "change"], expected)
    assert_rows_equal(rolling_report.advance_card_report(card_df, path, AS_OF), [])
    assert_stored_report(spark, path, card_df, AS_OF)
    assert metadata_before and get_mid_window_file_metadata() == metadata_before
    with pytest.raises(ValueError, match="cannot go back"):
        rolling_report.advance_card_report(card_df, path, AS_OF - timedelta(1))


def test_incremental_refresh_handles_gap_longer_than_window(spark, rolling):
    card_df, path = rolling
    rolling_report.advance_card_report(card_df, path, AS_OF + timedelta(300))
    assert_stored_report(spark, path, card_df, AS_OF + timedelta(300))


def test_incremental_refresh_needs_no_state_outside_report_directory(
    spark, tmp_path, rolling
):
    card_df, path = rolling
    copy_dir = tmp_path / "elsewhere"
    shutil.copytree(path, copy_dir / "card_report")
    card_df.write.parquet(table_path(str(tmp_path), "card_transaction"))
    for expected_count in (4, 0):
        changes_df = rolling_report.roll_report_window(
            spark, str(tmp_path), AS_OF, str(copy_dir)
        )
        assert changes_df.count() == expected_count
        assert_stored_report(spark, str(copy_dir / "card_report"), card_df, AS_OF)
    assert spark.catalog.listTables() == []


def test_late_transactions_are_applied_only_within_restatement_window(spark, rolling):
    card_df, path = rolling
    rolling_report.advance_card_report(card_df, path, AS_OF)
    late_rows = [
        {"created_at": "2025-05-24", "product": product}
        for product in ("MIDNIGHT", "LATE")
    ]
    card_df = card_df.union(table(spark, "card_transaction", *late_rows))
    assert_rows_equal(
        rolling_report.advance_card_report(card_df, path, AS_OF, restate_days=6), []
    )
    changes_df = rolling_report.advance_card_report(
        card_df, path, AS_OF, restate_days=7
    )
    assert_rows_equal(
        changes_df["product", "change"], [("MIDNIGHT", "updated"), ("LATE", "inserted")]
    )
    assert_stored_report(spark, path, card_df, AS_OF)


def test_interrupted_backfill_resumes_without_rewriting_completed_months(
    spark, tmp_path, monkeypatch
):
    timestamps = ["2000-01-31 23:59", "2021-02-01", "2021-03-15", "2031-01-01", None]
    sources = build_source_tables(
        spark,
        cash_sale=[{"transacted_at": ts} for ts in timestamps],
        card_transaction=[{"created_at": ts} for ts in timestamps],
    )
    ledger_df = sales_ledger(build_channel_reports(sources, AS_OF, days=None))
    months = backfill.list_sale_months(sources, AS_OF)

    def run_step():
        return backfill.run_backfill_step(
            sources, AS_OF, months, str(tmp_path), limit=2
        )

    def raise_interrupted(*_):
        raise InterruptedError

    assert run_step() == 2
    completed_mtimes = get_parquet_mtimes(tmp_path)
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(backfill, "write_record", raise_interrupted)
        run_step()
    assert backfill.get_completed_months(spark, str(tmp_path), AS_OF) == set(months[:2])
    assert (run_step(), run_step()) == (0, 0)
    assert_rows_equal(read_stored_table(spark, str(tmp_path)), ledger_df.collect())
    assert completed_mtimes.items() < get_parquet_mtimes(tmp_path).items()


def test_subsequent_backfill_rewrites_only_open_month(spark, tmp_path):
    timestamps = ["2025-04-05", "2025-05-05", "2025-05-31 09:00"]
    sources = build_source_tables(
        spark, card_transaction=[{"created_at": ts} for ts in timestamps]
    )
    months = backfill.list_sale_months(sources, AS_OF)
    backfill.run_backfill_step(sources, AS_OF, months, str(tmp_path), limit=9)
    april_mtimes = get_parquet_mtimes(tmp_path / "month=2025-04-01")
    backfill.run_backfill_step(
        sources, AS_OF + timedelta(1), months, str(tmp_path), limit=9
    )
    assert read_stored_table(spark, str(tmp_path)).count() == 3
    assert (
        april_mtimes
        and get_parquet_mtimes(tmp_path / "month=2025-04-01") == april_mtimes
    )


@pytest.mark.parametrize(("restate_days", "litres"), [(0, 20), (30, 20), (31, 40)])
def test_backfill_includes_late_rows_within_restatement_window(
    spark, tmp_path, restate_days, litres
):
    months = [day("2025-04-01")]
    sale = {"created_at": "2025-04-30"}
    for day_offset in (0, 1):
        sources = build_source_tables(spark, card_transaction=[sale] * (1 + day_offset))
        as_of = AS_OF + timedelta(day_offset)
        assert (
            backfill.run_backfill_step(
                sources, as_of, months, str(tmp_path), 9, restate_days
            )
            == 0
        )
    assert_rows_equal(
        read_stored_table(spark, str(tmp_path)).select("total_litres"), [(litres,)]
    )
