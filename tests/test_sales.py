"""Tests for cross-channel sales: ledger, KPIs, trends, currency conversion and forecasting."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile

from forecourt.quality.names import match_site_and_product_names
from forecourt.sales import channels, figures, queries, trends
from forecourt.sales.currency import normalize_revenue_currency
from forecourt.sales.forecast import forecast_site_litres
from forecourt.sources.tables import ParquetTables, read_table_with_file_schema
from forecourt.sources.text_files import read_csv
from tests.building import AS_OF, collect_sorted_column, day, build_source_tables
from tests.comparing import assert_approx_quantile, assert_rows_equal

MAY_5 = day("2025-05-05")


def build_till_lines(spark, *sales):
    """Build cash sale lines from (date, site, product, litres) tuples."""
    columns = ("transacted_at", "service_station", "product", "litres")
    rows = [dict(zip(columns, (str(sale_date), *rest))) for sale_date, *rest in sales]
    return channels.build_sale_lines(
        build_source_tables(spark, cash_sale=rows), AS_OF, days=None
    )


def test_ledger_combines_numeric_and_named_sites_in_one_id_column(spark):
    sources = build_source_tables(
        spark, card_transaction=[{}], cash_sale=[{}], swipe_transaction=[{}]
    )
    reports = channels.build_channel_reports(sources, AS_OF)
    expected = [
        (MAY_5, "1", "North", "DIESEL", 20, 30, 1.5, "CARD", 2025),
        (MAY_5, "1", "North", "DIESEL", 20, 30, 150, "CASH", 2025),
        (MAY_5, "NORTH", "NORTH", "DIESEL", 0.2, 30, 150, "SWIPE", 2025),
    ]
    assert_rows_equal(channels.sales_ledger(reports), expected)
    detail_df = channels.sales_detail(reports, MAY_5, MAY_5)
    assert_rows_equal(
        detail_df["service_station_id", "site_id"],
        [(1, None), (None, "1"), (None, "NORTH")],
    )


def test_empty_channel_is_zero_in_kpis_and_omitted_from_chart(spark):
    lines = build_till_lines(
        spark, (MAY_5, "A", "OIL", 1234.5), ("2025-06-01", "A", "OIL", 9)
    )
    display_values = dict(
        figures.sales_kpis(lines, None, AS_OF)["metric", "display"].collect()
    )
    assert display_values == {
        "coupon_litres": "0",
        "card_litres": "0",
        "cash_litres": "1,234",
        "swipe_litres": "0",
        "total_litres": "1,234",
        "total_revenue": "$30",
    }
    assert_rows_equal(figures.litres_by_channel(lines, None, AS_OF), [("Cash", 1234.5)])
    assert_rows_equal(figures.sales_date_bounds(lines, AS_OF), [(MAY_5, AS_OF)])


def test_empty_sales_return_run_date_bounds_and_no_subtotals(spark):
    assert_rows_equal(
        figures.sales_date_bounds(build_till_lines(spark), AS_OF), [(AS_OF, AS_OF)]
    )
    ledger_df = channels.sales_ledger(
        channels.build_channel_reports(build_source_tables(spark), AS_OF)
    )
    assert_rows_equal(trends.sales_subtotals(ledger_df), [])


def test_kpis_from_reports_match_kpis_from_transactions(spark, data_dir):
    sources = ParquetTables(spark, data_dir)
    lines = channels.reports_to_sale_lines(
        channels.build_channel_reports(sources, AS_OF)
    )
    expected = queries.sales_kpis(spark, data_dir).collect()
    assert_rows_equal(figures.sales_kpis(lines, None, AS_OF), expected)


def test_yoy_growth_uses_exact_twelve_month_lag_including_null_products(spark):
    lines = build_till_lines(
        spark,
        ("2024-03-09", "A", None, 10),
        ("2025-03-01", "A", None, 15),
        ("2024-03-09", "A", " oil", 0),
        ("2025-03-09", "A", "OIL", 5),
        ("2025-04-09", "A", "OIL", 6),
    )
    growth_df = trends.year_on_year_growth(lines).where("month >= '2025-01-01'")
    expected = [(None, 15, 10, 1.5), ("OIL", 5, 0, None), ("OIL", 6, None, None)]
    assert_rows_equal(
        growth_df["product", "total_litres", "prior_litres", "litres_ratio"], expected
    )


def test_standard_names_merge_spelling_variants_and_keep_null_products(spark):
    sales = [{}] * 5 + [
        {"service_station": "NORHT ", "product": "Deisel"},
        {"product": None},
    ]
    sources = build_source_tables(
        spark, cash_sale=sales, swipe_transaction=[{"litres": 500}]
    )
    matches = match_site_and_product_names(sources)
    standardized_df = trends.sales_by_standard_name(
        channels.build_sale_lines(sources, AS_OF), matches
    )
    assert_rows_equal(
        standardized_df.drop("month"),
        [("North", "DIESEL", 125, 210), ("North", None, 20, 30)],
    )


@pytest.mark.parametrize("chosen", [{}, {"days": 300}])
def test_standard_names_preserve_total_litres_with_or_without_lookback(
    spark, data_dir, chosen
):
    total_df = queries.sales_by_standard_name(spark, data_dir, **chosen).agg(
        F.sum("total_litres")
    )
    lines = channels.build_sale_lines(
        ParquetTables(spark, data_dir), AS_OF, chosen.get("days")
    )
    daily_df = figures.daily_litres(lines, None, AS_OF)
    assert_rows_equal(total_df, daily_df.agg(F.sum("total_litres")).collect())


@pytest.mark.parametrize("job", [queries.sales_ledger, queries.yearly_product_totals])
def test_ledger_and_yearly_totals_are_exported_as_csv(spark, data_dir, tmp_path, job):
    result_df = job(spark, data_dir, out_dir=str(tmp_path)).replace("", None)
    assert not result_df.isEmpty()
    assert_rows_equal(
        read_csv(spark, str(tmp_path / job.__name__), result_df.schema),
        result_df.collect(),
    )


def test_moving_average_zero_fills_missing_days_and_requires_full_window(spark):
    sales = [("2025-05-24", "côte ", "X", 70), ("2025-05-29", "CÔTE", "X", 7)]
    lines = build_till_lines(spark, *sales, (MAY_5, None, "X", 1))
    series_df = trends.litres_moving_average(lines, AS_OF).orderBy("sale_date")
    sites, _, litres, weekly_avg, monthly_avg, days_since_sale = map(
        list, zip(*series_df.collect())
    )
    assert (sites, monthly_avg) == (["CÔTE"] * 8, [None] * 8)
    assert litres == [70, 0, 0, 0, 0, 7, 0, 0]
    assert weekly_avg == [None] * 6 + [11, 1]
    assert days_since_sale == [0, 1, 2, 3, 4, 0, 1, 2]


def test_top_sites_rank_ties_equally_and_compute_share_over_all_sites(spark):
    litres_by_site = {"A": 50, "B": 20.0000001, "C": 19.9999999, "D": 10}
    lines = build_till_lines(
        spark, *((MAY_5, site, "X", litres) for site, litres in litres_by_site.items())
    )
    top_sites_df = trends.top_sites_by_month(lines, places=2).select(
        "site", "position", F.round("share", 6)
    )
    assert_rows_equal(top_sites_df, [("A", 1, 0.5), ("B", 2, 0.2), ("C", 2, 0.2)])


def test_approx_fill_size_quantiles_are_within_rank_tolerance(spark, large_data_dir):
    lines = channels.build_sale_lines(
        ParquetTables(spark, large_data_dir), AS_OF
    ).where("litres > 0")
    fills_df = lines.selectExpr(
        "channel", "trunc(sale_date, 'MM') month", "double(litres) litres"
    )
    groups = fills_df.toArrow().to_pandas().groupby(["channel", "month"]).litres
    estimates = queries.approx_fill_sizes(spark, large_data_dir).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        values = groups.get_group((row.channel, row.month)).to_numpy()
        assert (row.fills, row.max_litres) == (len(values), values.max())
        for column, quantile in trends.FILL_QUANTILES.items():
            assert_approx_quantile(row[column], values, quantile)


def test_foreign_currency_swipes_are_detected_and_converted_using_fuel_price(spark):
    swipes = [
        {"site": "HOME", "litres": 2000, "amount": 3100},
        {"site": "HOME", "litres": 0, "amount": 200},
        {"site": "BORDER", "litres": 2000, "amount": 75_000},
        {"site": "BORDER", "litres": -1000, "amount": -37_500},
        {"site": "border ", "litres": None, "amount": 25_000},
        {"site": "BORDER", "product": None, "amount": 5000, "created_at": "2025-05-04"},
        {
            "site": "BORDER",
            "litres": 2000,
            "amount": 90_000,
            "created_at": "2025-05-07",
        },
        {"site": "UNKNOWN", "litres": 0, "amount": 700, "created_at": "2025-05-07"},
    ]
    sources = build_source_tables(
        spark, card_transaction=[{}], cash_sale=[{}], swipe_transaction=swipes
    )
    expected = [
        (day("2025-05-04"), 0, 0, 0, 2, 2, 50, 50, 25),
        (MAY_5, 0, 30, 30, 58, 118, 718, 625, 25),
        (day("2025-05-07"), 0, 0, 0, 37, 37, 907, 900, 30),
    ]
    assert_rows_equal(
        normalize_revenue_currency(channels.build_sale_lines(sources, AS_OF), AS_OF),
        expected,
    )


def collect_restated_revenue(spark, *swipes):
    """Return daily swipe revenue, foreign amount and exchange rate, with diesel at 1.50 on 5 May."""
    lines = channels.build_sale_lines(
        build_source_tables(spark, cash_sale=[{}], swipe_transaction=swipes), AS_OF
    )
    daily_df = (
        normalize_revenue_currency(lines, AS_OF)
        .where("swipe_revenue != 0")
        .orderBy("sale_date")
    )
    return daily_df["swipe_revenue", "foreign_amount", "exchange_rate"]


def test_foreign_currency_swipe_before_first_domestic_price_is_converted(spark):
    early_swipe = {
        "site": "BORDER",
        "litres": 2000,
        "amount": 15_000_000,
        "created_at": "2025-05-01",
    }
    assert_rows_equal(
        collect_restated_revenue(spark, early_swipe), [(30, 150_000, 5000)]
    )


def test_domestic_outliers_are_not_converted_and_do_not_affect_exchange_rate(spark):
    domestic = {"site": "HOME", "litres": 2000}
    foreign = {"litres": 2000, "amount": 15_000_000}
    outliers = [domestic | {"amount": 5}, domestic | {"amount": 30_000}]
    next_day_outliers = [swipe | {"created_at": "2025-05-06"} for swipe in outliers]
    expected = [(480.05, 150_000, 5000), (300.05, 0, None)]
    assert_rows_equal(
        collect_restated_revenue(
            spark, foreign, *[domestic] * 5, *outliers, *next_day_outliers
        ),
        expected,
    )


def test_inferred_exchange_rates_match_published_rates(spark, large_data_dir):
    rates_df = read_table_with_file_schema(spark, large_data_dir, "exchange_rate")
    published_df = rates_df.where("upper(trim(currency)) = 'XVL' AND rate > 0")
    daily_df = queries.revenue_in_one_currency(spark, large_data_dir)
    relative_error = F.abs(col("exchange_rate") / col("rate") - 1)
    joined_df = daily_df.join(published_df, col("sale_date") == col("date"))
    count, p95_error = joined_df.agg(
        F.count(relative_error), percentile(relative_error, 0.95)
    ).first()
    assert count > 150 and p95_error < 0.05


def test_restated_revenue_reconciles_with_kpis_and_implies_plausible_unit_price(
    spark, data_dir
):
    totals = queries.revenue_in_one_currency(spark, data_dir).groupBy().sum().first()
    kpis = dict(queries.sales_kpis(spark, data_dir)["metric", "value"].collect())
    swipe_price = totals["sum(swipe_revenue)"] / kpis["swipe_litres"]
    coupon_price = totals["sum(coupon_revenue)"] / kpis["coupon_litres"]
    assert totals["sum(reported_revenue)"] == pytest.approx(kpis["total_revenue"])
    assert swipe_price == pytest.approx(coupon_price, rel=0.03)


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    weekday_litres = [100, 100, 100, 100, 200, 80, 20]
    train_dates = [MAY_5 - timedelta(days_ago) for days_ago in range(1, 85)]
    open_site_sales = [
        (sale_date, "OPEN", "X", weekday_litres[sale_date.weekday()])
        for sale_date in train_dates
    ]
    closed_site_sales = [
        (sale_date, "CLOSED", "X", weekday_litres[sale_date.weekday()])
        for sale_date in train_dates[7:]
    ]
    holdout = [(MAY_5, "OPEN", "X", 9999), (MAY_5, "NEW", "X", 5)]
    forecast_df = forecast_site_litres(
        build_till_lines(spark, *open_site_sales, *closed_site_sales, *holdout),
        MAY_5,
        days=7,
    )
    forecast_dates = [MAY_5 + timedelta(n) for n in range(7)]
    expected = [
        ("OPEN", d, 9999 * (d == MAY_5), litres, litres)
        for d, litres in zip(forecast_dates, weekday_litres)
    ]
    assert_rows_equal(
        forecast_df, expected + [("CLOSED", d, 0, 0, 0) for d in forecast_dates]
    )


def test_forecast_is_zero_for_site_with_only_a_refund(spark):
    lines = build_till_lines(spark, (MAY_5 - timedelta(1), "A", "X", -5))
    forecast_df = forecast_site_litres(lines, MAY_5, days=7)
    assert collect_sorted_column(forecast_df, "forecast_litres") == [0] * 7
    assert collect_sorted_column(forecast_df, "baseline_litres") == [-5] + [0] * 6


def test_forecast_beats_seasonal_naive_baseline_on_holdout(spark, large_data_dir):
    forecast_pdf = (
        queries.forecast_site_litres(spark, large_data_dir).toArrow().to_pandas()
    )
    model_sse = ((forecast_pdf.forecast_litres - forecast_pdf.actual_litres) ** 2).sum()
    baseline_sse = (
        (forecast_pdf.baseline_litres - forecast_pdf.actual_litres) ** 2
    ).sum()
    assert set(forecast_pdf.groupby("site").size()) == {14}
    assert (forecast_pdf.forecast_litres >= 0).all()
    assert model_sse < 0.7 * baseline_sse
