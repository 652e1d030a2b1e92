"""Tests for stock levels and prices."""

import operator
from datetime import timedelta
from itertools import accumulate

import pytest

from forecourt.reports.daily_sales import card_lines
from forecourt.reports.sites import closing_stock
from forecourt.sales.channels import build_sale_lines
from forecourt.sources.tables import read_table
from forecourt.stock import levels, losses, prices, queries
from tests.building import AS_OF, collect_sorted_column, day, table, build_source_tables
from tests.comparing import assert_rows_equal


def may_date(day_of_month):
    return day(f"2025-05-{day_of_month:02}")


def sold(spark, litres_by_day, **other_tables):
    sales = [
        {"transacted_at": str(d), "litres": litres}
        for d, litres in litres_by_day.items()
    ]
    return build_sale_lines(
        build_source_tables(spark, cash_sale=sales, **other_tables), AS_OF
    )


def test_missing_stock_level_is_forward_filled(spark):
    stock_df = table(
        spark,
        "site_stock",
        date=[may_date(29), may_date(30), may_date(31)],
        amount=[-5, None, 0],
    )
    filled_df = levels.stock_daily_filled(closing_stock(stock_df, AS_OF), AS_OF)
    expected = [
        (may_date(29), may_date(29), -5, 0),
        (may_date(30), may_date(29), -5, 1),
        (may_date(31), may_date(31), 0, 0),
    ]
    assert_rows_equal(filled_df.drop("service_station", "product"), expected)


def test_reconciliation_sums_sales_after_previous_reading_through_current_reading(
    spark,
):
    readings_df = table(
        spark,
        "site_stock",
        {"date": may_date(2), "amount": 600},
        {
            "date": may_date(2),
            "amount": 400,
            "service_station": " north",
            "product": "Farm Diesel",
        },
        {"date": may_date(3), "amount": None},
        {"date": may_date(5), "amount": 900},
        {"date": may_date(5), "amount": 1, "product": "PETROL/DIESEL SLOPS"},
        {"date": may_date(6), "amount": 5000},
    )
    litres_by_day = {may_date(2): 1, may_date(3): 30, may_date(5): 40, may_date(7): 2}
    lines = sold(spark, litres_by_day, swipe_transaction=[{"litres": 2050}])
    expected = [
        ("NORTH", "DIESEL", may_date(5), may_date(2), 1000, 900, 90.5, -9.5),
        ("NORTH", "DIESEL", may_date(6), may_date(5), 900, 5000, 0, 4100),
    ]
    assert_rows_equal(levels.stock_reconciliation(readings_df, lines), expected)


def test_days_of_cover_uses_28_day_window_ending_on_latest_reading(spark):
    readings_df = table(
        spark,
        "site_stock",
        {"date": may_date(20), "amount": 1},
        {"date": may_date(29), "amount": 30},
        {"date": may_date(30), "amount": None},
        {"date": may_date(29), "amount": 7, "product": "PETROL"},
    )
    lines = sold(
        spark, {may_date(1): 999, may_date(2): 56, may_date(29): 28, may_date(30): 999}
    )
    expected = [
        ("NORTH", "DIESEL", may_date(29), 30, 3, 10),
        ("NORTH", "PETROL", may_date(29), 7, 0, None),
    ]
    assert_rows_equal(levels.stock_days_of_cover(readings_df, lines), expected)


def test_price_gap_uses_latest_competitor_price_regardless_of_age(spark):
    card_df = table(
        spark,
        "card_transaction",
        {"created_at": "2025-05-01"},
        {"created_at": "2025-05-01", "product": "USD DIESEL", "litres": None},
        {"created_at": "2025-05-02"},
        {"created_at": "2025-05-02", "product": "PETROL"},
        {"created_at": "2025-05-03", "litres": 0},
    )
    dates = ["2020-01-01", "2020-01-01", "2025-05-02"]
    competitor_df = table(
        spark, "price_comparisons", date=dates, competitor_price=[1, 3, 0]
    )
    expected = [
        ("NORTH", "DIESEL", may_date(1), 1.5, day("2020-01-01"), 2, 0.75),
        ("NORTH", "DIESEL", may_date(2), 1.5, may_date(2), 0, None),
        ("NORTH", "PETROL", may_date(2), 1.5, None, None, None),
    ]
    assert_rows_equal(
        prices.competitor_price_gap(card_lines(card_df, AS_OF), competitor_df), expected
    )


def test_reverting_to_earlier_price_starts_new_period(spark):
    prices_by_day = {1: [150, 150, 140], 4: [160, 150], 5: [160], 9: [150, None]}
    sales = [
        {"created_at": str(may_date(d)), "unit_price": p}
        for d in prices_by_day
        for p in prices_by_day[d]
    ]
    expected = [
        (1, "DIESEL", may_date(1), may_date(5), 1.5, None, 2),
        (1, "DIESEL", may_date(5), may_date(9), 1.6, 1.5, 1),
        (1, "DIESEL", may_date(9), None, 1.5, 1.6, 1),
    ]
    assert_rows_equal(
        prices.pump_price_periods(table(spark, "card_transaction", *sales)), expected
    )


def build_tank_periods(spark, **tanks):
    """Build stock periods from each site's (daily litres sold, daily levels starting 1 April)."""
    readings, sales = [], []
    for site, (litres, daily_levels) in tanks.items():
        for day_offset, level in enumerate(daily_levels):
            reading_date = day("2025-04-01") + timedelta(day_offset)
            readings.append(
                {"date": reading_date, "service_station": site, "amount": level}
            )
            sales.append(
                {
                    "transacted_at": str(reading_date),
                    "service_station": site,
                    "litres": litres,
                }
            )
    lines = build_sale_lines(build_source_tables(spark, cash_sale=sales), AS_OF)
    return levels.stock_periods(table(spark, "site_stock", *readings), lines)


def build_declining_levels(*decrements):
    return list(accumulate(decrements, operator.sub, initial=3000))


def test_leak_detection_flags_small_and_large_steady_losses_and_reports_every_tank(
    spark,
):
    def build_levels_with_outlier(factor):
        return [
            level * (factor if n == 5 else 1)
            for n, level in enumerate(build_declining_levels(*[100] * 14))
        ]

    periods_df = build_tank_periods(
        spark,
        SLOW=(100, build_declining_levels(*[103, 104] * 6, -5000)),
        FAST=(100, build_declining_levels(*[130] * 12)),
        IDLE=(0, build_declining_levels(*[240] * 12)),
        NOISY=(100, build_declining_levels(*[124, 80] * 6)),
        SOUND=(100, build_declining_levels(*[101] * 12)),
        ROBBED=(100, build_declining_levels(*[100] * 11, 1000)),
        FILLED=(100, build_declining_levels(*[100] * 6, -5000, *[100] * 6)),
        TENFOLD=(100, build_levels_with_outlier(10)),
        ZERO=(100, build_levels_with_outlier(0)),
        NEW=(100, build_declining_levels(105, 105, 105)),
        ONCE=(100, [3000]),
    )
    expected = [
        ("SLOW", 13, 12, 1200, 42, 0.035, 3.5, True),
        ("FAST", 12, 12, 1200, 360, 0.3, 30, True),
        ("IDLE", 12, 12, 0, 2880, None, 240, True),
        ("NOISY", 12, 12, 1200, 24, 0.02, 2, False),
        ("SOUND", 12, 12, 1200, 12, 0.01, 1, False),
        ("ROBBED", 12, 12, 1200, 900, 0.75, 0, False),
        ("FILLED", 13, 12, 1200, 0, 0, 0, False),
        ("TENFOLD", 14, 12, 1200, 0, 0, 0, False),
        ("ZERO", 14, 12, 1200, 0, 0, 0, False),
        ("NEW", 3, 3, 300, 15, 0.05, 5, False),
        ("ONCE", 0, 0, 0, 0, None, None, False),
    ]
    leaks_df = losses.suspected_tank_leaks(periods_df, table(spark, "fuel_delivery"))
    assert_rows_equal(leaks_df.drop("fuel"), expected)


def test_delivery_shortfall_excludes_leakage_and_accounts_for_all_notes(spark):
    # The tank leaks 10 litres per day. There is no reading on the 5th, and 950 litres arrive by the 6th.
    periods_df = build_tank_periods(
        spark, North=(100, [3000, 2890, 2780, 2670, None, 3400, 3290])
    )
    deliveries = [
        {
            "delivery_id": 1,
            "date": "2025-04-05",
            "litres": 1200,
            "service_station": " NORTH",
        },
        {"delivery_id": 2, "date": "2025-04-06", "litres": -200},
        {"delivery_id": 2, "date": "2025-04-06", "litres": -200},
        {"delivery_id": 3, "date": "2025-04-07", "litres": 5},
        {"delivery_id": 4, "date": "2025-04-07", "litres": None},
        {"delivery_id": 5, "date": "2025-04-01"},
        {"delivery_id": 6, "date": "2025-04-08"},
        {"delivery_id": 7, "date": None},
        {"delivery_id": 8, "date": "2025-04-03", "product": "PETROL"},
        {"delivery_id": 9, "date": "2025-04-03", "service_station": None},
    ]
    deliveries_df = table(spark, "fuel_delivery", *deliveries)
    expected = [
        (day("2025-04-06"), day("2025-04-04"), 2, 1000, 930, 20, 50),
        (day("2025-04-07"), day("2025-04-06"), 2, None, -10, 10, None),
    ]
    assert_rows_equal(
        losses.delivery_shortfalls(periods_df, deliveries_df).drop("site", "fuel"),
        expected,
    )
    assert collect_sorted_column(
        losses.unmatched_notes(periods_df, deliveries_df), "delivery_id"
    ) == [5, 6, 7, 8, 9]


def test_matched_and_unmatched_delivery_counts_sum_to_total(spark, data_dir, tmp_path):
    matched_df = queries.delivery_shortfalls(spark, data_dir, out_dir=str(tmp_path))
    unmatched_df = spark.read.parquet(str(tmp_path / "unmatched_notes"))
    delivery_ids_df = (
        read_table(spark, data_dir, "fuel_delivery").select("delivery_id").distinct()
    )
    assert (
        sum(collect_sorted_column(matched_df, "deliveries")) + unmatched_df.count()
        == delivery_ids_df.count()
    )


def test_leak_and_terminal_reports_use_full_history_unless_days_is_set(spark, data_dir):
    count_columns = {
        queries.suspected_tank_leaks: "periods",
        queries.off_price_terminals: "fuel_sales",
    }
    for job, column in count_columns.items():
        total_count, recent_count = (
            sum(collect_sorted_column(job(spark, data_dir, **options), column))
            for options in ({}, {"days": 300})
        )
        assert total_count > recent_count > 0


def run_off_price_report(spark, **terminals):
    """Run the off-price report on May sales, given as {"day hour": unit_price} per terminal."""
    sales = [
        {"tid": tid, "created_at": f"2025-05-{time}:00", "unit_price": price}
        for tid, prices_by_time in terminals.items()
        for time, price in prices_by_time.items()
    ]
    return prices.off_price_terminals(table(spark, "card_transaction", *sales))


def test_only_terminals_deviating_from_effective_price_are_flagged(spark):
    column_values = {
        "tid": ["T1", "T1", "T2", "T2", None, "", " "],
        "unit_price": [150, 150, 150, 140, 155, 155, 155],
    }
    expected = [
        (1, "T2", 2, 1, may_date(5), 2, 0, 0),
        (1, None, 3, 3, may_date(5), 0, 3, None),
    ]
    assert_rows_equal(
        prices.off_price_terminals(table(spark, "card_transaction", **column_values)),
        expected,
    )


def test_intraday_price_change_does_not_flag_terminals(spark):
    t1_prices = {"04 18": 140, "05 08": 150, "05 10": 150, "05 12": 150, "05 14": 160}
    assert_rows_equal(
        run_off_price_report(
            spark, T1=t1_prices, T2={"05 09": 150, "05 13": 150, "05 15": 160}
        ),
        [],
    )


@pytest.mark.parametrize("price_before", [150, 160])
def test_terminal_with_stale_price_is_flagged_despite_having_more_sales(
    spark, price_before
):
    shared_prices = {"01 08": price_before, "02 08": 150}
    updated_prices = shared_prices | {"05 08": 150, "05 14": 160, "06 12": 160}
    stale_prices = shared_prices | dict.fromkeys(
        ["05 09", "05 15", "06 08", "06 13", "06 20"], 150
    )
    assert_rows_equal(
        run_off_price_report(spark, T1=updated_prices, T2=stale_prices),
        [(1, "T2", 7, 4, may_date(6), 8, 0, 1)],
    )
