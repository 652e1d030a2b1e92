"""Check that every job expressible in SQL returns the same columns, types and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt.accounts import queries as accounts
from forecourt.accounts import sql as accounts_sql
from forecourt.archive import queries as archive
from forecourt.archive import sql as archive_sql
from forecourt.cards import queries as cards
from forecourt.cards import sql as cards_sql
from forecourt.fraud import queries as fraud
from forecourt.fraud import sql as fraud_sql
from forecourt.plans import backfill, dashboard, export, rolling_report
from forecourt.plans import sql as plans_sql
from forecourt.quality import queries as quality
from forecourt.quality import sql as quality_sql
from forecourt.reports import queries as reports
from forecourt.reports import sql as reports_sql
from forecourt.sales import queries as sales
from forecourt.sales import sql as sales_sql
from forecourt.stock import queries as stock
from forecourt.stock import sql as stock_sql
from tests.comparing import assert_matches_sql
from tests.scrambled import add_edge_case_rows

SQL_BY_QUERY = {
    export.export_all_reports: plans_sql.EXPORT_ALL_REPORTS_SQL,
    export.report_csv_round_trip: plans_sql.REPORT_CSV_ROUND_TRIP_SQL,
    dashboard.dashboard_refresh: plans_sql.DASHBOARD_REFRESH_SQL,
    rolling_report.roll_report_window: plans_sql.ROLL_REPORT_WINDOW_SQL,
    backfill.backfill_sales_history: plans_sql.BACKFILL_SALES_HISTORY_SQL,
    reports.coupon_sales: reports_sql.COUPON_SALES_SQL,
    reports.card_sales: reports_sql.CARD_SALES_SQL,
    reports.cash_sales: reports_sql.CASH_SALES_SQL,
    reports.swipe_sales: reports_sql.SWIPE_SALES_SQL,
    reports.closing_stock: reports_sql.CLOSING_STOCK_SQL,
    reports.price_history: reports_sql.PRICE_HISTORY_SQL,
    reports.discounted_transactions: reports_sql.DISCOUNTED_TRANSACTIONS_SQL,
    reports.expired_coupons: reports_sql.EXPIRED_COUPONS_SQL,
    reports.lubricants_cash: reports_sql.LUBRICANTS_CASH_SQL,
    reports.lubricants_card: reports_sql.LUBRICANTS_CARD_SQL,
    reports.company_fuel: reports_sql.COMPANY_FUEL_SQL,
    sales.sales_date_bounds: sales_sql.SALES_DATE_BOUNDS_SQL,
    sales.sales_kpis: sales_sql.SALES_KPIS_SQL,
    sales.daily_litres_by_channel: sales_sql.DAILY_LITRES_BY_CHANNEL_SQL,
    sales.litres_by_channel: sales_sql.LITRES_BY_CHANNEL_SQL,
    sales.daily_litres: sales_sql.DAILY_LITRES_SQL,
    sales.union_channels: sales_sql.UNION_CHANNELS_SQL,
    sales.sales_detail: sales_sql.SALES_DETAIL_SQL,
    sales.company_fuel_in_range: sales_sql.COMPANY_FUEL_IN_RANGE_SQL,
    sales.daily_usd_fuel_sales: sales_sql.DAILY_USD_FUEL_SALES_SQL,
    sales.sales_ledger: sales_sql.SALES_LEDGER_SQL,
    sales.yearly_product_totals: sales_sql.YEARLY_PRODUCT_TOTALS_SQL,
    sales.year_on_year_growth: sales_sql.YEAR_ON_YEAR_GROWTH_SQL,
    sales.sales_subtotals: sales_sql.SALES_SUBTOTALS_SQL,
    sales.litres_moving_average: sales_sql.LITRES_MOVING_AVERAGE_SQL,
    sales.top_sites_by_month: sales_sql.TOP_SITES_BY_MONTH_SQL,
    sales.lubricant_sales_by_month: sales_sql.LUBRICANT_SALES_BY_MONTH_SQL,
    stock.stock_daily_filled: stock_sql.STOCK_DAILY_FILLED_SQL,
    stock.stock_reconciliation: stock_sql.STOCK_RECONCILIATION_SQL,
    stock.suspected_tank_leaks: stock_sql.SUSPECTED_TANK_LEAKS_SQL,
    stock.delivery_shortfalls: stock_sql.DELIVERY_SHORTFALLS_SQL,
    stock.stock_days_of_cover: stock_sql.STOCK_DAYS_OF_COVER_SQL,
    stock.competitor_price_gap: stock_sql.COMPETITOR_PRICE_GAP_SQL,
    stock.pump_price_periods: stock_sql.PUMP_PRICE_PERIODS_SQL,
    stock.off_price_terminals: stock_sql.OFF_PRICE_TERMINALS_SQL,
    accounts.company_monthly_statement: accounts_sql.COMPANY_MONTHLY_STATEMENT_SQL,
    accounts.discount_cost_by_company: accounts_sql.DISCOUNT_COST_BY_COMPANY_SQL,
    accounts.idle_companies: accounts_sql.IDLE_COMPANIES_SQL,
    accounts.expired_coupon_ageing: accounts_sql.EXPIRED_COUPON_AGEING_SQL,
    quality.validate_sales_sources: quality_sql.VALIDATE_SALES_SOURCES_SQL,
    quality.table_profile: quality_sql.TABLE_PROFILE_SQL,
    quality.orphan_references: quality_sql.ORPHAN_REFERENCES_SQL,
    quality.reused_coupon_barcodes: quality_sql.REUSED_COUPON_BARCODES_SQL,
    quality.text_rule_audit: quality_sql.TEXT_RULE_AUDIT_SQL,
    quality.card_report_reconciliation: quality_sql.CARD_REPORT_RECONCILIATION_SQL,
    archive.parse_archived_exports: archive_sql.PARSE_ARCHIVED_EXPORTS_SQL,
    archive.merge_archived_exports: archive_sql.MERGE_ARCHIVED_EXPORTS_SQL,
    archive.restated_archive_figures: archive_sql.RESTATED_ARCHIVE_FIGURES_SQL,
    fraud.preview_rows: fraud_sql.PREVIEW_ROWS_SQL,
    fraud.class_balance: fraud_sql.CLASS_BALANCE_SQL,
    fraud.amount_histogram_by_class: fraud_sql.AMOUNT_HISTOGRAM_BY_CLASS_SQL,
    fraud.account_age_box_stats: fraud_sql.ACCOUNT_AGE_BOX_STATS_SQL,
    fraud.correlation_matrix: fraud_sql.CORRELATION_MATRIX_SQL,
    fraud.fraud_rate_by_merchant: fraud_sql.FRAUD_RATE_BY_MERCHANT_SQL,
    fraud.fraud_rate_by_weekend: fraud_sql.FRAUD_RATE_BY_WEEKEND_SQL,
    fraud.fraud_risk_score: fraud_sql.FRAUD_RISK_SCORE_SQL,
    fraud.risk_threshold_curve: fraud_sql.RISK_THRESHOLD_CURVE_SQL,
    fraud.screen_accuracy: fraud_sql.SCREEN_ACCURACY_SQL,
    fraud.confusion_matrix: fraud_sql.CONFUSION_MATRIX_SQL,
    fraud.classification_report: fraud_sql.CLASSIFICATION_REPORT_SQL,
    fraud.fraud_feature_table: fraud_sql.FRAUD_FEATURE_TABLE_SQL,
    fraud.fraud_feature_drift: fraud_sql.FRAUD_FEATURE_DRIFT_SQL,
    fraud.standardize_features: fraud_sql.STANDARDIZE_FEATURES_SQL,
    cards.fuel_card_features: cards_sql.FUEL_CARD_FEATURES_SQL,
    cards.fuel_card_risk_alerts: cards_sql.FUEL_CARD_RISK_ALERTS_SQL,
    cards.card_reuse_across_stations: cards_sql.CARD_REUSE_ACROSS_STATIONS_SQL,
    cards.linked_card_holders: cards_sql.LINKED_CARD_HOLDERS_SQL,
}


@pytest.fixture(scope="module")
def awkward_dir(spark, data_dir, tmp_path_factory):
    out_dir = str(tmp_path_factory.mktemp("awkward"))
    add_edge_case_rows(spark, data_dir, out_dir)
    return out_dir


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Yield a comparison future for each selected job. They are small, so they run concurrently."""

    def compare(job):
        return assert_matches_sql(
            job(spark, awkward_dir), SQL_BY_QUERY[job], awkward_dir
        )

    selected_jobs = [
        t.callspec.params["job"]
        for t in request.session.items
        if t.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(compare, job) for job in selected_jobs}


@pytest.mark.parametrize("job", SQL_BY_QUERY)
def test_job_matches_reference_sql(comparisons, job):
    row_count = comparisons[job].result()
    assert row_count > 0
