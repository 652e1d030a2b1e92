"""Independent DuckDB SQL reference queries for testing the output of the end-to-end jobs."""

from forecourt.reports import sql as reports
from forecourt.reports.catalog import DASHBOARD_REPORTS, REPORTS
from forecourt.sales import sql as sales
from forecourt.sources.schemas import TEXT

REPORT_SQL = {
    "coupon_sales": reports.COUPON_SALES_SQL,
    "card_sales": reports.CARD_SALES_SQL,
    "cash_sales": reports.CASH_SALES_SQL,
    "swipe_sales": reports.SWIPE_SALES_SQL,
    "closing_stock": reports.CLOSING_STOCK_SQL,
    "price_history": reports.PRICE_HISTORY_SQL,
    "discounted_transactions": reports.DISCOUNTED_TRANSACTIONS_SQL,
    "expired_coupons": reports.EXPIRED_COUPONS_SQL,
    "lubricants_cash": reports.LUBRICANTS_CASH_SQL,
    "lubricants_card": reports.LUBRICANTS_CARD_SQL,
    "company_fuel": reports.COMPANY_FUEL_SQL,
}

EXPORT_ALL_REPORTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql})"
    for name, sql in REPORT_SQL.items()
)

_TEXT_COLUMNS = {
    name: ", ".join(field.name for field in report.schema if field.dataType == TEXT)
    for name, report in REPORTS.items()
}

REPORT_CSV_ROUND_TRIP_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS report, count(*) AS row_count,
    min({REPORTS[name].date_column})::DATE AS first_date,
    max({REPORTS[name].date_column})::DATE AS last_date,
    coalesce(sum(length(concat({_TEXT_COLUMNS[name]}))), 0)::BIGINT AS text_length
FROM ({REPORT_SQL[name]})
""" for name in DASHBOARD_REPORTS)

DASHBOARD_REFRESH_SQL = f"""
WITH bounds AS ({sales.SALES_DATE_BOUNDS_SQL}),
sold AS (SELECT * FROM ({sales.UNION_CHANNELS_SQL}) WHERE sale_date <= {reports.RUN_DATE}),
bought AS (
    SELECT * FROM ({reports.COMPANY_FUEL_SQL}) WHERE date >= (SELECT start_date FROM bounds)),
ranged(dataset, row_count) AS (
    SELECT 'sales_kpis', 6
    UNION ALL SELECT 'daily_litres_by_channel', count(DISTINCT (sale_date, channel)) FROM sold
    UNION ALL SELECT 'litres_by_channel', count(DISTINCT channel) FROM sold
    UNION ALL SELECT 'daily_litres', count(DISTINCT sale_date) FROM sold
    UNION ALL SELECT 'sales_detail', count(*) FROM sold
    UNION ALL SELECT 'company_fuel_in_range', count(*) FROM bought
    UNION ALL SELECT 'daily_usd_fuel_sales', count(DISTINCT date) FROM bought)
SELECT *, (SELECT start_date FROM bounds) AS start_date, {reports.RUN_DATE} AS end_date FROM ranged
UNION ALL SELECT 'discounted_transactions', count(*), NULL, NULL
FROM ({reports.DISCOUNTED_TRANSACTIONS_SQL})
UNION ALL SELECT 'expired_coupons', count(*), NULL, NULL FROM ({reports.EXPIRED_COUPONS_SQL})
"""

_CARD_SALES_A_WEEK_EARLIER = reports.CARD_SALES_SQL.replace(
    reports.IN_WINDOW, "BETWEEN DATE '2024-07-28' AND DATE '2025-05-24'"
)
_SAME_KEY = " AND ".join(
    f"this.{name} IS NOT DISTINCT FROM that.{name}"
    for name in ("sale_date", "service_station_id", "service_station_name", "product")
)

ROLL_REPORT_WINDOW_SQL = f"""
WITH earlier AS ({_CARD_SALES_A_WEEK_EARLIER}), later AS ({reports.CARD_SALES_SQL}),
gained AS (
    SELECT *, created_at::DATE AS sale_date, service_station AS service_station_name
    FROM card_transaction
    WHERE deleted = 0 AND debit_txn = 1 AND created_at > DATE '2025-05-24')
SELECT *, 'deleted' AS change FROM earlier AS this ANTI JOIN later AS that ON {_SAME_KEY}
UNION ALL SELECT *, 'inserted' FROM later AS this ANTI JOIN earlier AS that ON {_SAME_KEY}
UNION ALL SELECT *, 'updated' FROM later AS this
WHERE EXISTS (FROM earlier AS that WHERE {_SAME_KEY})
    AND EXISTS (FROM gained AS that WHERE {_SAME_KEY})
"""

BACKFILL_SALES_HISTORY_SQL = f"""
SELECT date_trunc('month', sale_date)::DATE AS month, channel, count(*) AS ledger_rows,
    {sales.LEDGER_SUMS}
FROM ({sales.FULL_LEDGER_SQL}) GROUP BY ALL
"""
