"""DuckDB SQL reference queries for testing the sales analytics independently."""

from forecourt.reports.sql import (
    CARD_SALES_SQL,
    CASH_SALES_SQL,
    COMPANY_FUEL_SQL,
    COUPON_SALES_SQL,
    LUBRICANTS_CARD_SQL,
    LUBRICANTS_CASH_SQL,
    RUN_DATE,
    SWIPE_SALES_SQL,
    WINDOW_START,
)

_IN_DEFAULT_RANGE = "BETWEEN DATE '2024-10-01' AND DATE '2025-03-31'"
_LITRES = "coalesce(sum(total_litres), 0) AS total_litres"
LEDGER_SUMS = f"{_LITRES}, coalesce(sum(total_amount), 0) AS total_amount"
_CHANNEL_LITRES = ", ".join(
    f"coalesce(sum(total_litres) FILTER (lower(channel) = '{name}'), 0) AS {name}_litres"
    for name in ("coupon", "card", "cash", "swipe")
)

UNION_CHANNELS_SQL = f"""
SELECT *, 'Coupon' AS channel FROM ({COUPON_SALES_SQL})
UNION ALL BY NAME SELECT *, 'Card' AS channel FROM ({CARD_SALES_SQL})
UNION ALL BY NAME SELECT *, 'Cash' AS channel FROM ({CASH_SALES_SQL})
UNION ALL BY NAME SELECT *, 'Swipe' AS channel FROM ({SWIPE_SALES_SQL})
"""

SALES_LEDGER_SQL = f"""
SELECT sale_date, coalesce(service_station_id::VARCHAR, site_id) AS service_station_id,
    coalesce(service_station_name, site_name) AS site_name, product, total_litres, total_amount,
    avg_price, upper(channel) AS channel, year(sale_date)::INT AS year
FROM ({UNION_CHANNELS_SQL})
"""

FULL_LEDGER_SQL = SALES_LEDGER_SQL.replace(WINDOW_START, "DATE '0001-01-01'")

_SALES_TO_DATE = f"(SELECT * FROM ({UNION_CHANNELS_SQL}) WHERE sale_date <= {RUN_DATE})"
_LEDGER_TO_DATE = f"""(
SELECT *, date_trunc('month', sale_date)::DATE AS month, upper(trim(site_name, ' ')) AS site
FROM ({SALES_LEDGER_SQL}) WHERE sale_date <= {RUN_DATE})"""

SALES_DATE_BOUNDS_SQL = f"""
SELECT coalesce(min(sale_date), {RUN_DATE}) AS start_date, {RUN_DATE} AS end_date
FROM ({UNION_CHANNELS_SQL})
"""

SALES_KPIS_SQL = f"""
WITH wide AS (
    SELECT {_CHANNEL_LITRES}, {_LITRES}, coalesce(sum(total_amount), 0) AS total_revenue
    FROM {_SALES_TO_DATE})
SELECT metric, value, if(metric = 'total_revenue', '$', '')
    || format('{{:,}}', round_even(round(value, 5), 0)::BIGINT) AS display
FROM (UNPIVOT wide ON COLUMNS(*) INTO NAME metric VALUE value)
"""

DAILY_LITRES_BY_CHANNEL_SQL = f"""
SELECT sale_date, channel, {_LITRES} FROM {_SALES_TO_DATE} GROUP BY ALL
"""

LITRES_BY_CHANNEL_SQL = f"SELECT channel, {_LITRES} FROM {_SALES_TO_DATE} GROUP BY ALL"

DAILY_LITRES_SQL = f"SELECT sale_date, {_LITRES} FROM {_SALES_TO_DATE} GROUP BY ALL"

SALES_DETAIL_SQL = f"""
SELECT * EXCLUDE (channel) FROM ({UNION_CHANNELS_SQL}) WHERE sale_date {_IN_DEFAULT_RANGE}
"""

COMPANY_FUEL_IN_RANGE_SQL = (
    f"SELECT * FROM ({COMPANY_FUEL_SQL}) WHERE date {_IN_DEFAULT_RANGE}"
)

DAILY_USD_FUEL_SALES_SQL = f"""
SELECT date, coalesce(sum(diesel_usd_amount), 0) AS diesel_usd_amount,
    coalesce(sum(petrol_usd_amount), 0) AS petrol_usd_amount
FROM ({COMPANY_FUEL_SQL})
WHERE date BETWEEN (SELECT start_date FROM ({SALES_DATE_BOUNDS_SQL})) AND {RUN_DATE}
GROUP BY ALL
"""

YEARLY_PRODUCT_TOTALS_SQL = f"""
SELECT year, product, {LEDGER_SUMS} FROM ({SALES_LEDGER_SQL}) GROUP BY ALL
"""

YEAR_ON_YEAR_GROWTH_SQL = f"""
WITH monthly AS (
    SELECT date_trunc('month', sale_date)::DATE AS month, upper(trim(product, ' ')) AS product,
        coalesce(sum(total_litres::DECIMAL(30, 12)), 0)::DOUBLE AS total_litres,
        coalesce(sum(total_amount::DECIMAL(30, 4)), 0)::DOUBLE AS total_amount
    FROM ({FULL_LEDGER_SQL}) WHERE sale_date <= {RUN_DATE} GROUP BY 1, 2)
SELECT this.*, prior.total_litres AS prior_litres, prior.total_amount AS prior_amount,
    this.total_litres / nullif(prior.total_litres, 0) AS litres_ratio,
    this.total_amount / nullif(prior.total_amount, 0) AS amount_ratio
FROM monthly AS this LEFT JOIN monthly AS prior
    ON prior.month + INTERVAL 1 YEAR = this.month
    AND prior.product IS NOT DISTINCT FROM this.product
"""

SALES_SUBTOTALS_SQL = f"""
SELECT grouping(month, channel, product)::INT AS level, month, channel, product,
    count(*) AS ledger_rows, {LEDGER_SUMS}
FROM {_LEDGER_TO_DATE} GROUP BY CUBE (month, channel, product) HAVING count(*) > 0
"""

LITRES_MOVING_AVERAGE_SQL = f"""
WITH sold AS (
    SELECT site, sale_date, {_LITRES} FROM {_LEDGER_TO_DATE} WHERE site IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT site,
        unnest(generate_series(min(sale_date), {RUN_DATE}, INTERVAL 1 DAY))::DATE AS sale_date
    FROM sold GROUP BY site),
series AS (
    SELECT site, sale_date, coalesce(total_litres, 0) AS litres,
        if(total_litres IS NULL, NULL, sale_date) AS sold_on
    FROM calendar LEFT JOIN sold USING (site, sale_date))
SELECT site, sale_date, litres,
    if(count(*) OVER one_week = 7, avg(litres) OVER one_week, NULL) AS avg_7d,
    if(count(*) OVER four_weeks = 28, avg(litres) OVER four_weeks, NULL) AS avg_28d,
    (sale_date - max(sold_on) OVER so_far)::INT AS days_without_sales
FROM series
WINDOW so_far AS (PARTITION BY site ORDER BY sale_date),
    one_week AS (PARTITION BY site ORDER BY sale_date ROWS 6 PRECEDING),
    four_weeks AS (PARTITION BY site ORDER BY sale_date ROWS 27 PRECEDING)
"""

TOP_SITES_BY_MONTH_SQL = f"""
WITH totals AS (
    SELECT month, site, {_LITRES}, {_CHANNEL_LITRES}
    FROM {_LEDGER_TO_DATE} WHERE site IS NOT NULL GROUP BY month, site)
SELECT month, site,
    (rank() OVER (PARTITION BY month ORDER BY round(total_litres, 6) DESC))::INT AS position,
    * EXCLUDE (month, site),
    total_litres / nullif(sum(total_litres) OVER (PARTITION BY month), 0) AS share
FROM totals QUALIFY position <= 5
"""

LUBRICANT_SALES_BY_MONTH_SQL = f"""
WITH sold AS (
    SELECT created_at, product, amount / 100 AS amount, true AS cash FROM ({LUBRICANTS_CASH_SQL})
    UNION ALL SELECT created_at, product, amount, false FROM ({LUBRICANTS_CARD_SQL})),
monthly AS (
    SELECT date_trunc('month', created_at)::DATE AS month, upper(trim(product, ' ')) AS product,
        count(*) FILTER (cash) AS cash_rows, count(*) FILTER (NOT cash) AS card_rows,
        coalesce(sum(amount) FILTER (cash), 0) AS cash_amount,
        coalesce(sum(amount) FILTER (NOT cash), 0) AS card_amount,
        coalesce(sum(amount), 0) AS total_amount
    FROM sold GROUP BY 1, 2)
SELECT *, sum(total_amount) OVER (PARTITION BY product, year(month) ORDER BY month)
    AS year_to_date_amount
FROM monthly
"""
