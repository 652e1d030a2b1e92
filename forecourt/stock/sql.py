"""Independent DuckDB reference queries for testing the stock and price analytics."""

from forecourt.reports.sql import (
    CARD_SALES_SQL,
    CLOSING_STOCK_SQL,
    IN_WINDOW,
    RUN_DATE,
    WINDOW_START,
)

_FUEL_TYPE_EXPR = """CASE
    WHEN product ILIKE '%DIESEL%' AND product NOT ILIKE '%PETROL%' THEN 'DIESEL'
    WHEN product ILIKE '%PETROL%' AND product NOT ILIKE '%DIESEL%' THEN 'PETROL' END"""

_READINGS_AND_SALES_CTES = f"""
readings AS (
    SELECT upper(trim(service_station, ' ')) AS site, {_FUEL_TYPE_EXPR} AS fuel, date, sum(amount) AS stock
    FROM site_stock
    WHERE date {IN_WINDOW} AND site IS NOT NULL AND fuel IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL),
sold(sold_at, name, product, litres) AS (
    SELECT created_at, service_station_name, product, litres FROM coupon_transaction
    WHERE created_at {IN_WINDOW} AND deleted = 0 AND response_description ILIKE '%SUCCESS%'
    UNION ALL SELECT created_at, service_station, product, litres FROM card_transaction
    WHERE created_at {IN_WINDOW} AND deleted = 0 AND debit_txn = 1
    UNION ALL SELECT transacted_at, service_station, product, litres FROM cash_sale
    WHERE transacted_at >= {WINDOW_START}
    UNION ALL SELECT created_at, site, product, litres * 0.01 FROM swipe_transaction
    WHERE created_at >= {WINDOW_START} AND contains(type, 'SWIPE')),
sales AS (
    SELECT upper(trim(name, ' ')) AS site, {_FUEL_TYPE_EXPR} AS fuel, sold_at::DATE AS sale_date,
        sum(litres) AS litres
    FROM sold GROUP BY ALL)"""

STOCK_DAILY_FILLED_SQL = f"""
WITH readings AS (SELECT * FROM ({CLOSING_STOCK_SQL}) WHERE COLUMNS(*) IS NOT NULL),
calendar AS (
    SELECT service_station, product,
        unnest(generate_series(min(date), {RUN_DATE}, INTERVAL 1 DAY))::DATE AS date
    FROM readings GROUP BY service_station, product)
SELECT service_station, product, calendar.date, readings.date AS reading_date,
    closing_stock_litres AS stock_litres, (calendar.date - readings.date)::INT AS days_stale
FROM calendar ASOF JOIN readings USING (service_station, product, date)
"""

STOCK_RECONCILIATION_SQL = f"""
WITH {_READINGS_AND_SALES_CTES},
steps AS (
    SELECT site, fuel, date, lag(date) OVER tank AS previous_date,
        lag(stock) OVER tank AS opening_litres, stock AS closing_litres
    FROM readings WINDOW tank AS (PARTITION BY site, fuel ORDER BY date)),
explained AS (
    SELECT *, (
        SELECT coalesce(sum(litres), 0)::DECIMAL(38, 12) FROM sales
        WHERE sales.site = steps.site AND sales.fuel = steps.fuel
            AND sale_date > previous_date AND sale_date <= date) AS sold_litres
    FROM steps WHERE previous_date IS NOT NULL)
SELECT *, closing_litres - opening_litres + sold_litres AS net_inflow FROM explained
"""

_FULL_HISTORY_REPLACEMENT = (WINDOW_START, "DATE '0001-01-01'")

_PERIOD_LOSS_CTES = f"""
notes AS (
    SELECT DISTINCT *, upper(trim(service_station, ' ')) AS site, {_FUEL_TYPE_EXPR} AS fuel
    FROM fuel_delivery),
billed AS (
    SELECT periods.*, count(delivery_id) AS deliveries,
        if(count(litres) = count(delivery_id), sum(litres), NULL) AS billed_litres
    FROM ({STOCK_RECONCILIATION_SQL.replace(*_FULL_HISTORY_REPLACEMENT)}) AS periods
    LEFT JOIN notes ON notes.site = periods.site AND notes.fuel = periods.fuel
        AND notes.date > previous_date AND notes.date <= periods.date
    GROUP BY ALL),
measured AS (
    SELECT *, date - previous_date AS days, -net_inflow::DOUBLE AS lost,
        0.1::DOUBLE * greatest(abs(opening_litres), abs(closing_litres))::DOUBLE AS jump,
        net_inflow::DOUBLE - coalesce(billed_litres::DOUBLE, 0) AS unbilled
    FROM billed),
rated AS (
    SELECT *, deliveries = 0 AND lost >= -jump AND lost <= greatest(
        jump, if(2 * greatest(lag(unbilled) OVER tank, lead(unbilled) OVER tank) > lost, 0, lost)
    ) AS quiet
    FROM measured WINDOW tank AS (PARTITION BY site, fuel ORDER BY date))"""

SUSPECTED_TANK_LEAKS_SQL = f"""
WITH {_READINGS_AND_SALES_CTES.replace(*_FULL_HISTORY_REPLACEMENT)}, {_PERIOD_LOSS_CTES},
tanks AS (
    SELECT site, fuel, count(quiet) AS periods, count(*) FILTER (quiet) AS quiet_periods,
        coalesce(sum(sold_litres) FILTER (quiet), 0)::DOUBLE AS sold,
        coalesce(-sum(net_inflow) FILTER (quiet), 0)::DOUBLE AS lost_litres,
        sum(days) FILTER (quiet) AS quiet_days,
        quantile_cont(lost / days, [0.25, 0.5, 0.75]) FILTER (quiet) AS q
    FROM (SELECT DISTINCT site, fuel FROM readings) LEFT JOIN rated USING (site, fuel)
    GROUP BY site, fuel)
SELECT site, fuel, periods, quiet_periods, sold AS sold_litres, lost_litres,
    lost_litres / nullif(sold, 0) AS loss_share, q[2] AS daily_loss,
    quiet_periods >= 10 AND q[2] >= 1 AND q[2] >= 0.015 * sold / quiet_days
        AND q[2] * sqrt(quiet_periods) >= 3 * 0.93 * (q[3] - q[1]) AS leak_suspected
FROM tanks
"""

DELIVERY_SHORTFALLS_SQL = f"""
WITH {_PERIOD_LOSS_CTES},
allowed AS (
    SELECT *, round((days * greatest(
        median(lost / days) FILTER (quiet) OVER (PARTITION BY site, fuel), 0
    ))::DECIMAL(34, 12), 6)::DECIMAL(38, 12) AS usual_loss
    FROM rated)
SELECT site, fuel, date, previous_date, deliveries, billed_litres, net_inflow, usual_loss,
    billed_litres - net_inflow - usual_loss AS shortfall_litres
FROM allowed WHERE deliveries > 0
"""

STOCK_DAYS_OF_COVER_SQL = f"""
WITH {_READINGS_AND_SALES_CTES},
latest AS (
    SELECT site, fuel, max(date) AS reading_date, arg_max(stock, date)::DOUBLE AS stock_litres
    FROM readings GROUP BY ALL),
rated AS (
    SELECT *, (
        SELECT coalesce(sum(litres), 0)::DOUBLE / 28 FROM sales
        WHERE sales.site = latest.site AND sales.fuel = latest.fuel
            AND sale_date BETWEEN reading_date - 27 AND reading_date) AS daily_litres
    FROM latest)
SELECT *, if(daily_litres > 0, stock_litres / daily_litres, NULL) AS days_of_cover FROM rated
"""

COMPETITOR_PRICE_GAP_SQL = f"""
WITH own AS (
    SELECT upper(trim(service_station_name, ' ')) AS site, {_FUEL_TYPE_EXPR} AS fuel, sale_date,
        sum(total_amount) / sum(total_litres) AS own_price
    FROM ({CARD_SALES_SQL})
    WHERE site IS NOT NULL AND fuel IS NOT NULL
        AND total_litres IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL HAVING sum(total_litres::DECIMAL(30, 12)) > 0),
seen AS (
    SELECT upper(trim(site, ' ')) AS site, {_FUEL_TYPE_EXPR} AS fuel, date AS survey_date,
        avg(competitor_price::DOUBLE) AS competitor_price
    FROM price_comparisons WHERE date IS NOT NULL AND competitor_price IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT own.*, survey_date, competitor_price, own_price / nullif(competitor_price, 0) AS price_ratio
FROM own ASOF LEFT JOIN seen
    ON own.site = seen.site AND own.fuel = seen.fuel AND sale_date >= survey_date
"""

_DAILY_PUMP_PRICES_CTES = f"""
debits AS (
    SELECT *, {_FUEL_TYPE_EXPR} AS fuel, created_at::DATE AS sale_date
    FROM card_transaction
    WHERE deleted = 0 AND debit_txn = 1 AND fuel IS NOT NULL AND created_at IS NOT NULL
        AND service_station_id IS NOT NULL AND unit_price IS NOT NULL),
daily AS (
    SELECT service_station_id, fuel, sale_date, unit_price AS pump_price
    FROM debits GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY service_station_id, fuel, sale_date ORDER BY count(*) DESC, unit_price) = 1)"""

PUMP_PRICE_PERIODS_SQL = f"""
WITH {_DAILY_PUMP_PRICES_CTES},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY service_station_id, fuel ORDER BY sale_date)
        - row_number() OVER (PARTITION BY service_station_id, fuel, pump_price ORDER BY sale_date)
        AS run
    FROM daily),
periods AS (
    SELECT service_station_id, fuel, min(sale_date) AS valid_from,
        pump_price::DOUBLE / 100 AS price, count(*) AS sale_days
    FROM runs GROUP BY service_station_id, fuel, pump_price, run)
SELECT service_station_id, fuel, valid_from, lead(valid_from) OVER pump AS valid_to, price,
    lag(price) OVER pump AS previous_price, sale_days
FROM periods WINDOW pump AS (PARTITION BY service_station_id, fuel ORDER BY valid_from)
"""

OFF_PRICE_TERMINALS_SQL = f"""
WITH {_DAILY_PUMP_PRICES_CTES},
sales AS (
    SELECT service_station_id AS station, upper(trim(product, ' ')) AS goods, sale_date,
        nullif(trim(tid, ' '), '') AS terminal, created_at, unit_price, litres
    FROM debits),
charges AS (
    SELECT station, goods, sale_date, terminal, unit_price, count(*) AS sales,
        min(created_at) AS first_at, max(created_at) AS last_at,
        unit_price IS DISTINCT FROM lag(unit_price) OVER (
            PARTITION BY station, goods, terminal ORDER BY last_at, unit_price) AS is_new
    FROM sales WHERE terminal IS NOT NULL GROUP BY 1, 2, 3, 4, 5),
votes AS (
    SELECT *,
        last_at = max(last_at) OVER (PARTITION BY station, goods, sale_date, terminal) AS ends,
        max(first_at) FILTER (is_new) OVER (
            PARTITION BY station, goods, terminal ORDER BY last_at, unit_price) AS adopted_at
    FROM charges),
prices AS (
    SELECT station, goods, sale_date, unit_price, sum(sales) AS sold, min(first_at) AS since,
        row_number() OVER (PARTITION BY station, goods, sale_date ORDER BY
            count(*) FILTER (ends) DESC, max(adopted_at) FILTER (ends) DESC, sum(sales) DESC,
            unit_price DESC) AS place
    FROM votes GROUP BY 1, 2, 3, 4),
days AS (
    SELECT station, goods, sale_date, unit_price AS closing, since, if(
        unit_price = lag(unit_price) OVER (PARTITION BY station, goods ORDER BY sale_date),
        unit_price,
        (SELECT first(other.unit_price ORDER BY other.sold DESC, other.unit_price DESC)
         FROM prices AS other
         WHERE other.station = own.station AND other.goods = own.goods
            AND other.sale_date = own.sale_date AND other.since < own.since)) AS earlier
    FROM prices AS own WHERE place = 1),
charged AS (
    SELECT *, (unit_price - if(created_at < since, earlier, closing))::DOUBLE / 100 AS excess,
        count(*) FILTER (excess <> 0) OVER shift AS off, count(*) OVER shift AS made
    FROM sales LEFT JOIN days USING (station, goods, sale_date)
    WINDOW shift AS (PARTITION BY station, terminal, sale_date))
SELECT station AS service_station_id, terminal AS tid, count(*) AS fuel_sales,
    count(*) FILTER (excess <> 0) AS off_price_sales,
    max(sale_date) FILTER (excess <> 0) AS last_off_price,
    coalesce(sum(greatest(-excess, 0) * litres), 0) AS undercharged,
    coalesce(sum(greatest(excess, 0) * litres), 0) AS overcharged,
    if(terminal IS NULL, NULL, count(DISTINCT sale_date) FILTER (off >= 3 AND 2 * off > made))
        AS stuck_days
FROM charged GROUP BY station, terminal HAVING off_price_sales > 0
"""
