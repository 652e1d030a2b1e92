"""Independent brute-force DuckDB reference queries for testing the fuel-card checks."""

FUEL_CARD_FEATURES_SQL = """
SELECT pan, created_at, company_id, amount::DOUBLE / 100 AS transaction_amount,
    (created_at::DATE - min(created_at::DATE) OVER (PARTITION BY pan))::INT AS account_age_days,
    (count(*) OVER today)::INT AS num_transactions_today,
    avg(amount::DOUBLE) OVER earlier / 100 AS avg_transaction_amount,
    (epoch_us(created_at) - epoch_us(max(created_at) OVER earlier)) / 3600000000
        AS time_since_last_transaction,
    if(isodow(created_at) >= 6, 1, 0) AS weekend_transaction
FROM card_transaction
WHERE deleted = 0 AND debit_txn = 1
    AND pan IS NOT NULL AND created_at IS NOT NULL AND amount IS NOT NULL
WINDOW today AS (PARTITION BY pan, created_at::DATE ORDER BY created_at),
    earlier AS (PARTITION BY pan ORDER BY created_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
"""

FUEL_CARD_RISK_ALERTS_SQL = f"""
WITH rated AS (
    SELECT *, (transaction_amount > 500)::INT AS dear, (account_age_days < 90)::INT AS young,
        (num_transactions_today > 10)::INT AS busy
    FROM ({FUEL_CARD_FEATURES_SQL}))
SELECT pan, created_at::DATE AS sale_date, company_id, name AS company_name,
    count(*) AS flagged_sales, sum(transaction_amount) AS flagged_amount,
    max(0.01 + 0.10 * dear + 0.05 * young + 0.03 * busy)::DOUBLE AS max_risk,
    min(created_at) AS first_flagged_at
FROM rated LEFT JOIN company ON id = company_id
WHERE dear + young + busy >= 2
GROUP BY ALL
"""

CARD_REUSE_ACROSS_STATIONS_SQL = """
WITH visits AS (
    SELECT DISTINCT pan, created_at, service_station_id
    FROM card_transaction WHERE deleted = 0 AND debit_txn = 1)
SELECT visit.*, count(*) AS conflicts, count(DISTINCT other.service_station_id) AS other_stations,
    max(other.created_at) AS nearest_at,
    first(other.service_station_id ORDER BY other.created_at DESC, other.service_station_id)
        AS nearest_station_id
FROM visits AS visit JOIN visits AS other
    ON other.pan = visit.pan AND other.service_station_id <> visit.service_station_id
    AND other.created_at BETWEEN visit.created_at - INTERVAL 600 SECOND AND visit.created_at
GROUP BY ALL
"""

LINKED_CARD_HOLDERS_SQL = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, pan FROM card_transaction
    WHERE deleted = 0 AND customer_id IS NOT NULL AND pan IS NOT NULL),
links(holder, other) AS (
    SELECT DISTINCT one.customer_id, two.customer_id FROM uses AS one JOIN uses AS two USING (pan)),
reached(holder, other) AS (
    SELECT * FROM links
    UNION
    SELECT reached.holder, links.other FROM reached JOIN links ON links.holder = reached.other)
SELECT holder AS customer_id, min(other) AS group_id, count(DISTINCT other) AS group_holders,
    count(DISTINCT pan) AS group_cards
FROM reached JOIN uses ON uses.customer_id = other
GROUP BY holder HAVING group_holders > 1
"""
