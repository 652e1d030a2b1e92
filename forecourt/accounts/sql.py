"""Independent DuckDB reference queries for testing the company account analytics."""

from forecourt.reports.sql import EXPIRED_COUPONS_SQL, IN_WINDOW, RUN_DATE, WINDOW_START

COMPANY_MONTHLY_STATEMENT_SQL = f"""
WITH months AS (
    SELECT company_id, date_trunc('month', created_at)::DATE AS month, name AS company_name,
        count(*) AS transactions, count(DISTINCT pan) AS cards,
        coalesce(sum(litres) FILTER (debit_txn = 1), 0) AS litres,
        coalesce(sum(amount * 0.01) FILTER (debit_txn = 1), 0) AS debits,
        coalesce(sum(amount * 0.01) FILTER (debit_txn = 0), 0) AS credits,
        coalesce(sum(discount * 0.01) FILTER (debit_txn = 1), 0) AS discounts
    FROM card_transaction JOIN company ON id = company_id
    WHERE deleted = 0 AND debit_txn IN (0, 1) AND created_at <= {RUN_DATE}
    GROUP BY ALL)
SELECT *, sum(credits - debits) OVER (PARTITION BY company_id ORDER BY month) AS balance
FROM months
"""

DISCOUNT_COST_BY_COMPANY_SQL = f"""
WITH costs AS (
    SELECT company_id, discount_type, name AS company_name, count(*) AS transactions,
        coalesce(sum(litres), 0)::DOUBLE AS litres,
        coalesce(sum(amount), 0)::DOUBLE / 100 AS amount,
        coalesce(sum(discount), 0)::DOUBLE / 100 AS discount,
        coalesce(sum(discount) FILTER (contains(discount_litre::VARCHAR, '0.00')), 0)::DOUBLE / 100
            AS unreported_discount
    FROM card_transaction LEFT JOIN company ON id = company_id
    WHERE created_at {IN_WINDOW} AND tid IS NOT NULL AND discount_litre <> 0
    GROUP BY ALL)
SELECT *, discount / nullif(litres, 0) AS discount_per_litre FROM costs
"""

IDLE_COMPANIES_SQL = f"""
WITH sales AS (
    SELECT company_id, created_at FROM card_transaction
    WHERE debit_txn = 1 AND upper(transaction_type) = 'SALE' AND created_at <= {RUN_DATE})
SELECT id AS company_id, name AS company_name, count(created_at) AS earlier_sales,
    max(created_at) AS last_sale_at, ({RUN_DATE} - max(created_at)::DATE)::INT AS idle_days
FROM company LEFT JOIN sales ON id = sales.company_id
GROUP BY id, name HAVING count(*) FILTER (created_at >= {WINDOW_START}) = 0
"""

EXPIRED_COUPON_AGEING_SQL = f"""
SELECT company_name, count(*) AS coupons,
    count(*) FILTER (activation_date >= DATE '2024-11-30') AS up_to_6_months,
    count(*) FILTER (activation_date >= DATE '2024-05-31' AND activation_date < DATE '2024-11-30')
        AS from_6_to_12_months,
    count(*) FILTER (activation_date < DATE '2024-05-31') AS over_12_months,
    count(DISTINCT barcode) AS barcodes, count(DISTINCT booklet_number) AS booklets,
    min(activation_date) AS oldest_activation
FROM ({EXPIRED_COUPONS_SQL}) GROUP BY company_name
"""
