"""Independent DuckDB SQL reference queries for testing the reports at the default run date."""

RUN_DATE = "DATE '2025-05-31'"
WINDOW_START = "DATE '2024-08-04'"
IN_WINDOW = f"BETWEEN {WINDOW_START} AND {RUN_DATE}"
IN_FIVE_YEARS = f"BETWEEN DATE '2020-05-31' AND {RUN_DATE}"

BUCKET_PREDICATES = {
    "diesel_usd": """(contains(upper(product), 'USD DIESEL')
        OR upper(product) IN ('CRIPPS DIESEL USD', 'GRANITESIDE DIESEL USD'))""",
    "diesel_litres": "contains(upper(product), 'DIESEL LITRES')",
    "petrol_usd": "contains(upper(product), 'USD PETROL')",
    "petrol_litres": "contains(upper(product), 'PETROL LITRES')",
}

# Round sum(amount) / sum(litres) to two decimals, half away from zero, using integer arithmetic.
_CENTS = "replace(abs(sum(amount))::VARCHAR, '.', '')::HUGEINT * 1000000000000"
_LITRES = "nullif(replace(abs(sum(litres))::VARCHAR, '.', '')::HUGEINT, 0)"
_ROUNDED_PRICE = f"""sign(sum(amount)) * sign(sum(litres))
    * ((2 * {_CENTS} + {_LITRES}) // (2 * {_LITRES}))::DOUBLE / 100"""

_STATION_METRICS = """sum(litres)::DOUBLE AS total_litres,
    sum(amount)::DOUBLE / 100 AS total_amount, avg(unit_price::DOUBLE) / 100 AS avg_price"""

COUPON_SALES_SQL = f"""
SELECT created_at::DATE AS sale_date, service_station_id, service_station_name, product,
    {_STATION_METRICS}
FROM coupon_transaction
WHERE created_at {IN_WINDOW} AND deleted = 0 AND contains(upper(response_description), 'SUCCESS')
GROUP BY ALL
"""

CARD_SALES_SQL = f"""
SELECT created_at::DATE AS sale_date, service_station_id,
    service_station AS service_station_name, product, {_STATION_METRICS}
FROM card_transaction
WHERE created_at {IN_WINDOW} AND deleted = 0 AND debit_txn = 1
GROUP BY ALL
"""

CASH_SALES_SQL = f"""
SELECT transacted_at::DATE AS sale_date, service_stationid::VARCHAR AS site_id,
    service_station AS site_name, product, sum(litres)::DOUBLE AS total_litres,
    sum(amount)::DOUBLE / 100 AS total_amount, {_ROUNDED_PRICE} AS avg_price
FROM cash_sale
WHERE transacted_at >= {WINDOW_START}
GROUP BY ALL
"""

SWIPE_SALES_SQL = f"""
SELECT created_at::DATE AS sale_date, site AS site_id, site AS site_name, product,
    sum(litres)::DOUBLE / 100 AS total_litres, sum(amount)::DOUBLE / 100 AS total_amount,
    {_ROUNDED_PRICE} AS avg_price
FROM swipe_transaction
WHERE created_at >= {WINDOW_START} AND contains(type, 'SWIPE')
GROUP BY ALL
"""

CLOSING_STOCK_SQL = f"""
SELECT date, service_station, product, sum(amount)::DOUBLE AS closing_stock_litres
FROM site_stock WHERE date {IN_WINDOW} GROUP BY ALL
"""

PRICE_HISTORY_SQL = f"""
SELECT date, site, product, avg(competitor_price::DOUBLE) AS price
FROM price_comparisons WHERE date {IN_WINDOW} GROUP BY ALL
"""

DISCOUNTED_TRANSACTIONS_SQL = f"""
SELECT created_at,
    (SELECT name FROM company WHERE id = company_id) AS name,
    (SELECT first_name FROM card_holder WHERE id = customer_id) AS first_name,
    description, amount::DOUBLE / 100 AS amount, discount::DOUBLE / 100 AS discount, discount_type,
    litres::DOUBLE AS litres, pan, unit_price::DOUBLE / 100 AS unit_price,
    discount_litre::DOUBLE / 100 AS discount_litre
FROM card_transaction posting
WHERE created_at {IN_WINDOW} AND tid IS NOT NULL
    AND NOT contains(posting.discount_litre::VARCHAR, '0.00')
"""

EXPIRED_COUPONS_SQL = """
SELECT barcode, booklet_number, activation_date, name AS company_name, status AS coupon_status
FROM coupon
JOIN coupon_booklet ON coupon_booklet.id = coupon_booklet_id
JOIN company ON company.id = company_id
WHERE activation_date < DATE '2025-02-28' AND contains(upper(status), 'ACTIVE')
"""

LUBRICANTS_CASH_SQL = f"""
SELECT created_at, product, amount::DOUBLE AS amount
FROM cash_sale
WHERE created_at {IN_FIVE_YEARS} AND NOT regexp_matches(product, 'PETROL|DIESEL|BATT')
"""

LUBRICANTS_CARD_SQL = f"""
SELECT created_at, description, product, amount::DOUBLE / 100 AS amount
FROM card_transaction
WHERE created_at {IN_FIVE_YEARS} AND tid IS NOT NULL AND contains(upper(description), 'SALE')
    AND NOT regexp_matches(upper(product), 'PETROL|DIESEL')
"""

_BUCKET_SUMS = ",\n    ".join(
    f"sum(if({predicate}, amount, 0))::DOUBLE / 100 AS {bucket}_amount, "
    f"sum(if({predicate}, litres, 0))::DOUBLE AS {bucket}_litres"
    for bucket, predicate in BUCKET_PREDICATES.items()
)

COMPANY_FUEL_SQL = f"""
SELECT created_at::DATE AS date, name AS company_name,
    {_BUCKET_SUMS}
FROM card_transaction JOIN company ON id = company_id
WHERE created_at {IN_WINDOW} AND debit_txn = 1 AND upper(transaction_type) = 'SALE'
GROUP BY ALL
"""
