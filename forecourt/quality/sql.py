"""Independent DuckDB SQL reference queries for testing the data quality jobs."""

from forecourt.quality.queries import PROFILED_TABLES
from forecourt.reports.sql import BUCKET_PREDICATES, IN_WINDOW, RUN_DATE
from forecourt.sources.schemas import DOUBLE, SOURCE_SCHEMAS

VALIDATE_SALES_SOURCES_SQL = "UNION ALL".join(
    f"""
SELECT '{table}' AS source_table, verdict, count(*) AS row_count,
    coalesce(sum(amount), 0)::DOUBLE / 100 AS total_amount
FROM (
    SELECT amount, CASE
        WHEN {time_col} IS NULL THEN 'no_time'
        WHEN {time_col}::DATE > {RUN_DATE} THEN 'future_time'
        WHEN coalesce(trim({site_col}, ' '), '') = '' THEN 'no_site'
        WHEN amount IS NULL THEN 'no_amount'
        WHEN row_number() OVER (PARTITION BY whole_row) > 1 THEN 'repeated'
        ELSE 'ok' END AS verdict
    FROM {table} AS whole_row)
GROUP BY verdict
"""
    for table, time_col, site_col in (
        ("coupon_transaction", "created_at", "service_station_name"),
        ("card_transaction", "created_at", "service_station"),
        ("cash_sale", "transacted_at", "service_station"),
        ("swipe_transaction", "created_at", "site"),
    )
)

TABLE_PROFILE_SQL = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{field.name}' AS column_name, {position} AS position,
    '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
    count("{field.name}") {f"FILTER (NOT isnan({field.name}))" if field.dataType == DOUBLE else ""}
    AS non_null_count
FROM {table}
"""
    for table in PROFILED_TABLES
    for position, field in enumerate(SOURCE_SCHEMAS[table], start=1)
)

ORPHAN_REFERENCES_SQL = "UNION ALL".join(
    f"""
SELECT '{table}' AS source_table, '{column}' AS source_column, {column} AS missing_id,
    count(*) AS row_count
FROM {table} WHERE {column} IS NULL OR {column} NOT IN (SELECT id FROM {target}) GROUP BY {column}
"""
    for table, column, target in (
        ("card_transaction", "company_id", "company"),
        ("card_transaction", "customer_id", "card_holder"),
        ("coupon", "coupon_booklet_id", "coupon_booklet"),
        ("coupon_booklet", "company_id", "company"),
    )
)

REUSED_COUPON_BARCODES_SQL = r"""
SELECT barcode, count(*) AS coupons,
    count(*) FILTER (regexp_matches(upper(status), '(^|[^\pL\p{Nd}_])ACTIVE')) AS active_coupons,
    min(coupon_booklet_id) AS first_booklet_id, max(coupon_booklet_id) AS last_booklet_id
FROM (SELECT DISTINCT * FROM coupon WHERE barcode IS NOT NULL)
GROUP BY barcode HAVING coupons > 1
"""

TEXT_RULE_AUDIT_SQL = r"""
WITH doubtful(rule, value) AS (
    SELECT 'coupon_success', response_description FROM coupon_transaction
    WHERE contains(upper(response_description), 'SUCCESS')
        AND NOT regexp_matches(upper(response_description), '(^|[^\pL\p{Nd}_])SUCCESS')
    UNION ALL SELECT 'coupon_active', status FROM coupon
    WHERE contains(upper(status), 'ACTIVE')
        AND NOT regexp_matches(upper(status), '(^|[^\pL\p{Nd}_])ACTIVE')
    UNION ALL SELECT 'discount_zero', discount_litre::VARCHAR FROM card_transaction
    WHERE discount_litre <> 0 AND contains(discount_litre::VARCHAR, '0.00')
    UNION ALL SELECT 'swipe_case', type FROM swipe_transaction
    WHERE contains(upper(type), 'SWIPE') AND NOT contains(type, 'SWIPE')
    UNION ALL SELECT 'lubricant_case', product FROM cash_sale
    WHERE regexp_matches(upper(product), 'PETROL|DIESEL|BATT')
        AND NOT regexp_matches(product, 'PETROL|DIESEL|BATT'))
SELECT rule, value, count(*) AS row_count FROM doubtful GROUP BY ALL
"""

_BUCKET_MATCH_COUNT_SQL = " + ".join(
    f"if({predicate}, 1, 0)" for predicate in BUCKET_PREDICATES.values()
)

CARD_REPORT_RECONCILIATION_SQL = f"""
WITH postings AS (
    SELECT created_at::DATE AS sale_date, coalesce(amount, 0) * 0.01 AS value,
        coalesce(deleted = 0 AND debit_txn = 1, false) AS in_card_sales,
        debit_txn = 1 AND upper(transaction_type) = 'SALE' AND id IS NOT NULL AS in_company_fuel,
        if(in_company_fuel, {_BUCKET_MATCH_COUNT_SQL}, 0) AS hits
    FROM card_transaction LEFT JOIN company ON id = company_id WHERE created_at {IN_WINDOW})
SELECT sale_date, sum(if(in_card_sales, value, 0)) AS card_sales_amount,
    sum(value * hits) AS company_fuel_amount,
    sum(if(in_card_sales AND hits = 0, value, 0)) AS only_card_sales,
    sum(if(NOT in_card_sales AND hits > 0, value, 0)) AS only_company_fuel,
    sum(value * greatest(hits - 1, 0)) AS counted_again
FROM postings WHERE in_card_sales OR in_company_fuel GROUP BY sale_date
"""
