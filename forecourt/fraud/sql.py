"""Independent DuckDB reference queries for testing the fraud steps that fit no classifier."""

from itertools import product

from forecourt.fraud.features import FEATURES, LABEL, NUMERIC_FEATURES

_LABELLED = "(SELECT * FROM fraud_transaction WHERE is_fraud IN (0, 1))"

_RULES = """(
SELECT *, coalesce(isfinite(transaction_amount) AND transaction_amount > 500, false) AS high_amount,
    coalesce(account_age_days < 90, false) AS new_account,
    coalesce(num_transactions_today > 10, false) AS many_today,
    1 + if(high_amount, 10, 0) + if(new_account, 5, 0) + if(many_today, 3, 0) AS risk_percent,
    if(risk_percent > 1, 1, 0) AS prediction
FROM fraud_transaction)"""

PREVIEW_ROWS_SQL = "SELECT * FROM fraud_transaction ORDER BY txn_id LIMIT 5"

CLASS_BALANCE_SQL = f"""
SELECT is_fraud, count(*) AS transactions, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM {_LABELLED} GROUP BY is_fraud
"""

AMOUNT_HISTOGRAM_BY_CLASS_SQL = f"""
WITH amounts AS (
    SELECT is_fraud, transaction_amount AS amount FROM {_LABELLED} WHERE isfinite(amount)),
extents AS (
    SELECT is_fraud, if(min(amount) = max(amount), 0.5, 0) AS margin,
        min(amount) - margin AS lo, max(amount) + margin AS hi, (hi - lo) / 50 AS width
    FROM amounts GROUP BY is_fraud),
bins AS (
    SELECT is_fraud, bin::INT AS bin, lo + bin * width AS lower_edge,
        if(bin = 49, hi, lo + (bin + 1) * width) AS upper_edge
    FROM (SELECT *, unnest(range(50)) AS bin FROM extents))
SELECT bins.*, count(amount) AS transactions
FROM bins LEFT JOIN amounts
    ON amounts.is_fraud = bins.is_fraud AND amount >= lower_edge
    AND (amount < upper_edge OR bin = 49)
GROUP BY ALL
"""

ACCOUNT_AGE_BOX_STATS_SQL = f"""
WITH ages AS (
    SELECT is_fraud, account_age_days::DOUBLE AS age FROM {_LABELLED} WHERE age IS NOT NULL),
boxes AS (
    SELECT is_fraud, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
        quantile_cont(age, 0.75) AS q3, 1.5 * (q3 - q1) AS reach
    FROM ages GROUP BY is_fraud)
SELECT is_fraud, count(*) AS transactions, q1, median, q3,
    least(q1, min(age) FILTER (age >= q1 - reach)) AS whisker_low,
    greatest(q3, max(age) FILTER (age <= q3 + reach)) AS whisker_high,
    count(*) FILTER (age < q1 - reach OR age > q3 + reach) AS outliers
FROM ages JOIN boxes USING (is_fraud) GROUP BY is_fraud, q1, median, q3
"""

_FINITE_FEATURES = ", ".join(
    f"if(isfinite({f}), {f}, NULL) AS {f}" for f in NUMERIC_FEATURES
)

FRAUD_FEATURE_TABLE_SQL = f"""
SELECT txn_id, {_FINITE_FEATURES}, coalesce(code, -1)::INT AS merchant_category_encoded,
    weekend_transaction, if(is_fraud IN (0, 1), is_fraud, NULL) AS is_fraud
FROM fraud_transaction LEFT JOIN (
    SELECT merchant_category, row_number() OVER (ORDER BY merchant_category) - 1 AS code
    FROM {_LABELLED} WHERE merchant_category IS NOT NULL GROUP BY merchant_category)
USING (merchant_category)
"""

CORRELATION_MATRIX_SQL = f"WITH cleaned AS ({FRAUD_FEATURE_TABLE_SQL})" + "UNION ALL".join(
    f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_rows,
    if(count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1, corr({a}, {b}), NULL) AS correlation
FROM cleaned WHERE {a} IS NOT NULL AND {b} IS NOT NULL
""" for a, b in product((*NUMERIC_FEATURES, LABEL), repeat=2)
)

_FRAUD_RATE = """count(*) AS transactions, count(*) FILTER (is_fraud = 1) AS frauds,
    avg(is_fraud) AS fraud_rate"""

FRAUD_RATE_BY_MERCHANT_SQL = f"""
SELECT merchant_category, {_FRAUD_RATE}
FROM {_LABELLED} WHERE merchant_category IS NOT NULL GROUP BY ALL
"""

FRAUD_RATE_BY_WEEKEND_SQL = f"""
SELECT weekend_transaction, {_FRAUD_RATE}
FROM {_LABELLED} WHERE weekend_transaction IS NOT NULL GROUP BY ALL
"""

FRAUD_RISK_SCORE_SQL = f"""
SELECT txn_id, high_amount, new_account, many_today, risk_percent::DOUBLE / 100 AS risk
FROM {_RULES}
"""

RISK_THRESHOLD_CURVE_SQL = f"""
WITH rated AS (SELECT * FROM {_RULES} WHERE is_fraud IN (0, 1))
SELECT threshold_percent, count(*) AS flagged, count(*) FILTER (is_fraud = 1) AS frauds_caught,
    frauds_caught / flagged AS precision,
    coalesce(frauds_caught / nullif((SELECT sum(is_fraud) FROM rated), 0), 0) AS recall,
    coalesce((flagged - frauds_caught) / nullif((SELECT sum(1 - is_fraud) FROM rated), 0), 0)
        AS false_positive_rate,
    coalesce(sum(transaction_amount) FILTER (is_fraud = 1 AND isfinite(transaction_amount)), 0)
        AS amount_caught
FROM (SELECT DISTINCT risk_percent AS threshold_percent FROM rated)
JOIN rated ON risk_percent >= threshold_percent
GROUP BY threshold_percent
"""

SCREEN_ACCURACY_SQL = f"""
SELECT count(*) AS test_rows, count(*) FILTER (is_fraud = prediction) AS correct,
    correct / greatest(test_rows, 1) AS accuracy,
    coalesce(avg(prediction) FILTER (is_fraud = 1), 0) AS fraud_recall
FROM {_RULES} WHERE is_fraud IN (0, 1)
"""

CONFUSION_MATRIX_SQL = f"""
SELECT true_label, predicted_label, count(txn_id) AS transactions
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(true_label, predicted_label)
LEFT JOIN {_RULES} ON is_fraud = true_label AND prediction = predicted_label
GROUP BY ALL
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH cells AS (SELECT *, unnest([0, 1]) AS class FROM ({CONFUSION_MATRIX_SQL})),
counts AS (
    SELECT class,
        sum(transactions) FILTER (true_label = class AND predicted_label = class) AS hits,
        sum(transactions) FILTER (predicted_label = class) AS predicted,
        sum(transactions) FILTER (true_label = class) AS n
    FROM cells GROUP BY class),
scores AS (
    SELECT *, if(predicted = 0, 0, hits / predicted) AS p, if(n = 0, 0, hits / n) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f, n / greatest(sum(n) OVER (), 1) AS share
    FROM counts)
SELECT class::VARCHAR AS label, p AS precision, r AS recall, f AS f1_score, n::BIGINT AS support
FROM scores
UNION ALL SELECT 'accuracy', NULL, NULL, sum(hits) / greatest(sum(n), 1), sum(n)::BIGINT FROM scores
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM scores
UNION ALL SELECT 'weighted avg', sum(p * share), sum(r * share), sum(f * share), sum(n)::BIGINT
FROM scores
"""

_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in (*FEATURES, LABEL))
_Z_SCORES = ",\n    ".join(
    f"""({f} - (SELECT avg({f}) FROM training))
        / (SELECT if(min({f}) = max({f}), 1, stddev_pop({f})) FROM training) AS {f}"""
    for f in FEATURES
)

STANDARDIZE_FEATURES_SQL = f"""
WITH cleaned AS (SELECT *, {_COMPLETE} AS is_training FROM ({FRAUD_FEATURE_TABLE_SQL})),
training AS (SELECT * FROM cleaned WHERE is_training)
SELECT txn_id, is_training,
    {_Z_SCORES}
FROM cleaned
"""

FRAUD_FEATURE_DRIFT_SQL = f"""
WITH cells AS (
    SELECT is_fraud IS NULL AS new, unnest({list(FEATURES)}) AS feature,
        unnest([{", ".join(FEATURES)}]) AS value
    FROM ({FRAUD_FEATURE_TABLE_SQL})),
deciles AS (
    SELECT feature, [sorted[ceil(k * len(sorted) / 10)::INT] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT feature, list(value ORDER BY value) FILTER (NOT new AND value IS NOT NULL) AS sorted
        FROM cells GROUP BY feature)),
counts AS (
    SELECT feature, count(*) FILTER (NOT new) AS old_rows, count(*) FILTER (new) AS new_rows,
        if(feature IN {NUMERIC_FEATURES} AND value IS NOT NULL,
            len([edge FOR edge IN edges IF edge < value]), value) AS bin
    FROM cells JOIN deciles USING (feature) GROUP BY ALL),
shares AS (
    SELECT *, (old_rows + 0.5) / (sum(old_rows) OVER own + 0.5 * count(*) OVER own) AS p,
        (new_rows + 0.5) / (sum(new_rows) OVER own + 0.5 * count(*) OVER own) AS q
    FROM counts WINDOW own AS (PARTITION BY feature))
SELECT feature, sum(if(bin IS NULL, 0, old_rows))::BIGINT AS labelled_values,
    sum(if(bin IS NULL, 0, new_rows))::BIGINT AS new_values, count(*) AS bins,
    if(sum(old_rows) * sum(new_rows) > 0, sum((q - p) * ln(q / p)), NULL) AS psi
FROM shares GROUP BY feature
"""
