"""Apply the fraud rules and models to fuel cards, using features from each card's history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from forecourt.fraud.features import CATEGORY, with_merchant_code
from forecourt.fraud.models import FraudModel
from forecourt.fraud.rules import fraud_risk, count_triggered_rules
from forecourt.fraud.scoring import score_transactions
from forecourt.functions.columns import named
from forecourt.functions.dates import (
    MICROS_PER_HOUR,
    clock_micros,
    is_weekend,
    sale_day,
)
from forecourt.functions.measures import from_hundredths, ratio
from forecourt.operators.filters import filter_present
from forecourt.operators.history import with_history
from forecourt.operators.joins import join_company_name
from forecourt.operators.skew import HOT_KEY_ROWS
from forecourt.reports.daily_sales import is_card_debit

FUEL_MERCHANT_CATEGORY = "gas"
MIN_RULES_FOR_ALERT = 2


def card_purchases(card_txns: DataFrame) -> DataFrame:
    """Return debits with a non-null card number, timestamp and amount."""
    return filter_present(
        card_txns.filter(is_card_debit()), "pan", "created_at", "amount"
    )


def fuel_card_features(card_txns: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Compute six point-in-time fraud features per purchase. Later purchases never affect a row."""
    purchases = card_purchases(card_txns).select(
        "pan", "created_at", "company_id", "amount"
    )
    micros_since_last = clock_micros("created_at") - clock_micros("previous_at")
    features = {
        "transaction_amount": from_hundredths("amount"),
        "account_age_days": datediff(sale_day("created_at"), sale_day("first_at")),
        "num_transactions_today": col("rows_today").cast("int"),
        "avg_transaction_amount": ratio("earlier_total", "earlier_rows") / 100,
        "time_since_last_transaction": micros_since_last / MICROS_PER_HOUR,
        "weekend_transaction": is_weekend("created_at").cast("int"),
    }
    return with_history(purchases, "pan", "created_at", "amount", hot_rows).select(
        "pan", "created_at", "company_id", *named(features)
    )


def fuel_card_risk_alerts(features: DataFrame, companies: DataFrame) -> DataFrame:
    """Aggregate purchases that trigger at least two risk rules by card, day and company."""
    group_keys = ("pan", "sale_date", "company_id")
    aggregations = {
        "flagged_sales": count("*"),
        "flagged_amount": F.sum("transaction_amount"),
        "max_risk": F.max("risk"),
        "first_flagged_at": F.min("created_at"),
    }
    alerts = (
        fraud_risk(features.filter(count_triggered_rules() >= MIN_RULES_FOR_ALERT))
        .withColumn("sale_date", sale_day("created_at"))
        .groupBy(*group_keys)
        .agg(*named(aggregations))
    )
    return join_company_name(alerts, companies).select(
        *group_keys, "company_name", *aggregations
    )


def score_fuel_card_sales(features: DataFrame, model: FraudModel) -> DataFrame:
    """Score purchases using the fuel merchant category.

    A card's first purchase has no history, so it cannot be scored.
    """
    model_input = features.withColumn(CATEGORY, lit(FUEL_MERCHANT_CATEGORY))
    return score_transactions(
        model, with_merchant_code(model_input, model.codes)
    ).select(
        "pan",
        "created_at",
        "transaction_amount",
        "scored",
        "fraud_probability",
        "status",
    )
