"""Fraud alerts and scores from the live card and payment feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, size
from pyspark.sql.streaming import StreamingQuery

from forecourt.cards.behaviour import card_purchases
from forecourt.fraud.models import load_model
from forecourt.fraud.scoring import score_new_payments
from forecourt.functions.dates import sale_day
from forecourt.functions.measures import from_hundredths, nth_smallest
from forecourt.streaming.feeds import StreamSink

DAILY_SALES_LIMIT = 10

_CARD_DAY_KEYS = ["pan", "sale_date"]


def velocity_alerts(sales: DataFrame, limit: int = DAILY_SALES_LIMIT) -> DataFrame:
    """Return each card and day with more than ``limit`` sales, and when the limit was exceeded.

    The state per card and day is a count, an exact sum, a set of stations and the ``limit + 1``
    earliest timestamps. These partial aggregates can be merged across tasks and micro-batches.
    """
    daily_totals = sales.groupBy(*_CARD_DAY_KEYS).agg(
        count("*").alias("transactions"),
        from_hundredths(F.sum("amount")).alias("total_amount"),
        size(collect_set("service_station_id")).cast("bigint").alias("stations"),
        nth_smallest("created_at", limit + 1).alias("limit_passed_at"),
    )
    return daily_totals.filter(col("transactions") > limit)


def start_card_velocity(
    card: DataFrame, destination: StreamSink, limit: int = DAILY_SALES_LIMIT
) -> StreamingQuery:
    """Emit an alert in the batch where a card exceeds its daily limit, then keep it up to date."""
    sales = card_purchases(card).withColumn("sale_date", sale_day("created_at"))
    return destination.upsert(velocity_alerts(sales, limit), ("sale_date", "pan"))


def start_fraud_scoring(
    payments: DataFrame, model_dir: str, destination: StreamSink
) -> StreamingQuery:
    """Append a score for each unlabelled payment, using the model saved in ``model_dir``."""
    model = load_model(payments.sparkSession, model_dir)
    return destination.append(score_new_payments(model, payments).drop("model_used"))
