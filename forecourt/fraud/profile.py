"""Profile fraudulent versus legitimate payments. Each function takes raw payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from forecourt.fraud.features import (
    CATEGORY,
    LABEL,
    NUMERIC_FEATURES,
    clean_payments,
    is_labelled,
)
from forecourt.functions.measures import ratio
from forecourt.operators import profiling
from forecourt.operators.filters import filter_present


def class_balance(payments: DataFrame) -> DataFrame:
    """The number and percentage of legitimate and fraudulent payments."""
    return profiling.class_balance(payments.filter(is_labelled()), LABEL)


def amount_histogram_by_class(payments: DataFrame) -> DataFrame:
    """Compute a 50-bin histogram of payment amounts for each class."""
    return profiling.histogram_by_class(
        payments.filter(is_labelled()), "transaction_amount", LABEL
    )


def account_age_box_stats(payments: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of account age for each class."""
    return profiling.box_stats_by_class(
        payments.filter(is_labelled()), "account_age_days", LABEL
    )


def approx_feature_quartiles(payments: DataFrame) -> DataFrame:
    """Compute approximate quartiles of the five numeric features for each class in one pass."""
    labelled = payments.filter(is_labelled())
    return profiling.approx_quartiles_by_class(labelled, NUMERIC_FEATURES, LABEL)


def correlation_matrix(payments: DataFrame) -> DataFrame:
    """Correlate the numeric features and the label. Feature pairs also use unlabelled rows."""
    return profiling.correlation_matrix(
        clean_payments(payments), (*NUMERIC_FEATURES, LABEL)
    )


def fraud_rate_by_merchant(payments: DataFrame) -> DataFrame:
    """Compute the fraud rate per merchant category, without normalizing category names."""
    return fraud_rate_by(payments, CATEGORY)


def fraud_rate_by_weekend(payments: DataFrame) -> DataFrame:
    """Compute the fraud rate for weekdays (0) and weekends (1)."""
    return fraud_rate_by(payments, "weekend_transaction")


def fraud_rate_by(payments: DataFrame, group_col: str) -> DataFrame:
    """Compute the fraud rate of labelled payments for each non-null value of ``group_col``."""
    return (
        filter_present(payments.filter(is_labelled()), group_col)
        .groupBy(group_col)
        .agg(count("*").alias("transactions"), F.sum(LABEL).alias("frauds"))
        .withColumn("fraud_rate", ratio("frauds", "transactions"))
    )
