"""Synthetic transactions and labels with known ground-truth risk, for model testing."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.fraud.features import KEY, LABEL
from forecourt.fraud.rules import risk_percent
from forecourt.functions.draws import (
    exponential,
    hash_uniform,
    integer_between,
    one_of,
    poisson,
)
from forecourt.settings import SEED

# The distribution of each column, with its parameters.
DISTRIBUTIONS = {
    "transaction_amount": (exponential, 100),
    "account_age_days": (integer_between, 30, 3650),
    "num_transactions_today": (poisson, 5),
    "avg_transaction_amount": (exponential, 80),
    "time_since_last_transaction": (exponential, 24),
    "merchant_category": (one_of, ("grocery", "gas", "restaurant", "online", "retail")),
    "weekend_transaction": (one_of, (0, 1)),
}


def generate_transactions(
    spark: SparkSession, num_rows: int = 2000, seed: int = SEED
) -> DataFrame:
    """Generate ``num_rows`` unlabelled transactions on the executors."""
    columns = {
        name: sampler(hash_uniform(KEY, name, seed), *parameters)
        for name, (sampler, *parameters) in DISTRIBUTIONS.items()
    }
    return spark.range(num_rows).toDF(KEY).withColumns(columns)


def draw_labels(transactions: DataFrame, key: str = KEY, seed: int = SEED) -> DataFrame:
    """Sample ``is_fraud`` using each transaction's rule-based risk as the fraud probability."""
    is_fraud = hash_uniform(key, LABEL, seed) < risk_percent() / 100
    return transactions.withColumn(LABEL, is_fraud.cast("int"))
