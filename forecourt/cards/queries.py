"""Entry points that run the fuel-card checks against the full card history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.cards import behaviour, reuse, usage
from forecourt.fraud.models import train_on_all
from forecourt.sources.tables import read_table


def fuel_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud model's behavioural features for every fuel-card purchase."""
    return behaviour.fuel_card_features(_postings(spark, data_dir))


def fuel_card_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily alerts per card based on the three risk rules."""
    companies = read_table(spark, data_dir, "company")
    return behaviour.fuel_card_risk_alerts(
        fuel_card_features(spark, data_dir), companies
    )


def score_fuel_card_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fuel-card purchases with logistic regression trained on all labelled bank payments."""
    model = train_on_all(read_table(spark, data_dir, "fraud_transaction"))
    return behaviour.score_fuel_card_sales(fuel_card_features(spark, data_dir), model)


def card_reuse_across_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits where the card was used at another station in the preceding ten minutes."""
    return reuse.card_reuse_across_stations(_postings(spark, data_dir))


def linked_card_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of cardholders linked by shared cards."""
    return usage.linked_card_holders(_postings(spark, data_dir))


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active cards per station and month, with subtotals."""
    return usage.approx_active_cards(_postings(spark, data_dir))


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transaction")
