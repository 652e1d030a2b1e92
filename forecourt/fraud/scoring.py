"""Fraud scoring for transactions. Nothing is fitted here, so streaming DataFrames work too."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from forecourt.fraud.features import KEY, feature_table, is_complete, is_labelled
from forecourt.fraud.models import FraudModel


def score_transactions(model: FraudModel, features_df: DataFrame) -> DataFrame:
    """Add ``scored``, ``fraud_probability``, ``status`` and ``confidence`` to feature rows.

    Confidence is the probability of the predicted status, in percent. Rows with a missing feature
    are retained, with ``scored`` false and the other three columns null.
    """
    probability = col("fraud_probability")
    predicted = col("prediction")
    output_columns = {
        "scored": is_complete(),
        "status": when(predicted == 1, "FRAUD").when(predicted == 0, "LEGITIMATE"),
        "confidence": 100 * greatest(probability, 1 - probability),
    }
    return model.predict(features_df).withColumns(output_columns).drop("prediction")


def score_new_payments(model: FraudModel, transactions: DataFrame) -> DataFrame:
    """Score raw unlabelled transactions using the model's own merchant category encoding."""
    features_df = feature_table(transactions.filter(~is_labelled()), model.codes)
    return score_transactions(model, features_df).select(
        KEY,
        lit(model.name).alias("model_used"),
        "scored",
        "fraud_probability",
        "status",
        "confidence",
    )
