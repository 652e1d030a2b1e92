"""Measure feature drift between new payments and the labelled payments used for training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, log, when

from forecourt.fraud.features import FEATURES, LABEL, NUMERIC_FEATURES
from forecourt.functions.columns import as_rows
from forecourt.functions.measures import sum_or_zero
from forecourt.operators.joins import union_all
from forecourt.operators.ranks import compute_class_ranges, values_at_ranks
from forecourt.session import create_local_dataframe

QUANTILE_BINS = 10
# Pseudocount added to every bin to avoid zero proportions when a bin is empty in one dataset.
SMOOTHING = 0.5


def feature_drift(features: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (``psi``), unlabelled vs. labelled rows.

    Numeric features are binned at the exact deciles of their labelled values; the two categorical
    features get one bin per value. Nulls get their own bin. PSI is null if either dataset is empty.
    By convention, a PSI below 0.1 indicates no drift and one above 0.25 calls for retraining.
    """
    is_new = col(LABEL).isNull()
    has_value = col("bin").isNotNull()
    edges = _decile_edges(features.filter(~is_new))

    def assign_bin(name: str) -> Column:
        value = col(name)
        if name not in NUMERIC_FEATURES:
            return value
        return when(
            value.isNotNull(), sum((value > edge).cast("int") for edge in edges[name])
        )

    def compute_proportion(count_col: str) -> Column:
        smoothed = col(count_col) + SMOOTHING
        return smoothed / F.sum(smoothed).over(Window.partitionBy("feature"))

    actual = compute_proportion("new")
    expected = compute_proportion("labelled")
    bin_stats = (
        features.select(
            LABEL,
            as_rows({"feature": name, "bin": assign_bin(name)} for name in FEATURES),
        )
        .groupBy("feature", "bin")
        .agg(count_if(~is_new).alias("labelled"), count_if(is_new).alias("new"))
        .withColumn("term", (actual - expected) * log(actual / expected))
    )
    # Placeholder rows keep every feature in the output on empty input without affecting aggregates.
    placeholders = create_local_dataframe(
        features.sparkSession, zip(FEATURES), "feature string"
    )
    return (
        union_all([placeholders, bin_stats])
        .groupBy("feature")
        .agg(
            sum_or_zero("labelled", has_value).alias("labelled_values"),
            sum_or_zero("new", has_value).alias("new_values"),
            count("term").alias("bins"),
            when(
                least(sum_or_zero("labelled"), sum_or_zero("new")) > 0, F.sum("term")
            ).alias("psi"),
        )
    )


def _decile_edges(labelled: DataFrame) -> dict[str, list[float]]:
    values = labelled.select(
        as_rows(
            {"feature": name, "value": col(name).cast("double")}
            for name in NUMERIC_FEATURES
        )
    )
    ranks = {
        stats: [(k * stats.rows - 1) // QUANTILE_BINS for k in range(1, QUANTILE_BINS)]
        for stats in compute_class_ranges(values, "feature", "value")
    }
    deciles = values_at_ranks(values, "feature", "value", ranks)
    edges = {
        stats.label: [deciles[stats.label, rank] for rank in ranks[stats]]
        for stats in ranks
    }
    return {name: edges.get(name, []) for name in NUMERIC_FEATURES}
