"""Z-score standardization using the training set's mean and population standard deviation.

MLlib's ``StandardScaler`` uses the sample standard deviation, so it would give different scores.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, struct, when

from forecourt.session import create_local_dataframe

_SCALING_SCHEMA = "feature string, mean double, scale double"


class FeatureScale(NamedTuple):
    """A feature's mean and scale (divisor). Both are None if there were no training values."""

    mean: float | None
    scale: float | None


ScalingParams = dict[str, FeatureScale]


def scale_of(name: str) -> Column:
    """Aggregate a column into its ``FeatureScale`` fields. A constant column gets a scale of 1."""
    # Compare min and max, since floating-point error can give a constant column a nonzero stddev.
    is_constant = F.min(name) == F.max(name)
    mean = when(is_constant, F.min(name)).otherwise(avg(name)).cast("double")
    return struct(mean, when(is_constant, 1.0).otherwise(stddev_pop(name))).alias(name)


def fit_scaling(train_df: DataFrame, cols: Sequence[str]) -> ScalingParams:
    """Compute the mean and scale of each column in a single pass."""
    stats = train_df.agg(*map(scale_of, cols)).first()
    return {name: FeatureScale(*stats[name]) for name in cols}


def z_scores(scaling: ScalingParams) -> dict[str, Column]:
    """Return a z-score expression for each fitted column."""
    return {
        name: (col(name).cast("double") - lit(mean)) / lit(scale)
        for name, (mean, scale) in scaling.items()
    }


def standardize(train_df: DataFrame, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace columns of ``df`` with z-scores, using statistics fitted on ``train_df`` only."""
    return df.withColumns(z_scores(fit_scaling(train_df, cols)))


def save_scaling(spark: SparkSession, scaling: ScalingParams, path: str) -> None:
    """Overwrite ``path`` with the scaling parameters, one row per feature."""
    rows = [(name, *scale) for name, scale in scaling.items()]
    create_local_dataframe(spark, rows, _SCALING_SCHEMA).coalesce(1).write.mode(
        "overwrite"
    ).parquet(path)


def load_scaling(spark: SparkSession, path: str) -> ScalingParams:
    """Load the scaling parameters written by ``save_scaling``."""
    rows = spark.read.schema(_SCALING_SCHEMA).parquet(path).collect()
    return {row.feature: FeatureScale(row.mean, row.scale) for row in rows}
