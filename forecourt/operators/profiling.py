"""Data profiling: column summaries, class balance, distributions and correlations."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    nanvl,
    percentile_approx,
    signum,
    stddev_pop,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from forecourt.functions.columns import as_rows, named
from forecourt.functions.measures import finite, ratio
from forecourt.operators.filters import filter_present
from forecourt.operators.ranks import (
    ValueRange,
    compute_class_ranges,
    lookup_by_class,
    values_at_ranks,
)
from forecourt.session import create_local_dataframe
from forecourt.sources.schemas import DOUBLE, INT, build_schema
from forecourt.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

# Maximum rank error of approximate quantiles, as a fraction of the row count.
RANK_ERROR = 0.0005


def table_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and count of non-null, non-NaN values."""

    def count_non_null(field: StructField) -> Column:
        value = col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            value = nanvl(value, lit(None))
        return count(value)

    counts = df.agg(
        count("*").alias("rows"), array(*map(count_non_null, df.schema)).alias("filled")
    )
    return counts.select(
        as_rows(
            {
                "column_name": field.name,
                "position": index + 1,
                "data_type": field.dataType.simpleString(),
                "row_count": col("rows"),
                "non_null_count": col("filled")[index],
            }
            for index, field in enumerate(df.schema)
        )
    )


def preview_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``. Each task keeps only its top ``n``."""
    return df.orderBy(order_by).limit(n)


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Return the count and percentage of rows in each non-null class."""
    counts = (
        filter_present(df, label_col)
        .groupBy(label_col)
        .agg(count("*").alias("transactions"))
    )
    # The unpartitioned window is safe because there is only one row per class.
    total_rows = F.sum("transactions").over(Window.partitionBy())
    return counts.withColumn("percentage", 100 * col("transactions") / total_rows)


def histogram_by_class(
    df: DataFrame, value_col: str, label_col: str, num_bins: int = 50
) -> DataFrame:
    """Count finite values in equal-width bins over each class's range, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. The range of a
    constant class is widened by 0.5 on both sides.
    """
    values = _finite_values(df, value_col, label_col)
    lows, widths, bin_rows = {}, {}, []
    for label, low, high, _ in compute_class_ranges(values, label_col, "value"):
        if low == high:
            low, high = low - 0.5, high + 0.5
        lows[label], widths[label] = low, (high - low) / num_bins
        edges = [low + index * widths[label] for index in range(num_bins)] + [high]
        bin_rows += [
            (label, index, edges[index], edges[index + 1]) for index in range(num_bins)
        ]

    # Binary search against the exact edges that are reported. Dividing by the width instead
    # would put some values that lie on an edge into the neighbouring bin.
    binned = values.withColumns(
        {
            "low": lookup_by_class(label_col, lows),
            "width": lookup_by_class(label_col, widths),
            "bin": lit(0),
        }
    )
    for power in reversed(range((num_bins - 1).bit_length())):
        candidate_bin = col("bin") + 2**power
        can_advance = (candidate_bin < num_bins) & (
            col("low") + candidate_bin * col("width") <= col("value")
        )
        binned = binned.withColumn(
            "bin", when(can_advance, candidate_bin).otherwise(col("bin"))
        )

    key_types = {label_col: df.schema[label_col].dataType, "bin": INT}
    schema = build_schema(**key_types, lower_edge=DOUBLE, upper_edge=DOUBLE)
    return (
        create_local_dataframe(df.sparkSession, bin_rows, schema)
        .join(binned.groupBy(label_col, "bin").count(), [label_col, "bin"], "left")
        .select(*schema.names, coalesce("count", lit(0)).alias("transactions"))
    )


def box_stats_by_class(df: DataFrame, value_col: str, label_col: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of the finite values in each class.

    Quartiles use linear interpolation. Whiskers are the furthest values within 1.5 interquartile
    ranges of the box, and values beyond them are outliers.
    """
    counts = materialize(
        _finite_values(df, value_col, label_col).groupBy(label_col, "value").count()
    )
    class_ranges = compute_class_ranges(counts, label_col, "value", weight="count")
    target_ranks = {
        class_range: [
            round_fn(p * (class_range.rows - 1))
            for p in QUARTILES.values()
            for round_fn in (int, math.ceil)
        ]
        for class_range in class_ranges
    }
    rank_values = values_at_ranks(
        counts, label_col, "value", target_ranks, weight="count"
    )

    def quantile(class_range: ValueRange, p: float) -> float:
        rank = p * (class_range.rows - 1)
        lower = rank_values[class_range.label, int(rank)]
        upper = rank_values[class_range.label, math.ceil(rank)]
        return lower + (upper - lower) * (rank % 1)

    quartiles = {
        name: lookup_by_class(
            label_col, {r.label: quantile(r, p) for r in class_ranges}
        ).cast("double")
        for name, p in QUARTILES.items()
    }
    fence_offset = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = col("value").between(col("q1") - fence_offset, col("q3") + fence_offset)
    return (
        counts.withColumns(quartiles)
        .groupBy(label_col, *QUARTILES)
        .agg(
            F.sum("count").alias("transactions"),
            least(F.min(when(is_inlier, col("value"))), "q1").alias("whisker_low"),
            greatest(F.max(when(is_inlier, col("value"))), "q3").alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("outliers"),
        )
        .select(
            label_col,
            "transactions",
            *QUARTILES,
            "whisker_low",
            "whisker_high",
            "outliers",
        )
    )


def approx_quantiles(value_col: str, probabilities: dict[str, float]) -> list[Column]:
    """Return one named quantile aggregate per probability, from one bounded, mergeable sketch."""
    sketch = percentile_approx(
        value_col, list(probabilities.values()), int(1 / RANK_ERROR)
    )
    return named({name: sketch[index] for index, name in enumerate(probabilities)})


def approx_quartiles_by_class(
    df: DataFrame, cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles, per column and class."""
    return (
        df.select(
            label_col,
            as_rows({"feature": c, "value": finite(c).cast("double")} for c in cols),
        )
        .transform(filter_present, label_col, "value")
        .groupBy(label_col, "feature")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            *approx_quantiles("value", QUARTILES),
            F.max("value").alias("max_value"),
        )
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute Pearson correlation for every ordered column pair, over rows where both are finite.

    The result is null if either column is constant over those rows, where ``corr`` would fail.
    """
    pairs = list(combinations_with_replacement(cols, 2))
    values = df.select(
        named({name: finite(name).cast("double") for name in cols})
    ).select(
        as_rows(
            {"pair": index, "a": col(a), "b": col(b)}
            for index, (a, b) in enumerate(pairs)
        )
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = ratio(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    pair_stats = (
        filter_present(values, "a", "b")
        .groupBy("pair")
        .agg(count("*").alias("rows"), when(both_vary, pearson).alias("r"))
    )
    cells = [
        (i, *cell)
        for i, (a, b) in enumerate(pairs)
        for cell in sorted({(a, b), (b, a)})
    ]
    # Correct floating-point error: keep the diagonal at 1 and clamp coefficients to [-1, 1].
    is_perfect_corr = (col("column_a") == col("column_b")) | (F.abs("r") > 1)
    return (
        create_local_dataframe(
            df.sparkSession, cells, "pair int, column_a string, column_b string"
        )
        .join(pair_stats, "pair", "left")
        .select(
            "column_a",
            "column_b",
            coalesce("rows", lit(0)).alias("pair_rows"),
            when(is_perfect_corr, signum("r")).otherwise(col("r")).alias("correlation"),
        )
    )


def _finite_values(df: DataFrame, value_col: str, label_col: str) -> DataFrame:
    values = df.select(label_col, finite(value_col).cast("double").alias("value"))
    return filter_present(values, label_col, "value")
