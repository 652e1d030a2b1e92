"""Point-in-time running aggregates for each row's key, such as a card."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from forecourt.functions.dates import clock_micros, hour_start, sale_day
from forecourt.operators.skew import HOT_KEY_ROWS, split_hot_keys

HISTORY_COLUMNS = (
    "first_at",
    "previous_at",
    "earlier_rows",
    "earlier_total",
    "rows_today",
)


def with_history(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    hot_key_threshold: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add per-key history columns. The key, time and value columns must not be null.

    - ``first_at``: the key's earliest timestamp.
    - ``previous_at``: the key's latest strictly earlier timestamp, or null.
    - ``earlier_rows``, ``earlier_total``: the count and ``value_col`` sum of strictly earlier rows.
    - ``rows_today``: the key's row count on the same date up to this timestamp, ties included.

    Regular keys need one shuffle and one window. Keys with more than ``hot_key_threshold`` rows
    are partitioned by hour instead, with the same result.
    """
    regular_df, hot_df = split_hot_keys(df, key, hot_key_threshold)
    weights = {"_rows": lit(1), "_total": col(value_col)}
    columns = [*df.columns, *HISTORY_COLUMNS]
    result = _running_history(regular_df.withColumns(weights), [key], time_col).select(
        *columns
    )
    if hot_df is None:
        return result
    # Pre-aggregate tied timestamps before windowing. Spark can split the join back if it is skewed.
    timestamp_totals = hot_df.groupBy(key, time_col).agg(
        count("*").alias("_rows"), F.sum(value_col).alias("_total")
    )
    history = _running_history_by_hour(timestamp_totals, key, time_col)
    return result.unionByName(hot_df.join(history, [key, time_col]).select(*columns))


def _running_history(
    df: DataFrame, keys: list[str], time_col: str, until: str | None = None
) -> DataFrame:
    """Compute history columns per ``keys`` from row counts (``_rows``) and sums (``_total``).

    Each input row covers one timestamp, or a same-day interval from ``time_col`` to ``until``.
    """
    running_window = Window.partitionBy(*keys).orderBy("_micros")
    preceding_window = running_window.rangeBetween(Window.unboundedPreceding, -1)
    aggregates = {
        "first_at": F.min(time_col).over(running_window),
        "previous_at": F.max(until or time_col).over(preceding_window),
        "earlier_rows": coalesce(F.sum("_rows").over(preceding_window), lit(0)),
        "earlier_total": coalesce(F.sum("_total").over(preceding_window), lit(0)),
        "_rows_so_far": F.sum("_rows").over(running_window),
    }
    # Subtracting the running count at the start of the day avoids a second sort by key and day.
    is_new_day = sale_day("previous_at") < sale_day(time_col)
    rows_before_today = F.max(when(is_new_day, col("earlier_rows")).otherwise(0)).over(
        running_window
    )
    return (
        df.withColumn("_micros", clock_micros(time_col))
        .withColumns(aggregates)
        .withColumn("rows_today", col("_rows_so_far") - rows_before_today)
    )


def _running_history_by_hour(
    timestamp_totals: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Compute history within each hour, then combine it with the key's earlier hours."""
    timestamp_totals = timestamp_totals.withColumn("_hour", hour_start(time_col))
    hourly_totals = timestamp_totals.groupBy(key, "_hour").agg(
        F.min(time_col).alias(time_col),
        F.max(time_col).alias("_until"),
        F.sum("_rows").alias("_rows"),
        F.sum("_total").alias("_total"),
    )
    prior_history = (
        _running_history(hourly_totals, [key], time_col, until="_until")
        .withColumn("rows_today", col("rows_today") - col("_rows"))
        .select(key, "_hour", struct(*HISTORY_COLUMNS).alias("_before"))
    )
    additive_cols = ("earlier_rows", "earlier_total", "rows_today")
    return (
        _running_history(timestamp_totals, [key, "_hour"], time_col)
        .join(prior_history, [key, "_hour"])
        .select(
            key,
            time_col,
            "_before.first_at",
            coalesce("previous_at", "_before.previous_at").alias("previous_at"),
            *((col(name) + col("_before")[name]).alias(name) for name in additive_cols),
        )
    )
