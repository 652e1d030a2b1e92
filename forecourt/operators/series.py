"""Daily time series operators. Inputs have at most one row per key and day.

Window partitions are therefore bounded by the number of days, regardless of transaction volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    last,
    lead,
    lit,
    sequence,
    struct,
)

from forecourt.operators.joins import union_all


def forward_fill(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, end: date
) -> DataFrame:
    """Return one row per key and calendar day, from the key's first day to ``end``.

    Missing days are filled from the latest earlier row. ``days_stale`` is the age of that row.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    fill_end_date = coalesce(date_sub(lead(date_col).over(window), 1), lit(end))
    return (
        daily_df.filter(col(date_col) <= lit(end))
        .withColumn("days_stale", datediff(fill_end_date, date_col))
        .withColumn("days_stale", explode(sequence(lit(0), "days_stale")))
        .withColumn(date_col, date_add(date_col, "days_stale"))
    )


def join_as_of(
    daily_df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    date_col: str,
    lookup_date_col: str,
) -> DataFrame:
    """Join each row of ``daily_df`` to the key's latest ``lookup`` row on or before its date.

    The added columns are null if there is no match. Uses a union and a window rather than a range
    join, to avoid generating intermediate row pairs.
    """
    lookup_cols = [name for name in lookup.columns if name not in keys]
    timeline = union_all(
        [
            daily_df,
            lookup.select(
                *keys,
                col(lookup_date_col).alias(date_col),
                struct(*lookup_cols).alias("_own")
            ),
        ]
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, col("_own").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_latest", last("_own", ignorenulls=True).over(running_window)
        )
        .filter(col("_own").isNull())
        .select(*daily_df.columns, "_latest.*")
    )
