"""Data skew mitigation: distribute very large groups across tasks without dropping rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from forecourt.functions.columns import ColumnOrName, any_of, unused_name
from forecourt.sources.workspace import materialize

SALT_BITS = 10
HOT_KEY_ROWS = 20_000
COPIES_PER_CHUNK = 10_000
ROWS_PER_SALT = 200
MAX_SALTED_KEYS = 10_000
STREAM_SALTS = 8


def with_group_totals(
    df: DataFrame,
    key: str,
    spread_by: str,
    **totals: tuple[Callable[[ColumnOrName], Column], ColumnOrName],
) -> DataFrame:
    """Add aggregates over each non-null ``key`` to its rows, like a window partitioned by key.

    Each total is ``name=(function, column)`` with ``sum``, ``min`` or ``max``. The aggregation
    shuffles only one partial result per task and group. Rows are salted by ``spread_by``, and the
    totals are joined back on key and salt.
    """
    # A non-nullable salt adds no null filter, so both join sides reuse the computation of ``df``.
    salted = df.withColumn("_salt", shiftright(xxhash64(spread_by), 64 - SALT_BITS))
    aggregates = (
        agg_fn(column).alias(name) for name, (agg_fn, column) in totals.items()
    )
    groups = salted.groupBy(key).agg(collect_set("_salt").alias("_salt"), *aggregates)
    return salted.join(
        groups.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Inner or left join ``facts`` to ``lookup``, avoiding skew from hot or null join keys.

    A small ``lookup`` is broadcast. Otherwise the ``MAX_SALTED_KEYS`` most frequent keys are
    salted by ``spread_by`` and their lookup rows are replicated per salt, which reads ``facts``
    twice. Any other key has less than ``1 / MAX_SALTED_KEYS`` of the fact rows. A stream's keys
    cannot be counted in advance, so each of them gets ``STREAM_SALTS`` salts.
    """
    keys = list(keys)
    if can_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    num_salts_col, salt_col = (
        unused_name(name, facts, lookup) for name in ("salts", "salt")
    )
    if facts.isStreaming:
        num_salts = lit(STREAM_SALTS)
    else:
        hot_keys = broadcast(_find_hot_keys(facts, keys, num_salts_col))
        facts, lookup = (side.join(hot_keys, keys, "left") for side in (facts, lookup))
        num_salts = coalesce(num_salts_col, lit(1))
    row_hash = xxhash64(*spread_by)
    has_null_key = any_of(col(key).isNull() for key in keys)
    salted = facts.withColumn(
        salt_col, when(has_null_key, row_hash).otherwise(pmod(row_hash, num_salts))
    )
    replicated = lookup.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    return (
        salted.drop(num_salts_col)
        .join(replicated.drop(num_salts_col), [*keys, salt_col], how)
        .drop(salt_col)
    )


def _find_hot_keys(
    facts: DataFrame, keys: Sequence[str], num_salts_col: str
) -> DataFrame:
    return (
        facts.groupBy(*keys)
        .agg(ceil(count("*") / ROWS_PER_SALT).alias(num_salts_col))
        .filter(col(num_salts_col) > 1)
        .orderBy(desc(num_salts_col), *keys)
        .limit(MAX_SALTED_KEYS)
        .withColumn(num_salts_col, least(num_salts_col, lit(MAX_SALTED_KEYS)))
    )


def add_row_numbers(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add zero-based row numbers per non-null ``key``, sorted by ``order_by``, at any group size.

    Range partitioning spreads a large key over many partitions. The window runs only over the
    per-partition row counts, to compute each partition's starting offset.
    """
    sorted_df = materialize(
        df.repartitionByRange(key, *order_by)
        .sortWithinPartitions(key, *order_by)
        .withColumns(
            {"_stretch": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    rows_before = F.sum("_rows").over(
        Window.partitionBy(key).orderBy("_stretch")
    ) - col("_rows")
    offsets = (
        sorted_df.groupBy(key, "_stretch")
        .agg(count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(key, "_stretch", (rows_before - col("_first")).alias("_shift"))
    )
    with_offsets = sorted_df.join(offsets, [key, "_stretch"])
    return with_offsets.select(
        *df.columns, (col("_row") + col("_shift")).alias(output_col)
    )


def split_hot_keys(
    df: DataFrame, key: str, hot_key_threshold: int = HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into ``(regular, hot)``, where hot keys have over ``hot_key_threshold`` rows.

    The second item is None if no key is hot, so the caller can skip its more expensive plan.
    """
    hot_keys = (
        df.groupBy(key).count().filter(col("count") > hot_key_threshold).select(key)
    )
    hot_keys = materialize(hot_keys)
    if hot_keys.isEmpty():
        return df, None
    return df.join(hot_keys, key, "left_anti"), df.join(hot_keys, key, "left_semi")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given by ``count_col``, and drop that column.

    Large counts are split into chunks and repartitioned across the cluster before being exploded.
    """
    last_index = col(count_col) - 1
    chunk_end = least(col("_copy") + COPIES_PER_CHUNK - 1, last_index)
    return (
        df.filter(col(count_col) > 0)
        .withColumn(
            "_copy", explode(sequence(lit(0), last_index, lit(COPIES_PER_CHUNK)))
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_copy"
        )
        .withColumn("_copy", explode(sequence("_copy", chunk_end)))
        .drop(count_col, "_copy")
    )
