"""Run this package's array code on Spark's Python workers in bounded-size chunks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from forecourt.llm.arrays import get_arrow_offsets
from forecourt.workers import ship_library

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
CHUNK_SIZE = 1 << 19
CHUNK_ROWS = 1024


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors once, so it does not need to be installed there.

    Also caps Arrow batches at ``BATCH_BYTES`` unless the session already sets a limit. With
    Spark's default, batches of long texts can use a lot of off-heap memory.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    ship_library(spark)


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices that split strings or lists into chunks of about ``CHUNK_SIZE`` bytes or items.

    Each chunk has at most ``CHUNK_ROWS`` values, and individual values are never split.
    """
    chunk_ids = (
        get_arrow_offsets(values)[:-1] // CHUNK_SIZE
        + np.arange(len(values)) // CHUNK_ROWS
    )
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    )


def chunked_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks sized by the first input column.

    Working memory therefore scales with the longest value, not with the batch or partition size.
    """
    prepare_workers(spark)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_chunk_slices(columns[0])
        )
        return pa.concat_arrays(list(results))

    return arrow_udf(apply_in_chunks, return_type)


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))
