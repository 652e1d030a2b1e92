"""Exact order statistics per class, without sorting.

One class usually holds nearly all rows, so a window or ``percentile`` per class would put nearly
the whole table in one task. Instead, each pass counts the values in equal-width bins and narrows
the search to the bin containing the target rank. Only bin statistics are collected to the driver,
and five passes are enough for a trillion uniformly distributed values.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    shiftright,
    when,
)

MAX_CLASSES = 32
BIN_BITS = 10
BINS = 1 << BIN_BITS


class ValueRange(NamedTuple):
    """A range of a class's values: observed min (``low``), max (``high``) and count (``rows``)."""

    label: Any
    low: float
    high: float
    rows: int


def compute_class_ranges(
    df: DataFrame, label_col: str, value_col: str, weight: str | None = None
) -> list[ValueRange]:
    """Return the range and count of non-null values in each non-null class, sorted by class.

    ``weight`` names a frequency column: the number of rows that each row represents.
    """
    non_null_df = df.filter(col(label_col).isNotNull() & col(value_col).isNotNull())
    class_stats = (
        non_null_df.groupBy(label_col)
        .agg(*_range_aggregates(value_col, weight))
        .take(MAX_CLASSES + 1)
    )
    _validate_class_count(label_col, len(class_stats))
    return sorted(ValueRange(*row) for row in class_stats)


def compute_hash_histograms(
    df: DataFrame, label_col: str, hash_col: str
) -> dict[Any, list[ValueRange]]:
    """Return the non-empty bins of 64-bit hashes for each non-null class, in ascending order.

    The hash range is known in advance, so no pass is needed to compute it.
    """
    labelled_df = df.filter(col(label_col).isNotNull())
    bins_df = labelled_df.groupBy(label_col, shiftright(hash_col, 64 - BIN_BITS)).agg(
        *_range_aggregates(hash_col, None)
    )
    histograms = defaultdict(list)
    for label, _, *stats in sorted(bins_df.take(MAX_CLASSES * BINS + 1)):
        histograms[label].append(ValueRange(label, *stats))
    _validate_class_count(label_col, len(histograms))
    return histograms


def values_at_ranks(
    df: DataFrame,
    label_col: str,
    value_col: str,
    target_ranks: Mapping[ValueRange, Iterable[int]],
    weight: str | None = None,
) -> dict[tuple[Any, int], float]:
    """Map ``(class, rank)`` to the value at that zero-based rank in the class's sorted values.

    ``target_ranks`` lists the ranks for each range from ``compute_class_ranges``. Values must be
    finite.
    """
    searches = {
        (r.label, rank): (r, rank) for r in target_ranks for rank in target_ranks[r]
    }
    return _search_ranks(df, label_col, value_col, weight, searches)


def hashes_at_ranks(
    df: DataFrame,
    label_col: str,
    hash_col: str,
    histograms: Mapping[Any, Sequence[ValueRange]],
    target_ranks: Iterable[tuple[Any, int]],
) -> dict[tuple[Any, int], int]:
    """Map ``(class, rank)`` to the hash at that rank, starting from ``compute_hash_histograms``."""
    searches = {
        (label, rank): _find_rank_bin(histograms[label], rank)
        for label, rank in target_ranks
    }
    return _search_ranks(df, label_col, hash_col, None, searches)


def lookup_by_class(label_col: str, values: Mapping[Any, Column | float]) -> Column:
    """Look up each row's class in ``values``, returning null if it has no entry."""
    cases = [when(col(label_col) == label, value) for label, value in values.items()]
    return coalesce(*cases, lit(None))


def _search_ranks(
    df: DataFrame,
    label_col: str,
    value_col: str,
    weight: str | None,
    searches: Mapping[tuple[Any, int], tuple[ValueRange, int]],
) -> dict[tuple[Any, int], float]:
    resolved = {}
    while True:
        for target, (value_range, rank) in searches.items():
            if rank == 0 or value_range.low == value_range.high:
                resolved[target] = value_range.low
            elif rank == value_range.rows - 1:
                resolved[target] = value_range.high
        searches = {
            target: search
            for target, search in searches.items()
            if target not in resolved
        }
        if not searches:
            return resolved
        ranges = sorted({r for r, _ in searches.values()})
        bins = _count_bins(df, label_col, value_col, weight, ranges)
        searches = {
            target: _find_rank_bin(bins[r], rank)
            for target, (r, rank) in searches.items()
        }


def _validate_class_count(label_col: str, num_classes: int) -> None:
    if num_classes > MAX_CLASSES:
        raise ValueError(
            f"{label_col} is not a class label: it has over {MAX_CLASSES} values"
        )


def _range_aggregates(value_col: str, weight: str | None) -> list[Column]:
    return [F.min(value_col), F.max(value_col), F.sum(weight) if weight else count("*")]


def _count_bins(
    df: DataFrame,
    label_col: str,
    value_col: str,
    weight: str | None,
    ranges: Sequence[ValueRange],
) -> dict[ValueRange, list[ValueRange]]:
    """Split disjoint ranges into their non-empty bins, in ascending order, in a single pass."""
    cases = [
        when(
            (col(label_col) == value_range.label)
            & col(value_col).between(value_range.low, value_range.high),
            index * BINS
            + least(
                floor(_normalized_position(value_col, value_range) * BINS),
                lit(BINS - 1),
            ),
        )
        for index, value_range in enumerate(ranges)
    ]
    counts = (
        df.withColumn("_cell", coalesce(*cases))
        .filter(col("_cell").isNotNull())
        .groupBy("_cell")
        .agg(*_range_aggregates(value_col, weight))
    )
    bins = defaultdict(list)
    for bin_id, low, high, row_count in sorted(counts.collect()):
        value_range = ranges[bin_id // BINS]
        bins[value_range].append(ValueRange(value_range.label, low, high, row_count))
    return bins


def _normalized_position(value_col: str, value_range: ValueRange) -> Column:
    """Min-max scale a value to [0, 1]. Operands are halved for wide ranges to avoid overflow."""
    if value_range.high - value_range.low < 2**31:
        return (col(value_col) - value_range.low) / (value_range.high - value_range.low)
    return (col(value_col) / 2 - value_range.low / 2) / (
        value_range.high / 2 - value_range.low / 2
    )


def _find_rank_bin(bins: Sequence[ValueRange], rank: int) -> tuple[ValueRange, int]:
    """Return the bin containing ``rank`` and the relative rank within that bin."""
    for bin_range in bins:
        if rank < bin_range.rows:
            return bin_range, rank
        rank -= bin_range.rows
    raise ValueError(
        "rank is beyond the last value; the input must not change between passes"
    )
