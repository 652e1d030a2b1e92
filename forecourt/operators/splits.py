"""Stratified splits and folds with exact sizes.

Rows are ordered within their class by a hash of their key. The hashes at each class's cut points
are computed first, and rows are assigned by comparing against them. Rows are never shuffled, and
the result is independent of partitioning. Keys must be unique. Integer keys have no hash collisions.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from forecourt.functions.draws import hash_draw
from forecourt.operators.filters import filter_present
from forecourt.operators.ranks import (
    compute_hash_histograms,
    hashes_at_ranks,
    lookup_by_class,
)
from forecourt.settings import SEED

ClassSizes = Mapping[Any, int]


def holdout_quotas(sizes: ClassSizes, fraction: float) -> dict[Any, int]:
    """Allocate a holdout of ``fraction`` of all rows, rounded up, to classes by largest remainder."""
    total_rows = sum(sizes.values())
    holdout_size = math.ceil(total_rows * Fraction(str(fraction)))
    quotas = {label: holdout_size * size // total_rows for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: holdout_size * sizes[label] % total_rows, reverse=True
    )
    for label in by_remainder[: holdout_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame, label_col: str, key: str, test_size: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``) to labelled rows, preserving class proportions."""
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie between 0 and 1")

    def get_cut_points(sizes: ClassSizes) -> dict[Any, list[int]]:
        return {
            label: [quota] for label, quota in holdout_quotas(sizes, test_size).items()
        }

    split = when(
        _assign_split_index(df, label_col, key, seed, get_cut_points) == 0, "test"
    ).otherwise("train")
    return filter_present(df, label_col).withColumn("split", split)


def stratified_folds(
    df: DataFrame, label_col: str, key: str, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` to labelled rows. Fold sizes per class differ by at most one."""
    if num_folds < 2:
        raise ValueError("there must be at least two folds")

    def get_cut_points(sizes: ClassSizes) -> dict[Any, list[int]]:
        return {
            label: [size * k // num_folds for k in range(1, num_folds)]
            for label, size in sizes.items()
        }

    return filter_present(df, label_col).withColumn(
        "fold", _assign_split_index(df, label_col, key, seed, get_cut_points)
    )


def _assign_split_index(
    df: DataFrame,
    label_col: str,
    key: str,
    seed: int,
    get_cut_points: Callable[[ClassSizes], Mapping[Any, Sequence[int]]],
) -> Column:
    """Return each row's split index: the number of its class's cut points that precede it.

    A cut point is expressed as the number of rows before it.
    """
    key_hash = hash_draw(key, "split", seed)
    hashes_df = df.select(label_col, key_hash.alias("_draw"))
    histograms = compute_hash_histograms(hashes_df, label_col, "_draw")
    cut_points = get_cut_points(
        {
            label: sum(bin_range.rows for bin_range in bins)
            for label, bins in histograms.items()
        }
    )
    target_ranks = [
        (label, cut - 1) for label in cut_points for cut in cut_points[label] if cut > 0
    ]
    boundary_hashes = hashes_at_ranks(
        hashes_df, label_col, "_draw", histograms, target_ranks
    )

    def is_after_cut(label: Any, cut: int) -> Column:
        return (
            (key_hash > boundary_hashes[label, cut - 1]).cast("int")
            if cut > 0
            else lit(1)
        )

    split_indices = {
        label: sum(is_after_cut(label, cut) for cut in cut_points[label])
        for label in cut_points
    }
    return lookup_by_class(label_col, split_indices).cast("int")
