"""Link 64-bit fingerprints within a small Hamming distance using pivot-based filtering.

The Hamming distance from every fingerprint to a set of reference fingerprints (pivots) is computed
once. By the triangle inequality, the difference between two fingerprints' distances to any pivot
is a lower bound on the distance between them. Pairs are pruned by the largest such bound, and the
exact distance is computed for the remaining candidates.

Each distance table covers one cell of at most ``cell_rows`` fingerprints. Larger sets are
partitioned first: their varying bits are split into ``max_distance + 1`` groups, so linked
fingerprints match on at least one whole group and share the cell keyed by that group's value. This
repeats until every cell fits, which handles both large corpora and skew from near duplicates.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from forecourt.functions.columns import let
from forecourt.llm.workers import prepare_workers
from forecourt.operators.skew import join_lookup
from forecourt.sources.workspace import materialize

BITS = 64
PIVOTS = 32
CELL_ROWS = 2048

_PIVOT_SEED = 42


def link_fingerprints(
    points: DataFrame, max_distance: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return edges (one, other) between ``node`` values of distinct, non-null ``fingerprint`` rows.

    The edges form the same connected components as all pairs within ``max_distance`` bits would,
    but each cell emits at most one edge per fingerprint.
    """
    if max_distance < 0 or cell_rows < 1 << max_distance:
        raise ValueError(
            "max_distance must not be negative, nor 2 ** max_distance above cell_rows"
        )
    prepare_workers(points.sparkSession)
    node_type = points.schema["node"].dataType.simpleString()
    return (
        _partition_into_cells(points, max_distance, cell_rows)
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            partial(_link_cells, max_distance), f"one {node_type}, other {node_type}"
        )
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the Hamming distance matrix, with a row per fingerprint and a column per pivot."""
    pivots = np.random.default_rng(_PIVOT_SEED).integers(
        0, 1 << BITS, PIVOTS, np.uint64
    )
    return np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)


def find_close_pairs(
    fingerprints: np.ndarray, cells: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs in the same cell that are within ``max_distance`` bits.

    Each batch holds at most one pair per fingerprint. Rows are sorted by distance to the first
    pivot, so each is compared only with a window of following rows. The other pivots then prune
    the candidates in that window.
    """
    distances = compute_pivot_distances(fingerprints)
    sort_keys = (
        np.unique(cells, return_inverse=True)[1] * (BITS + max_distance + 1)
        + distances[:, 0]
    )
    order = np.argsort(sort_keys)
    distances = distances[order]
    sort_keys = sort_keys[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")
    rows, offset = np.arange(len(order)), 1
    while len(rows := rows[rows + offset < window_ends[rows]]):
        lower_bounds = np.abs(
            distances.take(rows, axis=0) - distances.take(rows + offset, axis=0)
        )
        candidates = rows[lower_bounds.max(axis=1) <= max_distance]
        left = order[candidates]
        right = order[candidates + offset]
        is_close = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_close], right[is_close]
        offset += 1


def _partition_into_cells(
    points: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    # All rows start in one cell. A literal key would turn the join below into a nested loop join.
    initial_cell = col("fingerprint").bitwiseAND(0).alias("cell")
    pending_df = points.select("node", "fingerprint", initial_cell)
    finished_dfs = []
    bit_counts = expr(
        f"array({', '.join(f'sum(getbit(fingerprint, {b}))' for b in range(BITS))})"
    )
    group_masks = _bit_groups(col("ones"), col("size"), max_distance + 1)
    masked_bits = col("fingerprint").bitwiseAND(col("group"))
    while True:
        oversized_cells = materialize(
            pending_df.groupBy("cell")
            .agg(count("*").alias("size"), bit_counts.alias("ones"))
            .filter(col("size") > cell_rows)
            .select("cell", group_masks.alias("groups"))
        )
        if oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs, pending_df)
        pending_df = materialize(
            join_lookup(pending_df, oversized_cells, ["cell"], "left", ["fingerprint"])
        )
        finished_dfs.append(pending_df.filter(col("groups").isNull()).drop("groups"))
        pending_df = pending_df.withColumn("group", explode("groups")).select(
            "node", "fingerprint", xxhash64("cell", "group", masked_bits).alias("cell")
        )


def _bit_groups(bit_counts: Column, cell_size: Column, num_groups: int) -> Column:
    """Build group masks by assigning a cell's bits round-robin, most balanced bits first."""

    def score_bit(set_count: Column, index: Column) -> Column:
        mask = call_function("shiftleft", lit(1).cast("long"), index)
        return struct(
            F.abs(2 * set_count - cell_size).alias("imbalance"), mask.alias("mask")
        )

    def build_group_mask(masks: Column, group_index: int) -> Column:
        group_bits = F.filter(masks, lambda _, index: index % num_groups == group_index)
        return aggregate(
            group_bits, lit(0).cast("long"), lambda acc, mask: acc.bitwiseOR(mask)
        )

    ranked = sort_array(transform(bit_counts, score_bit))["mask"]
    return let(
        ranked,
        lambda masks: array(*(build_group_mask(masks, i) for i in range(num_groups))),
    )


def _link_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_cell(batches):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        roots = np.arange(len(batch))
        for left, right in find_close_pairs(
            fingerprints, batch["cell"].to_numpy(), max_distance
        ):
            roots = _union_sets(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        nodes = batch["node"]
        yield pa.record_batch(
            {"one": nodes.take(non_roots), "other": nodes.take(roots[non_roots])}
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by cell so that no cell spans multiple batches."""
    buffered = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*buffered, batch])
        cells = batch["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        buffered = [batch[last_cell_start:]]
        if last_cell_start:
            yield batch[:last_cell_start]
    yield from buffered


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). ``roots`` maps each index to the smallest in its set."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
