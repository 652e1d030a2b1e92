"""Distributed histogram-based random forest for large training sets.

Each partition caches its rows as bin indices, at 16 bytes per payment. At every level it builds
histograms by tree, node, feature, bin and class, skipping those that can be derived from the
previous level. Only non-zero counts are shuffled, keyed by tree, and each tree's splits are chosen
in the task that aggregates its histograms. Every tree therefore trains on rows from all partitions,
and because the counts are integers, the result is independent of partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from forecourt.fraud.features import FEATURES, KEY, LABEL
from forecourt.fraud.trees import (
    NODE,
    ForestPredictor,
    BinnedRows,
    GrowthConfig,
    Sapling,
    finalize_tree,
    impurity_decrease,
)
from forecourt.functions.draws import hash_draw, hash_uniform
from forecourt.session import cached, create_local_dataframe
from forecourt.workers import ship_library

_MIN_PARTITION_ROWS = 50_000
_MAX_PARTITION_ROWS = 3_000_000
_CHUNK_ROWS = 1 << 17
_MIN_EDGE_SAMPLE = 10_000

_BINNED_SCHEMA = "partition int, draws binary, labels binary, bins binary"
_COUNTS_SCHEMA = "tree int, size long, counts binary"
_TREES_SCHEMA = "tree int, nodes binary"
_TREE_STATE_SCHEMA = f"{_TREES_SCHEMA}, parents binary, kept binary"


class _TreeState(NamedTuple):
    """Serialized ``Sapling`` arrays, carried between training passes."""

    nodes: bytes
    parents: bytes
    kept: bytes


@dataclass(frozen=True, eq=False)
class BinnedForest:
    """A trained random forest, with each tree stored as a ``NODE`` array."""

    trees: list[np.ndarray]

    def probability(self, spark: SparkSession) -> Column:
        """Return the mean fraud probability across trees. Requires the seven feature columns."""
        ship_library(spark)
        trees = self.trees

        def predict_batches(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            predictor = ForestPredictor(trees, len(FEATURES))
            for values in _iter_chunks(batches):
                yield pa.array(predictor.fraud_share(values))

        return arrow_udf(predict_batches, "double")(*_feature_values())

    def importances(self) -> list[float]:
        """Return each feature's normalized impurity decrease, averaged over the trees."""
        per_tree = (
            _shares(impurity_decrease(nodes, len(FEATURES))) for nodes in self.trees
        )
        return _shares(sum(per_tree)).tolist()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest to Parquet with one row per tree, overwriting any existing output."""
        rows = [(tree, nodes.tobytes()) for tree, nodes in enumerate(self.trees)]
        create_local_dataframe(spark, rows, _TREES_SCHEMA).write.mode(
            "overwrite"
        ).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BinnedForest":
        """Load a forest written by ``save``."""
        rows = sorted(spark.read.schema(_TREES_SCHEMA).parquet(path).collect())
        if not rows:
            raise ValueError(f"{path} holds no trees")
        return cls([np.frombuffer(row.nodes, NODE) for row in rows])


def grow_forest(
    train: DataFrame, rows: int, trees: int, config: GrowthConfig
) -> BinnedForest:
    """Train a forest on bootstrap samples of all of ``train``, whose row count is ``rows``."""
    if (
        trees < 1
        or config.bins < 2
        or config.min_leaf_rows < 1
        or not 0 <= config.max_depth <= 30
    ):
        raise ValueError(
            "a forest needs a tree, two bins, a row per leaf and a depth of 0 to 30"
        )
    ship_library(train.sparkSession)
    edges = _compute_bin_edges(train, rows, config)
    forest = {
        tree: _serialize_tree(Sapling.sown(config, tree)) for tree in range(trees)
    }
    num_partitions = _choose_num_partitions(train.sparkSession, rows)
    with cached(_bin_training_rows(train, edges, num_partitions, config)) as binned:
        while active_trees := {
            tree: state for tree, state in forest.items() if _is_growing(state)
        }:
            forest |= _grow_level(binned, active_trees, config)
    return BinnedForest(
        [finalize_tree(_deserialize_nodes(state), edges) for state in forest.values()]
    )


def _choose_num_partitions(spark: SparkSession, rows: int) -> int:
    """Choose the fewest partitions that keep all cores busy, as each shuffles its own histograms."""
    cores = spark.sparkContext.defaultParallelism
    task_waves = math.ceil(rows / (cores * _MAX_PARTITION_ROWS))
    return min(task_waves * cores, math.ceil(rows / _MIN_PARTITION_ROWS))


def _compute_bin_edges(
    train: DataFrame, rows: int, config: GrowthConfig
) -> list[np.ndarray]:
    """Compute split candidates: all midpoints for low-cardinality features, otherwise quantiles.

    Quantiles are estimated from the same sample size as in MLlib: the number of bins squared.
    """

    def compute_feature_edges(sample: pa.Table) -> pa.Table:
        values, counts = np.unique(sample["col"].to_numpy(), return_counts=True)
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) > config.bins:
            midranks = counts.cumsum() - counts / 2
            bin_ids = np.arange(1, config.bins)
            nearest = np.searchsorted(
                midranks[1:], bin_ids * len(sample) / config.bins, "right"
            )
            # Shift quantiles that share a frequent value to later values to avoid duplicate edges.
            edge_indices = np.maximum.accumulate(nearest - bin_ids) + bin_ids
            midpoints = midpoints[edge_indices[edge_indices < len(midpoints)]]
        edges = pa.array([midpoints], pa.list_(pa.float64()))
        return pa.table({"pos": sample["pos"][:1], "edges": edges})

    sample_fraction = max(config.bins**2, _MIN_EDGE_SAMPLE) / rows
    edges_by_feature = dict(
        train.filter(hash_uniform(KEY, "bins", config.seed) < sample_fraction)
        .select(posexplode(F.array(*_feature_values())))
        .groupBy("pos")
        .applyInArrow(compute_feature_edges, "pos int, edges array<double>")
        .collect()
    )
    return [
        np.array(edges_by_feature.get(feature, []), float)
        for feature in range(len(FEATURES))
    ]


def _bin_training_rows(
    train: DataFrame, edges: list[np.ndarray], num_partitions: int, config: GrowthConfig
) -> DataFrame:
    """Bin the training data and serialize it as ``BinnedRows``, with many payments per row.

    Rows are packed before the shuffle. A payment's partition depends only on its key, so the
    assignment is deterministic across task retries.
    """

    def bin_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for draws, labels, *values in _iter_chunks(
            tuple(batch.columns) for batch in batches
        ):
            bins = np.column_stack(list(map(np.searchsorted, edges, values)))
            binned_rows = BinnedRows(draws, labels, bins.astype(_bin_type(config)))
            partition_ids = (draws % num_partitions).astype(np.int32)
            order = partition_ids.argsort()
            unique_ids, offsets = np.unique(partition_ids[order], return_index=True)
            binary_cols = {
                name: [
                    segment.tobytes() for segment in np.split(array[order], offsets)[1:]
                ]
                for name, array in binned_rows._asdict().items()
            }
            yield pa.record_batch({"partition": unique_ids, **binary_cols})

    draw = hash_draw(KEY, "bootstrap", config.seed).alias("draw")
    examples = train.select(draw, col(LABEL).cast("tinyint"), *_feature_values())
    repartitioned = examples.mapInArrow(bin_and_pack, _BINNED_SCHEMA).repartitionById(
        num_partitions, "partition"
    )
    return repartitioned.drop("partition")


def _grow_level(
    binned: DataFrame, active_trees: dict[int, _TreeState], config: GrowthConfig
) -> dict[int, _TreeState]:
    """Split the open nodes of all active trees in a single pass over the data."""
    sc = binned.sparkSession.sparkContext
    broadcast_trees = sc.broadcast(active_trees)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _unpack_binned_rows(batches, config)
        for tree, state in broadcast_trees.value.items():
            size, counts = _compress_counts(
                _deserialize_tree(config, tree, state).count(chunks)
            )
            yield pa.record_batch(
                {"tree": np.int32([tree]), "size": [size], "counts": [counts]}
            )

    def split_nodes(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree = key[0].as_py()
        partial_tree = _deserialize_tree(config, tree, broadcast_trees.value[tree])
        totals = partial_tree.no_counts()
        for batch in batches:
            for row in batch.to_pylist():
                _add_compressed_counts(totals, row["size"], row["counts"])
        state_cols = {
            name: [data]
            for name, data in _serialize_tree(partial_tree.grown(totals))
            ._asdict()
            .items()
        }
        yield pa.record_batch({"tree": np.int32([tree]), **state_cols})

    # Partition directly by sequential tree ID, since hashing so few keys would cause skew.
    num_partitions = min(len(active_trees), sc.defaultParallelism)
    histograms = binned.mapInArrow(build_histograms, _COUNTS_SCHEMA).repartitionById(
        num_partitions, "tree"
    )
    try:
        rows = (
            histograms.groupBy("tree")
            .applyInArrow(split_nodes, _TREE_STATE_SCHEMA)
            .collect()
        )
    finally:
        broadcast_trees.destroy()
    return {tree: _TreeState(*fields) for tree, *fields in rows}


def _serialize_tree(partial_tree: Sapling) -> _TreeState:
    compressed_counts = pa.compress(partial_tree.kept.tobytes(), "zstd", asbytes=True)
    return _TreeState(
        partial_tree.nodes.tobytes(), partial_tree.parents.tobytes(), compressed_counts
    )


def _deserialize_tree(config: GrowthConfig, tree: int, state: _TreeState) -> Sapling:
    parents = np.frombuffer(state.parents, np.int64)
    shape = (config.features, 2, len(parents), config.bins)
    parent_counts = np.frombuffer(
        pa.decompress(state.kept, 8 * math.prod(shape), "zstd"), np.int64
    )
    return Sapling(
        config, tree, _deserialize_nodes(state), parents, parent_counts.reshape(shape)
    )


def _deserialize_nodes(state: _TreeState) -> np.ndarray:
    return np.frombuffer(state.nodes, NODE)


def _is_growing(state: _TreeState) -> bool:
    return _deserialize_nodes(state)["open"].any()


def _unpack_binned_rows(
    batches: Iterator[pa.RecordBatch], config: GrowthConfig
) -> list[BinnedRows]:
    """Deserialize a partition into column-major chunks small enough to fit in the CPU cache."""
    buffers = [bytearray() for _ in BinnedRows._fields]
    for batch in batches:
        for buffer, column in zip(buffers, batch.columns, strict=True):
            buffer.extend(b"".join(column.to_pylist()))
    draws, labels, bins = map(
        np.frombuffer, buffers, (np.uint64, np.int8, _bin_type(config))
    )
    bins = bins.reshape(-1, config.features)
    slices = (
        np.s_[start : start + _CHUNK_ROWS]
        for start in range(0, len(draws), _CHUNK_ROWS)
    )
    return [
        BinnedRows(draws[rows], labels[rows], np.asfortranarray(bins[rows]))
        for rows in slices
    ]


def _iter_chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[list[np.ndarray]]:
    """Concatenate Arrow batches into chunks of about ``_CHUNK_ROWS`` rows, one array per column."""
    for first_batch in batches:
        buffered, num_rows = [first_batch], len(first_batch[0])
        while num_rows < _CHUNK_ROWS and (batch := next(batches, None)):
            buffered.append(batch)
            num_rows += len(batch[0])
        yield [
            pa.chunked_array(column).to_numpy()
            for column in zip(*buffered, strict=True)
        ]


def _compress_counts(counts: np.ndarray) -> tuple[int, bytes]:
    """Compress a histogram and return its uncompressed payload size and the compressed bytes.

    The payload is a bitmap of non-zero counts, then their byte-shuffled values, low bytes first.
    """
    nonzero_mask = counts != 0
    byte_planes = counts[nonzero_mask].astype("<i4").view(np.uint8).reshape(-1, 4).T
    payload = np.packbits(nonzero_mask).tobytes() + byte_planes.tobytes()
    return len(payload), pa.compress(payload, "zstd", asbytes=True)


def _add_compressed_counts(totals: np.ndarray, size: int, counts: bytes) -> None:
    payload = np.frombuffer(pa.decompress(counts, size, "zstd"), np.uint8)
    bitmap, byte_planes = np.split(payload, [math.ceil(totals.size / 8)])
    indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
    totals.ravel()[indices] += (
        np.stack(np.split(byte_planes, 4), axis=1).view("<i4").ravel()
    )


def _feature_values() -> list[Column]:
    return [col(feature).cast("double") for feature in FEATURES]


def _bin_type(config: GrowthConfig) -> np.dtype:
    return np.min_scalar_type(config.bins - 1)


def _shares(values: np.ndarray) -> np.ndarray:
    return values / (values.sum() or 1)
