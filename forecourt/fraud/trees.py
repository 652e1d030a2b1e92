"""Array-backed decision trees: histogram building, node splitting and prediction."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from forecourt.fraud.routing import LeafRouter, find_hot_splits, take_flat

# The root is node 0. A node's children are at ``left`` and ``left + 1``; a leaf has ``left`` 0.
# Rows above ``threshold`` go right. ``rows`` and ``frauds`` count the tree's bootstrap sample.
NODE = np.dtype(
    [
        ("depth", "i1"),
        ("open", "?"),
        ("feature", "<i2"),
        ("left", "<i4"),
        ("threshold", "<f8"),
        ("rows", "<i8"),
        ("frauds", "<i8"),
    ]
)

# Maximum histogram counters per task and tree. Excess open nodes are deferred to the next pass.
MAX_COUNTERS = 1 << 23
# Maximum histogram counters cached per tree between passes.
MAX_CACHED_COUNTERS = 1 << 17

# Sized so that a batch's working arrays fit in the CPU cache.
_ROWS_PER_BATCH = 1 << 14

_DRAW_BITS = 16
_POISSON_THRESHOLDS = np.cumsum(
    [2**_DRAW_BITS / math.e / math.factorial(k) for k in range(8)]
)
_BOOTSTRAP_WEIGHTS = np.searchsorted(
    _POISSON_THRESHOLDS, np.arange(2**_DRAW_BITS) + 0.5
).astype(np.int32)


class BinnedRows(NamedTuple):
    """A chunk of training rows: 64-bit key hashes, labels and feature bin indices."""

    draws: np.ndarray
    labels: np.ndarray
    bins: np.ndarray


class HistogramRequest(NamedTuple):
    """The leaves to build histograms for, with one row of feature indices per leaf."""

    leaves: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class GrowthConfig:
    """Training settings for the trees of a forest. During training, thresholds are bin indices."""

    features: int
    max_depth: int
    bins: int
    min_leaf_rows: int
    seed: int
    max_counters: int = MAX_COUNTERS

    def sample(
        self, tree_id: int, key_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a tree's bootstrap row indices and weights. Sampling is deterministic per key."""
        return _bootstrap(key_hashes, self._mixer(tree_id))

    def candidates(self, tree_id: int, nodes: np.ndarray) -> HistogramRequest:
        """Select the nodes to split in this pass and a random feature subset for each."""
        subset_size = math.ceil(math.sqrt(self.features))
        frontier = np.flatnonzero(nodes["open"])[
            : max(1, self.max_counters // (2 * subset_size * self.bins))
        ]
        order = (
            self._random(tree_id, 1)
            .random((len(nodes), self.features))[frontier]
            .argsort(axis=1)
        )
        return HistogramRequest(frontier, np.sort(order[:, :subset_size], axis=1))

    def count(
        self, tree_id: int, nodes: np.ndarray, chunks: Iterable[BinnedRows]
    ) -> np.ndarray:
        """Count a tree's bootstrap sample by candidate feature, class, node to split and bin."""
        return self.tally(tree_id, nodes, chunks, [self.candidates(tree_id, nodes)])[0]

    def tally(
        self,
        tree_id: int,
        nodes: np.ndarray,
        chunks: Iterable[BinnedRows],
        requests: Sequence[HistogramRequest],
    ) -> list[np.ndarray]:
        """Build histograms as in ``count`` for each request. Requests must not share leaves."""
        request_by_node = np.full(len(nodes), -1, np.int8)
        slots = np.zeros((len(nodes), 2), np.int64)
        for request_id, (leaves, _) in enumerate(requests):
            request_by_node[leaves] = request_id
            slots[leaves] = np.arange(2 * len(leaves)).reshape(2, -1).T
        router = LeafRouter(nodes, wanted=request_by_node >= 0)
        multiplier = self._mixer(tree_id)
        histograms = [np.zeros(self.shape(request), np.int32) for request in requests]
        for key_hashes, labels, bins in chunks:
            columns = np.ascontiguousarray(bins.T)
            exits = router.exits(columns)
            relevant_rows = router.useful_rows(exits)
            for start in range(0, len(relevant_rows), _ROWS_PER_BATCH):
                batch = relevant_rows[start : start + _ROWS_PER_BATCH]
                in_bag, weights = _bootstrap(take_flat(key_hashes, batch), multiplier)
                in_bag = take_flat(batch, in_bag)
                leaves = router.leaves(columns, exits, in_bag)
                request_ids = take_flat(request_by_node, leaves)
                sample_arrays = (
                    in_bag,
                    take_flat(slots, leaves + leaves + take_flat(labels, in_bag)),
                    weights,
                )
                for request_id, (request, counts) in enumerate(
                    zip(requests, histograms, strict=True)
                ):
                    if len(matches := np.flatnonzero(request_ids == request_id)):
                        request_arrays = (
                            take_flat(array, matches) for array in sample_arrays
                        )
                        _accumulate_counts(
                            counts, request.features, columns, *request_arrays
                        )
        return histograms

    def shape(self, request: HistogramRequest) -> tuple[int, int, int, int]:
        """Return the histogram shape for a request: (features, classes, leaves, bins)."""
        return request.features.shape[1], 2, len(request.leaves), self.bins

    def split(self, tree_id: int, nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Split this pass's nodes to maximize Gini gain, given histograms over all rows."""
        frontier, candidates = self.candidates(tree_id, nodes)
        frontier_idx = np.arange(len(frontier))
        left_frauds = counts[:, 1].cumsum(axis=-1)
        left_rows = counts[:, 0].cumsum(axis=-1) + left_frauds
        rows = left_rows[0, :, -1:]
        frauds = left_frauds[0, :, -1:]
        thresholds, gains = [], []
        for rows_below, frauds_below in zip(left_rows, left_frauds, strict=True):
            gain = _gini_decrease(rows, frauds, rows_below, frauds_below)
            gain *= (rows_below >= self.min_leaf_rows) & (
                rows_below <= rows - self.min_leaf_rows
            )
            thresholds.append(gain.argmax(axis=1))
            gains.append(gain[frontier_idx, thresholds[-1]])
        split_idx = np.flatnonzero(
            (np.max(gains, axis=0) > 0) & self._may_grow(nodes[frontier])
        )
        best_candidate = np.argmax(gains, axis=0)[split_idx]
        best_threshold = np.array(thresholds)[best_candidate, split_idx]

        nodes = nodes.copy()
        parents = frontier[split_idx]
        children = np.zeros((len(split_idx), 2), NODE)
        for name, totals, left in (
            ("rows", rows, left_rows),
            ("frauds", frauds, left_frauds),
        ):
            nodes[name][frontier] = totals[:, 0]
            children[name][:, 0] = left[best_candidate, split_idx, best_threshold]
            children[name][:, 1] = nodes[name][parents] - children[name][:, 0]
        nodes["open"][frontier] = False
        nodes["feature"][parents] = candidates[split_idx, best_candidate]
        nodes["threshold"][parents] = best_threshold
        nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
        children["depth"] = nodes["depth"][parents, None] + 1
        children["open"] = (
            self._may_grow(children)
            & (children["rows"] >= 2 * self.min_leaf_rows)
            & (children["frauds"] > 0)
            & (children["frauds"] < children["rows"])
        )
        return np.concatenate([nodes, children.ravel()])

    def _may_grow(self, nodes: np.ndarray) -> np.ndarray:
        return nodes["depth"] < self.max_depth

    def _mixer(self, tree_id: int) -> np.uint64:
        return self._random(tree_id, 0).integers(2**64, dtype=np.uint64) | np.uint64(1)

    def _random(self, tree_id: int, stream_id: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, tree_id, stream_id])


@dataclass(frozen=True, eq=False)
class Sapling:
    """A tree in training that caches all-feature histograms for the hot ``parents`` it last split.

    Uses histogram subtraction: only the smaller child is counted, and the larger child's histogram
    is derived from the parent's. Class imbalance makes splits uneven, so this skips most rows.
    """

    growth: GrowthConfig
    tree: int
    nodes: np.ndarray
    parents: np.ndarray
    kept: np.ndarray

    @classmethod
    def sown(cls, config: GrowthConfig, tree_id: int) -> "Sapling":
        """Create an untrained tree with an empty histogram cache."""
        cached_counts = np.zeros((config.features, 2, 0, config.bins), np.int64)
        return cls(config, tree_id, init_tree(), np.zeros(0, np.int64), cached_counts)

    def count(self, chunks: Iterable[BinnedRows]) -> np.ndarray:
        """Build the histograms needed for the next splits, flattened into one array."""
        histograms = self.growth.tally(self.tree, self.nodes, chunks, self._requests())
        return np.concatenate(histograms, axis=None)

    def no_counts(self) -> np.ndarray:
        """Return zeros shaped like ``count``, as int64 so sums across partitions don't overflow."""
        return np.zeros(
            sum(map(math.prod, map(self.growth.shape, self._requests()))), np.int64
        )

    def grown(self, totals: np.ndarray) -> "Sapling":
        """Return the tree with this pass's nodes split, given histograms over all rows."""
        config, (direct, smaller) = self.growth, self._requests()
        direct_flat, smaller_flat = np.split(totals, [math.prod(config.shape(direct))])
        smaller_counts = smaller_flat.reshape(config.shape(smaller))
        cacheable_nodes = np.concatenate(
            [smaller.leaves, _children_by_size(self.nodes, self.parents)[1]]
        )
        full_counts = np.concatenate(
            [smaller_counts, self.kept - smaller_counts[:, :, : len(self.parents)]],
            axis=2,
        )

        frontier, candidates = request = config.candidates(self.tree, self.nodes)
        counts = np.zeros(config.shape(request), np.int64)
        counts[:, :, np.searchsorted(frontier, direct.leaves)] = direct_flat.reshape(
            config.shape(direct)
        )
        for target, source in zip(
            *np.intersect1d(frontier, cacheable_nodes, return_indices=True)[1:],
            strict=True,
        ):
            counts[:, :, target] = full_counts[:, :, source][candidates[target]]
        nodes = config.split(self.tree, self.nodes, counts)

        cache_idx = np.flatnonzero(np.isin(cacheable_nodes, find_hot_splits(nodes)))
        cache_idx = cache_idx[
            nodes["open"][_children_by_size(nodes, cacheable_nodes[cache_idx])[1]]
        ]
        cache_idx = cache_idx[
            np.argsort(-nodes["rows"][cacheable_nodes[cache_idx]], kind="stable")
        ]
        cache_idx = cache_idx[
            : MAX_CACHED_COUNTERS // (config.features * 2 * config.bins)
        ]
        return Sapling(
            config,
            self.tree,
            nodes,
            cacheable_nodes[cache_idx],
            full_counts[:, :, cache_idx],
        )

    def _requests(self) -> tuple[HistogramRequest, HistogramRequest]:
        """Return this pass's histogram requests: one by candidate features, one by all features."""
        frontier, candidates = self.growth.candidates(self.tree, self.nodes)
        smaller, larger = _children_by_size(self.nodes, self.parents)
        if len(self.nodes) == 1:
            smaller = frontier
        is_direct = ~np.isin(frontier, np.concatenate([smaller, larger]))
        all_features = np.tile(np.arange(self.growth.features), (len(smaller), 1))
        return HistogramRequest(
            frontier[is_direct], candidates[is_direct]
        ), HistogramRequest(smaller, all_features)


class ForestPredictor:
    """Runs batch inference with trained trees. Each value is binned once for all trees."""

    def __init__(self, trees: Sequence[np.ndarray], num_features: int) -> None:
        splits = np.concatenate([nodes[nodes["left"] > 0] for nodes in trees])
        thresholds = (
            splits["threshold"][splits["feature"] == i] for i in range(num_features)
        )
        self._edges = list(map(np.unique, thresholds))
        self._routers = [LeafRouter(self._in_bins(nodes)) for nodes in trees]
        self._shares = [
            nodes["frauds"] / np.maximum(nodes["rows"], 1) for nodes in trees
        ]

    def fraud_share(self, values: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's leaf fraud rate averaged over trees, given one array per feature."""
        # Map NaN to -inf: it sorts last, but must not exceed any threshold.
        bins = list(map(np.searchsorted, self._edges, np.fmax(values, -np.inf)))
        columns = np.array(bins, np.min_scalar_type(max(map(len, self._edges))))
        rows = np.arange(columns.shape[1])
        votes = np.zeros(columns.shape[1])
        for router, fraud_rates in zip(self._routers, self._shares, strict=True):
            votes += take_flat(
                fraud_rates, router.leaves(columns, router.exits(columns), rows)
            )
        return votes / len(self._routers)

    def _in_bins(self, nodes: np.ndarray) -> np.ndarray:
        nodes = nodes.copy()
        for feature, edges in enumerate(self._edges):
            mask = nodes["feature"] == feature
            nodes["threshold"][mask] = np.searchsorted(edges, nodes["threshold"][mask])
        return nodes


def init_tree() -> np.ndarray:
    """Create a tree with only a root node, open for splitting."""
    root = np.zeros(1, NODE)
    root["open"] = True
    return root


def finalize_tree(nodes: np.ndarray, bin_edges: list[np.ndarray]) -> np.ndarray:
    """Convert bin thresholds to feature values and, like MLlib, prune same-class sibling leaves."""
    nodes = nodes.copy()
    left = nodes["left"]
    is_fraud = 2 * nodes["frauds"] > nodes["rows"]
    keep_mask = np.ones(len(nodes), bool)
    for depth in reversed(range(nodes["depth"].max())):
        parents = np.flatnonzero((nodes["depth"] == depth) & (left > 0))
        left_idx = left[parents]
        right_idx = left[parents] + 1
        prunable = (
            (left[left_idx] == 0)
            & (left[right_idx] == 0)
            & (is_fraud[left_idx] == is_fraud[right_idx])
        )
        keep_mask[left_idx[prunable]] = keep_mask[right_idx[prunable]] = False
        left[parents[prunable]] = 0
    for feature, edges in enumerate(bin_edges):
        mask = (left > 0) & (nodes["feature"] == feature)
        nodes["threshold"][mask] = edges[nodes["threshold"][mask].astype(int)]
    left[:] = (keep_mask.cumsum() - 1)[left]
    return nodes[keep_mask]


def fraud_share(nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the leaf fraud rate of a finalized tree for each row of ``values``."""
    return ForestPredictor([nodes], values.shape[1]).fraud_share(values.T)


def impurity_decrease(nodes: np.ndarray, num_features: int) -> np.ndarray:
    """Return a tree's total Gini impurity decrease per feature, weighted by row count."""
    splits = nodes[nodes["left"] > 0]
    left = nodes[splits["left"]]
    decrease = _gini_decrease(
        splits["rows"], splits["frauds"], left["rows"], left["frauds"]
    )
    return np.bincount(splits["feature"], decrease, num_features)


def _bootstrap(
    key_hashes: np.ndarray, multiplier: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    buckets = (key_hashes * multiplier >> np.uint64(64 - _DRAW_BITS)).astype(np.uint16)
    in_bag = np.flatnonzero(buckets >= round(_POISSON_THRESHOLDS[0]))
    return in_bag, take_flat(_BOOTSTRAP_WEIGHTS, take_flat(buckets, in_bag))


def _accumulate_counts(
    counts: np.ndarray,
    features: np.ndarray,
    columns: np.ndarray,
    rows: np.ndarray,
    slots: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add weighted rows to ``counts`` in place; ``slots`` holds flat (class, leaf) indices."""
    slot_offsets = slots * counts.shape[-1]
    for feature_by_leaf, histogram in zip(features.T, counts, strict=True):
        if (feature_by_leaf == feature_by_leaf[0]).all():
            bins = take_flat(columns[feature_by_leaf[0]], rows)
        else:
            column_offsets = (
                np.concatenate([feature_by_leaf, feature_by_leaf]) * columns.shape[1]
            )
            bins = take_flat(columns, take_flat(column_offsets, slots) + rows)
        flat_idx = bins.astype(np.int64)
        flat_idx += slot_offsets
        np.add.at(histogram.ravel(), flat_idx, weights)


def _children_by_size(
    nodes: np.ndarray, parents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smaller and the larger child of each parent, by row count."""
    left = nodes["left"][parents].astype(np.int64)
    left_is_larger = nodes["rows"][left] > nodes["rows"][left + 1]
    return left + left_is_larger, left + ~left_is_larger


def _gini_decrease(
    rows: np.ndarray, frauds: np.ndarray, left_rows: np.ndarray, left_frauds: np.ndarray
) -> np.ndarray:
    """Return the row-weighted Gini gain; exactly 0 if the children have equal fraud rates."""
    rows = rows.astype(float)
    left_rows = left_rows.astype(float)
    excess = left_frauds * rows - frauds * left_rows
    return 2 * excess**2 / np.maximum(rows * left_rows * (rows - left_rows), 1)
