"""Vectorized routing of binned rows through a single decision tree."""

import numpy as np

# Evaluating a split on a whole column costs about as much as routing this fraction of its rows.
_HOT_SPLIT_MIN_SHARE = 1 / 64
# Capped so that every exit ID fits in a uint8.
_MAX_HOT_SPLITS = 255


class LeafRouter:
    """Routes rows to the leaves of a tree whose thresholds are bin indices.

    Hot splits are evaluated on whole columns. Node-by-node traversal starts at a row's exit, the
    first node on its path that is not a hot split, and is skipped if that exit is a leaf.
    ``columns`` is always a contiguous array of bin indices with shape (features, rows).
    """

    def __init__(self, nodes: np.ndarray, wanted: np.ndarray | bool = True) -> None:
        is_internal = nodes["left"] > 0
        hot = find_hot_splits(nodes)[::-1]
        left = np.where(is_internal, nodes["left"], np.arange(len(nodes)))
        # Both child pointers of a leaf point to the leaf itself.
        self._children = np.column_stack([left, left + is_internal])
        self._feature = nodes["feature"].astype(np.int64)
        self._threshold = nodes["threshold"].astype(np.int32)
        self._depth = nodes["depth"].copy()
        self._levels = np.arange(self._depth.max(), dtype=self._depth.dtype)
        splits = np.column_stack(
            [hot, self._feature[hot], self._threshold[hot], left[hot]]
        )
        self._splits = splits.tolist()

        # Assign exit IDs in this order: internal nodes by depth, wanted leaves, other leaves.
        exits = np.setdiff1d(np.append(self._children[hot], 0), hot)
        relevant = is_internal | wanted
        self._exits = exits[
            np.lexsort((self._depth[exits], ~is_internal[exits], ~relevant[exits]))
        ]
        self._numbers = {
            node: np.uint8(i) for i, node in enumerate(self._exits.tolist())
        }
        self._inner_exits = int(is_internal[exits].sum())
        self._useful_exits = int(relevant[exits].sum())

    def exits(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's exit ID by merging the results of the hot splits bottom-up."""
        if not self._splits:
            return np.zeros(columns.shape[1], np.uint8)
        exits_by_node = self._numbers.copy()
        for node, feature, threshold, left in self._splits:
            left_exits = exits_by_node.pop(left)
            right_exits = exits_by_node.pop(left + 1)
            exits_by_node[node] = selected = (columns[feature] > threshold).view(
                np.uint8
            )
            # Branchless equivalent of ``np.where(selected, right_exits, left_exits)``.
            selected *= left_exits ^ right_exits
            selected ^= left_exits
        return exits_by_node[0]

    def useful_rows(self, exits: np.ndarray) -> np.ndarray:
        """Return the indices of rows whose exit may lead to a wanted leaf."""
        return np.flatnonzero(exits < self._useful_exits)

    def leaves(
        self, columns: np.ndarray, exits: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the leaf index for each of ``rows``."""
        exits = take_flat(exits, rows)
        nodes = take_flat(self._exits, exits)
        # Sort by exit depth so that the rows to advance at each level form a prefix.
        active = np.flatnonzero(exits < self._inner_exits)
        active = take_flat(active, take_flat(exits, active).argsort(kind="stable"))
        current_nodes = take_flat(nodes, active)
        rows = take_flat(rows, active)
        offsets = self._feature * columns.shape[1]
        level_ends = np.searchsorted(
            take_flat(self._depth, current_nodes), self._levels, "right"
        )
        for end in filter(None, level_ends.tolist()):
            node = current_nodes[:end]
            go_right = take_flat(
                columns, take_flat(offsets, node) + rows[:end]
            ) > take_flat(self._threshold, node)
            current_nodes[:end] = take_flat(self._children, node + node + go_right)
        nodes[active] = current_nodes
        return nodes


def find_hot_splits(nodes: np.ndarray) -> np.ndarray:
    """Return the internal nodes reached by a large fraction of rows, parents before children."""
    is_hot = (nodes["left"] > 0) & (
        nodes["rows"] >= _HOT_SPLIT_MIN_SHARE * nodes["rows"][0]
    )
    return np.flatnonzero(is_hot)[:_MAX_HOT_SPLITS]


def take_flat(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at valid flat indices. Wrap mode is faster than NumPy's bounds check."""
    return values.take(indices, mode="wrap")
