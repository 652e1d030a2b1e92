"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with the longest path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from forecourt.functions.columns import as_rows
from forecourt.operators.skew import with_group_totals
from forecourt.sources.workspace import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per connected ``node``, with its smallest reachable node as ``component``.

    Edges are undirected. Self-loops and edges with a null endpoint are ignored.
    """
    edges = materialize(
        df.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(
        as_rows(
            {"node": col(endpoint), "component": col("low")}
            for endpoint in ("high", "low")
        )
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    high, low = col("high"), col("low")
    return edges.select(
        as_rows([{"node": high, "peer": low}, {"node": low, "peer": high}])
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        with_group_totals(
            _symmetrize_edges(edges), "node", "peer", smallest=(F.min, "peer")
        )
        .filter(col("peer") > col("node"))
        .select(col("peer").alias("high"), least("node", "smallest").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    relinked_node = when(col("low") == col("smallest"), col("high")).otherwise(
        col("low")
    )
    return (
        with_group_totals(edges, "high", "low", smallest=(F.min, "low"))
        .select(relinked_node.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("peer").alias("smallest"), count("*").alias("peers"))
        .filter((col("smallest") < col("node")) & (col("peers") > 1))
        .isEmpty()
    )
