"""Cluster near-duplicate documents using SimHash (Charikar, 2002) over word shingles."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, xxhash64
from xxhash import xxh64_intdigest

from forecourt.functions.columns import unused_name
from forecourt.llm.pivot_search import BITS, CELL_ROWS, link_fingerprints
from forecourt.llm.workers import chunked_udf, text_or_empty
from forecourt.operators.components import connected_components
from forecourt.operators.skew import join_lookup
from forecourt.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = (1 << 16) - 1
# Sentinel for null ids; sorts after every real id.
_MAX_DOC_ID = (1 << 63) - 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. Every occurrence of a shingle
    counts. A text with fewer than ``shingle_words`` words is one shingle; a blank text returns zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    votes = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Assign a ``fingerprint`` and ``component_id`` to each document (doc_id, text).

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and each connected
    component is labelled with its smallest document id. Fingerprints are deduplicated before the
    search, so a large group of exact duplicates adds only one row to it.

    Null and blank texts have fingerprint zero and are linked like any other. Every input row,
    including duplicates, yields one row. Rows are linked by text alone, even if they share an id.
    ``component_id`` is null if all ids in the component are null. Other columns are ignored.
    """
    clustered = _assign_components(docs, shingle_words, max_distance, cell_rows)
    component_id = nullif(col("component.id"), lit(_MAX_DOC_ID))
    return clustered.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from ``cluster_near_duplicates``.

    The row with the smallest id is kept, with null ids sorted last. Rows with the same id and text
    are deduplicated. Null and blank texts belong to the same cluster.
    """
    key_cols = [unused_name(name, docs) for name in ("row", "text_hash")]
    representatives = (
        _assign_components(docs, shingle_words, max_distance, cell_rows)
        .filter(col("component") == _node_struct(_doc_id_or_max()))
        .groupBy("component")
        .agg(F.min("text_hash").alias("text_hash"))
        .select("component.id", "text_hash")
    )
    # Deduplication and the semi join use the same key, so the texts are shuffled only once.
    deduplicated = docs.withColumns(
        dict(zip(key_cols, (_doc_id_or_max(), _text_hash()), strict=True))
    ).dropDuplicates(key_cols)
    return deduplicated.join(
        representatives.toDF(*key_cols), key_cols, "left_semi"
    ).drop(*key_cols)


def _doc_id_or_max() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))


def _text_hash() -> Column:
    return xxhash64(text_or_empty("text")).alias("text_hash")


def _node_struct(doc_id: Column) -> Column:
    return struct(doc_id.alias("id"), "fingerprint")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.binary()).to_pylist()
    return pa.array([simhash(text, shingle_words) for text in encoded], pa.int64())


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return each row's id, text hash and fingerprint, with its ``component``'s smallest node."""
    simhash_udf = chunked_udf(
        docs.sparkSession, partial(_compute_fingerprints, shingle_words), "long"
    )
    hashed_docs = materialize(
        docs.select(
            "doc_id",
            _text_hash(),
            simhash_udf(text_or_empty("text")).alias("fingerprint"),
        )
    )
    points = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            _node_struct(F.min(_doc_id_or_max())).alias("node")
        )
    )
    edges = link_fingerprints(points, max_distance, cell_rows)
    components = points.join(
        connected_components(edges, "one", "other"), "node", "left"
    ).select("fingerprint", coalesce("component", "node").alias("component"))
    return join_lookup(hashed_docs, components, ["fingerprint"], "inner", ["doc_id"])
