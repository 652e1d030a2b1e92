"""A read-only string lookup table that workers memory-map instead of loading into memory.

The table is range-partitioned by the keys' 64-bit xxhash digests into segment files. Each segment
contains a header, the sorted digests, the string offsets, and the interleaved keys and values.
All workers on an executor share one copy through the page cache, and a lookup reads only the
pages it needs.
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, length, octet_length, xxhash64
from xxhash import xxh64_intdigest

from forecourt.llm.arrays import from_binary
from forecourt.llm.workers import prepare_workers
from forecourt.sources.files import (
    join_path,
    list_directory,
    resolve_hadoop_path,
    read_file,
)
from forecourt.sources.workspace import create_temp_dir

MAX_BYTES = 16 << 30
SEGMENT_BYTES = 32 << 20
SPARK_HASH_SEED = 42

# Segment header: minimum digest, maximum digest and entry count.
_HEADER = struct.Struct("<3q")


def compute_digests(keys: Sequence[str]) -> np.ndarray:
    """Hash each key, matching the output of Spark's ``xxhash64``."""
    hashes = map(xxh64_intdigest, map(str.encode, keys), repeat(SPARK_HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)


def probe(
    digests: np.ndarray, strings: pa.Array, keys: Sequence[str], key_digests: np.ndarray
) -> pa.Array:
    """Look up each key by its digest in ``key_digests``, returning null for missing keys.

    Binary search finds the entries with a matching digest. Each is then compared with the full key,
    so hash collisions cause neither false positives nor false negatives.
    """
    keys = pa.array(keys, strings.type)
    pos = np.searchsorted(digests, key_digests)
    end = np.searchsorted(digests, key_digests, "right")
    found = np.zeros(len(keys), bool)
    while len(pending := np.flatnonzero(~found & (pos < end))):
        is_match = pc.equal(strings.take(2 * pos[pending]), keys.take(pending))
        found[pending] = is_match.to_numpy(zero_copy_only=False)
        pos[pending] += ~found[pending]
    return strings.take(pa.array(2 * pos + 1, mask=~found))


class Segment(NamedTuple):
    """A segment's header and location: a path on a shared mount or a ``SparkFiles`` name."""

    file: str
    mounted: bool
    lowest: int
    highest: int
    entries: int

    def mapped(self) -> tuple[np.ndarray, pa.Array]:
        """Memory-map the segment and return its digests and interleaved keys and values."""
        path = self.file if self.mounted else SparkFiles.get(self.file)
        data = np.memmap(path, np.uint8, "r", _HEADER.size)
        digests, offsets, strings = np.split(
            data, [8 * self.entries, 8 * (3 * self.entries + 1)]
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(strings)]
        strings = pa.Array.from_buffers(pa.large_string(), 2 * self.entries, buffers)
        return digests.view("<i8"), strings


@dataclass(frozen=True)
class DigestArray:
    """A handle to the segment files, small enough to serialize with a task."""

    segments: tuple[Segment, ...]
    entries: int
    longest_key: int

    @classmethod
    def build(cls, pairs_df: DataFrame, max_bytes: int = MAX_BYTES) -> "DigestArray":
        """Write distinct, non-null ``key``/``value`` strings to shared storage, sorted by digest.

        Each range partition writes its own segments, and only their headers are read back.
        ``max_bytes`` is the disk space available for a copy on each executor.
        """
        spark = pairs_df.sparkSession
        prepare_workers(spark)
        entry_bytes = 24 + octet_length("key") + octet_length("value")
        stats_df = pairs_df.agg(count("*"), F.sum(entry_bytes), F.max(length("key")))
        num_entries, size, max_key_length = stats_df.first()
        if not num_entries:
            return cls((), 0, 0)
        if size > max_bytes:
            raise ValueError(
                f"the digest array needs {size} bytes; max_bytes is {max_bytes}"
            )

        segment_dir = join_path(create_temp_dir(spark), "segments")
        # The text writer preserves raw bytes and works with any file system Spark supports.
        (
            pairs_df.select(
                xxhash64("key").alias("digest"), array("key", "value").alias("texts")
            )
            .orderBy("digest")
            .mapInArrow(_pack_segments, "segment binary")
            .select(col("segment").cast("string"))
            .write.option("maxRecordsPerFile", 1)
            .text(segment_dir, compression="none")
        )
        return cls(
            tuple(_share_segments(spark, segment_dir)), num_entries, max_key_length
        )

    def get(self, keys: Sequence[str]) -> dict[str, str]:
        """Return a mapping of the given keys to their values, omitting missing keys."""
        digests, result = compute_digests(keys), {}
        for segment in self.segments:
            indices = np.flatnonzero(
                (segment.lowest <= digests) & (digests <= segment.highest)
            )
            if segment_keys := [keys[i] for i in indices]:
                values = probe(
                    *segment.mapped(), segment_keys, digests[indices]
                ).to_pylist()
                result.update(
                    kv
                    for kv in zip(segment_keys, values, strict=True)
                    if kv[1] is not None
                )
        return result


def _share_segments(spark: SparkSession, segment_dir: str) -> Iterator[Segment]:
    """Yield segments, using mounted files in place and distributing others with ``addFile``."""
    for name in list_directory(spark, segment_dir):
        path = join_path(segment_dir, name)
        if name.startswith("part-") and (
            header := read_file(spark, path, _HEADER.size)
        ):
            uri = resolve_hadoop_path(spark, path)[1].toUri()
            if not (mounted := uri.getScheme() == "file"):
                spark.sparkContext.addFile(path)
            yield Segment(
                uri.getPath() if mounted else name, mounted, *_HEADER.unpack(header)
            )


def _pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= SEGMENT_BYTES:
            yield _build_segment(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _build_segment(buffer)


def _build_segment(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    entries = pa.concat_batches(batches)
    digests = entries["digest"].to_numpy()
    strings, offsets = from_binary(entries["texts"].flatten(), np.uint8)
    header = _HEADER.pack(digests[0], digests[-1], len(digests))
    return pa.record_batch({"segment": [b"".join([header, digests, offsets, strings])]})
