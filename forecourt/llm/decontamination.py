"""Detect and remove benchmark contamination in training text.

The benchmark's word n-grams are broadcast as a hash set. Each document n-gram is looked up in it,
and candidate matches are verified against the actual words to rule out hash collisions. Documents
are not shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    pmod,
    size,
    substr,
    when,
    xxhash64,
    zip_with,
)

from forecourt.functions.columns import unused_name
from forecourt.llm.arrays import offsets_from_sizes, row_indices_from_offsets
from forecourt.llm.words import ALPHANUMERIC_TABLE, WordSpans, window_hashes
from forecourt.llm.workers import chunked_udf, text_or_empty
from forecourt.sources.workspace import materialize

WINDOW_WORDS = 10
# An index uses about 12 times as much memory as its source text.
MAX_INDEXED_BYTES = 8 << 20

_ITEM_OVERHEAD_BYTES = 16
_FINDINGS_SCHEMA = (
    "struct<n_words: long, item_ids: array<string>,"
    " spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"
)


class Span(NamedTuple):
    """A run of matched words, as zero-based, half-open word and code point ranges."""

    first_word: int
    end_word: int
    start: int
    end: int


class NgramSet:
    """A hash index of benchmark n-grams, with buckets stored as runs in a sorted hash array."""

    def __init__(
        self, item_ids: list[str | None], texts: pa.Array, window_words: int
    ) -> None:
        self._item_ids = item_ids
        self._words = WordSpans(texts, ALPHANUMERIC_TABLE)
        offsets = self._words.offsets
        word_hashes = self._words.hashes()
        self._item_of = row_indices_from_offsets(offsets).astype(np.int32)
        self._window_of = np.minimum(np.diff(offsets), window_words)
        lengths = self._window_of[self._item_of]
        starts = np.flatnonzero(
            np.arange(len(word_hashes)) + lengths <= offsets[self._item_of + 1]
        )
        self._lengths = np.unique(lengths).tolist()
        ngram_hashes = np.zeros(len(starts), np.uint64)
        for length in self._lengths:
            length_mask = lengths[starts] == length
            ngram_hashes[length_mask] = window_hashes(word_hashes, length)[
                starts[length_mask]
            ]
        order = np.argsort(ngram_hashes)
        self._hashes = ngram_hashes[order]
        self._firsts = starts[order].astype(np.int32)
        bucket_bits = len(starts).bit_length() + 4
        self._drop = np.uint64(64 - bucket_bits)
        self._occupied = np.zeros(1 << bucket_bits, bool)
        self._occupied[self._hashes >> self._drop] = True

    def hits(self, words: WordSpans) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield (row index, first word index, length, item ids) for each verified n-gram match."""
        word_hashes = words.hashes()
        verify = cache(self._items_with)
        for length in self._lengths:
            ngram_hashes = window_hashes(word_hashes, length)
            starts = np.flatnonzero(
                self._occupied.take((ngram_hashes >> self._drop).view(np.int64))
            )
            low = np.searchsorted(self._hashes, ngram_hashes[starts])
            is_indexed = self._hashes.take(low, mode="clip") == ngram_hashes[starts]
            starts, low = starts[is_indexed], low[is_indexed]
            high = np.searchsorted(self._hashes, ngram_hashes[starts], "right")
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            candidates = np.column_stack([rows, starts, low, high])
            for row, start, *bounds in candidates[
                starts + length <= words.offsets[rows + 1]
            ].tolist():
                if items := verify(words.phrase(start, length), *bounds):
                    yield row, start, length, items

    def _items_with(self, phrase: bytes, low: int, high: int) -> frozenset:
        starts = self._firsts[low:high]
        return frozenset(
            self._item_ids[item]
            for start, item in zip(starts, self._item_of[starts], strict=True)
            if self._words.phrase(start, self._window_of[item]) == phrase
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_indexed_bytes: int = MAX_INDEXED_BYTES,
) -> DataFrame:
    """Annotate each document's full ``text`` with its overlap with a benchmark (item_id, text).

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. An n-gram is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. Adds
    ``n_words``, ``n_hit`` (words covered by any matched n-gram), ``spans`` (see ``Span``;
    overlapping or adjacent spans are merged) and the sorted, distinct ``item_ids`` as strings.

    A benchmark larger than ``max_indexed_bytes`` is broadcast one partition at a time, with one
    pass over the documents per partition. This does not affect the result.

    Null text is treated as empty in both inputs. Items with a null id still match but are omitted
    from ``item_ids``. All rows are preserved, including duplicates. Existing columns with the
    output names are overwritten.
    """
    scanned_df, findings_col = _scan(docs, benchmark, window_words, max_indexed_bytes)
    findings = col(findings_col)
    n_hit = aggregate(
        findings["spans"],
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    output_cols = {
        column: findings[column] for column in ("n_words", "spans", "item_ids")
    }
    return scanned_df.withColumns(output_cols | {"n_hit": n_hit}).drop(findings_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_indexed_bytes: int = MAX_INDEXED_BYTES,
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    scanned_df, findings_col = _scan(docs, benchmark, window_words, max_indexed_bytes)
    return scanned_df.filter(size(col(findings_col)["spans"]) == 0).drop(findings_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_indexed_bytes: int = MAX_INDEXED_BYTES,
) -> DataFrame:
    """Remove the spans detected by ``find_contamination`` from each row's ``text``.

    All rows, other columns and unmatched text are preserved. Null text remains null.
    """
    scanned_df, findings_col = _scan(docs, benchmark, window_words, max_indexed_bytes)
    spans = col(findings_col)["spans"]
    text = col("text")
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], F.length(text).cast("long"))

    def slice_text(start: Column, end: Column) -> Column:
        return substr(text, start + 1, end - start)

    cleaned_text = when(
        size(spans) > 0, array_join(zip_with(starts, ends, slice_text), "")
    )
    return scanned_df.withColumn("text", cleaned_text.otherwise(text)).drop(
        findings_col
    )


def _scan(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_indexed_bytes: int
) -> tuple[DataFrame, str]:
    """Return the documents with a temporary findings column, and that column's name."""
    spark = docs.sparkSession
    findings_col = unused_name("findings", docs)
    for i, partition_df in enumerate(
        _partition_benchmark(benchmark, max_indexed_bytes)
    ):
        item_ids, texts = partition_df.toArrow().columns
        ngrams = NgramSet(item_ids.to_pylist(), texts.combine_chunks(), window_words)
        scan_udf = chunked_udf(
            spark,
            partial(_find_ngram_matches, spark.sparkContext.broadcast(ngrams)),
            _FINDINGS_SCHEMA,
        )
        docs, previous_cols = (materialize(docs), [findings_col]) if i else (docs, [])
        docs = docs.withColumn(
            findings_col, scan_udf(text_or_empty("text"), *previous_cols)
        )
    return docs, findings_col


def _partition_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the items until each partition fits in ``max_bytes`` or has a single item."""
    items_df = benchmark.select(
        col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    items_df, n_partitions = items_df.distinct(), 1
    size_bytes = F.sum(
        octet_length(concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    )
    while True:
        partition_id = pmod(xxhash64("item_id", "text"), lit(n_partitions))
        sizes_df = items_df.groupBy(partition_id).agg(
            when(count("*") > 1, size_bytes).alias("size")
        )
        largest_bytes = sizes_df.agg(F.max("size")).first()[0] or 0
        if largest_bytes <= max_bytes:
            return [items_df.filter(partition_id == i) for i in range(n_partitions)]
        n_partitions = -(-n_partitions * largest_bytes // max_bytes)


def _find_ngram_matches(
    ngrams: Broadcast, texts: pa.Array, earlier: pa.StructArray | None = None
) -> pa.Array:
    words = WordSpans(texts, ALPHANUMERIC_TABLE)
    windows_by_row = defaultdict(list)
    item_sets = defaultdict(set)
    for row, start, length, items in ngrams.value.hits(words):
        windows_by_row[row].append((start, start + length))
        item_sets[row].add(items)
    spans, item_ids = (
        [[]] * len(texts) if earlier is None else earlier.field(column).to_pylist()
        for column in ("spans", "item_ids")
    )
    for row, windows in windows_by_row.items():
        previous_spans = (Span(**span) for span in spans[row])
        merged = _merge(
            [*previous_spans, *_windows_to_spans(words, row, np.array(windows))]
        )
        spans[row] = [span._asdict() for span in merged]
        item_ids[row] = sorted(set(item_ids[row]).union(*item_sets[row]) - {None})
    columns = {
        "n_words": pa.array(np.diff(words.offsets)),
        "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        "spans": pa.array(
            spans, pa.list_(pa.struct(dict.fromkeys(Span._fields, pa.int64())))
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _windows_to_spans(
    words: WordSpans, row: int, windows: np.ndarray
) -> Iterable[Span]:
    """Convert chunk-relative (start, end) word ranges to document-relative spans."""
    text_start = words.text_starts[row]
    byte_ranges = (
        np.column_stack([words.starts[windows[:, 0]], words.ends[windows[:, 1] - 1]])
        - text_start
    )
    is_char_start = (
        np.frombuffer(words.data, np.uint8, byte_ranges.max(), text_start) & 0xC0
        != 0x80
    )
    span_bounds = np.hstack(
        [windows - words.offsets[row], offsets_from_sizes(is_char_start)[byte_ranges]]
    )
    return map(Span._make, span_bounds.tolist())


def _merge(spans: list[Span]) -> list[Span]:
    merged = []
    for span in sorted(spans):
        if not merged or span.first_word > merged[-1].end_word:
            merged.append(span)
        elif span.end_word > merged[-1].end_word:
            merged[-1] = merged[-1]._replace(end_word=span.end_word, end=span.end)
    return merged
