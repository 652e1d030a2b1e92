"""Score text toxicity with a factorization machine over hashed terms.

A text's terms are its lowercased words and their prefixes, which approximate stemming. Each term
has a weight and a small latent vector, and each pair of terms in a text contributes the dot product
of their vectors. This captures interactions that a linear model cannot, such as an insult that only
counts when it co-occurs with a group's name.

The strongest toxicity markers and the most frequent terms get dedicated feature columns. All other
terms are hashed into shared columns, which also have weights and latent vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from forecourt.llm.arrays import row_indices_from_offsets
from forecourt.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)
from forecourt.llm.words import (
    LANE_BYTES,
    ALPHANUMERIC_TABLE,
    WordSpans,
    combine_hashes,
)
from forecourt.llm.workers import (
    chunked_udf,
    iter_chunk_slices,
    prepare_workers,
    text_or_empty,
)
from forecourt.sources.files import join_path
from forecourt.sources.workspace import staging_folder, write_table

HASH_BITS = 24
STEM_BYTES = range(4, 11)
THRESHOLD = 0.5
MAX_EXAMPLES = 30_000
MARKER_TERMS = 2048
COMMON_TERMS = 1024
SHARED_COLUMNS = 1 << 16
MIN_MARKER_TEXTS = 3
CONFIDENCE_SIGMAS = 3.0
BACKGROUND_NORM = 0.5

_UNICODE_PUNCTUATION_PATTERN = "[\u00a0-\u00bf\u2000-\u206f\u3000-\u3003]"


@dataclass(frozen=True)
class Vocabulary:
    """Terms with dedicated feature columns, and their strengths as toxicity markers (0 to 1)."""

    terms: np.ndarray
    strengths: np.ndarray

    @property
    def width(self) -> int:
        """The number of feature columns: one per entry in ``terms``, then the shared columns."""
        return len(self.terms) + SHARED_COLUMNS

    @cached_property
    def _own_columns(self) -> np.ndarray:
        columns = np.zeros(1 << HASH_BITS, np.min_scalar_type(len(self.terms)))
        columns[self.terms] = np.arange(1, len(self.terms) + 1)
        return columns

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return the sorted, unique flat indices (``row * width + column``) of active features."""
        flat_indices = []
        for rows, terms in hash_terms(texts):
            dedicated = self._own_columns[terms]
            shared = len(self.terms) + terms % SHARED_COLUMNS
            flat_indices.append(
                rows * self.width + np.where(dedicated, dedicated - 1, shared)
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        return flat_indices[np.diff(flat_indices, prepend=-1) > 0]

    def features(self, flat_indices: np.ndarray, num_texts: int) -> SparseRows:
        """Build weighted sparse features. Marker strengths are not diluted by text length."""
        offsets = np.searchsorted(flat_indices, np.arange(num_texts + 1) * self.width)
        columns = flat_indices - row_indices_from_offsets(offsets) * self.width
        sizes = np.diff(offsets)
        background = (
            (BACKGROUND_NORM / np.sqrt(sizes.clip(1))).astype(np.float32).repeat(sizes)
        )
        strengths = np.pad(self.strengths, (0, SHARED_COLUMNS))[columns]
        return SparseRows(
            offsets, columns, np.maximum(strengths, background), self.width
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Its size depends on the feature count, not the corpus size."""

    vocabulary: Vocabulary
    machine: FactorizationMachine

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        features = self.vocabulary.features(self.vocabulary.presence(texts), len(texts))
        return pa.array(self.machine.probability(features))


def hash_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, term hashes), first for whole words and then for each prefix length."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
    )
    words = WordSpans(normalized, ALPHANUMERIC_TABLE)
    rows = row_indices_from_offsets(words.offsets)
    sizes = words.sizes
    hash_shift = np.uint64(64 - HASH_BITS)
    yield rows, (words.hashes() >> hash_shift).view(np.int64)
    lane0 = words.lane(0)
    lane1 = words.lane(LANE_BYTES)
    for stem_size in STEM_BYTES:
        longer = np.flatnonzero(sizes > stem_size)
        rows = rows[longer]
        sizes = sizes[longer]
        lane0 = lane0[longer]
        lane1 = lane1[longer]
        excess_bits = np.uint64(8 * (-stem_size % LANE_BYTES))
        stems = (
            lane0 << excess_bits
            if stem_size <= LANE_BYTES
            else combine_hashes(lane0, lane1 << excess_bits)
        )
        yield rows, (combine_hashes(stems, stem_size) >> hash_shift).view(np.int64)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_marker_terms: int = MARKER_TERMS,
    max_common_terms: int = COMMON_TERMS,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of the ID. Spark
    counts their terms and assigns dedicated columns to the strongest markers and the most frequent
    terms. Features are collected to the driver as compressed bitmaps, one bit per example and column.

    Rows with a null ID or a label other than 0 or 1 are ignored. Duplicate texts are merged into one
    example, which is toxic if any of its labels is. With no examples, every text scores 1/3.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    with staging_folder(spark) as staging_dir:
        examples_df = _sample_examples(docs, labels, max_examples)
        examples_df = write_table(examples_df, join_path(staging_dir, "examples"))
        term_counts_df = (
            examples_df.mapInArrow(_count_terms, "term long, texts long, toxic long")
            .groupBy("term")
            .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        )
        term_counts_df = write_table(term_counts_df, join_path(staging_dir, "terms"))
        vocabulary = _select_vocabulary(
            term_counts_df, max_marker_terms, max_common_terms
        )
        bitmaps, targets = _collect_examples(examples_df, vocabulary, max_examples)

    decompress = zstandard.ZstdDecompressor().decompress

    def load_features(indices: np.ndarray) -> SparseRows:
        packed = np.stack(
            [np.frombuffer(decompress(bitmaps[row]), np.uint8) for row in indices]
        )
        is_present = np.unpackbits(packed, axis=1, count=vocabulary.width).view(bool)
        return vocabulary.features(np.flatnonzero(is_present), len(indices))

    return ToxicityModel(
        vocabulary,
        fit_factorization_machine(load_features, targets, vocabulary.width, config),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a document-level ``score`` (0 to 1) and ``predicted`` (1 if ``score >= THRESHOLD``).

    Null text is scored as an empty string. All rows are preserved, including duplicates. Existing
    columns with either name are overwritten. No shuffle is required.
    """
    scored_df = docs.withColumn("score", _score_column(docs, model, text_col))
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null text is scored as empty."""
    return docs.filter(_score_column(docs, model, text_col) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = chunked_udf(
        docs.sparkSession, lambda texts: broadcast_model.value.score(texts), "double"
    )
    return score_udf(text_or_empty(text_col))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels_df = (
        labels.filter(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", text_or_empty("text").alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (
            batch[row_slice] for row_slice in iter_chunk_slices(batch["text"])
        ):
            pairs = np.concatenate(
                [terms << 32 | rows for rows, terms in hash_terms(chunk["text"])]
            )
            pairs.sort()
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            term_starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
            labels = chunk["toxic"].to_numpy().astype(np.int64)[pairs & 0xFFFFFFFF]
            yield pa.record_batch(
                {
                    "term": pairs[term_starts] >> 32,
                    "texts": np.diff(term_starts, append=len(pairs)),
                    "toxic": np.add.reduceat(labels, term_starts),
                }
            )


def _select_vocabulary(
    term_counts_df: DataFrame, max_marker_terms: int, max_common_terms: int
) -> Vocabulary:
    """Select the strongest toxicity markers and the most frequent terms.

    Strength measures how far the Wilson lower bound of a term's toxic rate exceeds the base rate.
    """
    base_rate = (
        term_counts_df.agg(try_divide(F.sum("toxic"), F.sum("texts"))).first()[0] or 0.0
    )
    num_texts = col("texts")
    num_toxic = col("toxic")
    z_score = CONFIDENCE_SIGMAS
    margin = z_score * sqrt(
        num_toxic * (num_texts - num_toxic) / num_texts + z_score**2 / 4
    )
    lower_bound = (num_toxic + z_score**2 / 2 - margin) / (num_texts + z_score**2)
    excess_rate = when(
        num_texts >= MIN_MARKER_TEXTS,
        try_divide(lower_bound - base_rate, lit(1 - base_rate)),
    )
    scored_df = term_counts_df.withColumn("strength", greatest(excess_rate, lit(0.0)))
    markers_df = scored_df.filter(col("strength") > 0).orderBy(desc("strength"), "term")
    common_df = scored_df.orderBy(desc("texts"), "term")
    selected = (
        markers_df.limit(max_marker_terms)
        .union(common_df.limit(max_common_terms))
        .toArrow()
    )
    terms, first_indices = np.unique(selected["term"].to_numpy(), return_index=True)
    return Vocabulary(
        terms, selected["strength"].to_numpy()[first_indices].astype(np.float32)
    )


def _collect_examples(
    examples_df: DataFrame, vocabulary: Vocabulary, max_examples: int
) -> tuple[list[bytes], np.ndarray]:
    """Collect compressed feature bitmaps and labels in an order independent of partitioning."""

    def pack_features(texts: pa.Array) -> pa.Array:
        rows, columns = np.divmod(vocabulary.presence(texts), vocabulary.width)
        bitmaps = np.zeros((len(texts), -(-vocabulary.width // 8)), np.uint8)
        np.add.at(
            bitmaps.ravel(),
            rows * bitmaps.shape[1] + columns // 8,
            np.uint8(128 >> columns % 8),
        )
        return pa.array(
            map(zstandard.ZstdCompressor(level=1).compress, bitmaps), pa.binary()
        )

    bitmap_col = chunked_udf(examples_df.sparkSession, pack_features, "binary")("text")
    packed_examples = examples_df.select(
        bitmap_col.alias("bits"), "toxic", xxhash64("text").alias("draw")
    )
    packed_examples = packed_examples.orderBy("draw").limit(max_examples).toArrow()
    return packed_examples["bits"].to_pylist(), packed_examples["toxic"].to_numpy()
