"""Read and write a tokenized corpus as Huffman-encoded files, sorted by document ID.

A corpus folder contains ``shards`` (Parquet files with one row per document) and ``manifest.json``.
Each row stores the document's encoded ``bits``, the ``checkpoints`` where its independently
decodable blocks start, its ``n_tokens``, its ``shard`` and the ``offset`` of its first token within
that shard. The manifest stores the code length of each token ID, which determines the canonical
Huffman code, and the token count of each shard.

Parquet serves only as a container, providing Spark's commit protocol, splittable files and lookups
by ID. The manifest is written last, so a folder without one is incomplete.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    from_json,
    lit,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from forecourt.llm.arrays import (
    from_binary,
    offsets_from_sizes,
    get_arrow_offsets,
    to_binary,
    to_lists,
)
from forecourt.llm.huffman import (
    BLOCK_SYMBOLS,
    MAX_CODE_BITS,
    EncodedSequences,
    HuffmanCode,
    code_lengths,
)
from forecourt.llm.tokenizing import TextEncoder, read_tokenizer
from forecourt.llm.workers import chunked_udf, text_or_empty
from forecourt.sources.files import exists, join_path, read_record, write_record
from forecourt.sources.workspace import staging_folder

SHARD_TOKENS = 1 << 26

_SHARDS, _MANIFEST = "shards", "manifest.json"
# Small row groups reduce writer and reader memory usage and let readers split a shard.
_PARQUET_WRITE_OPTIONS = {"parquet.block.size": str(8 << 20)}


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    max_code_bits: int = MAX_CODE_BITS,
    block_tokens: int = BLOCK_SYMBOLS,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize documents (doc_id, text), append ``end_id`` to each, and write a corpus folder.

    Texts are tokenized once into a staging table, whose token frequencies determine the Huffman
    code. Documents are compressed before sorting, so only compressed data is shuffled.

    Null text is treated as empty and produces only ``end_id``. All rows are written, including
    duplicates. Null document IDs sort first, and ties are broken by a hash of the tokens. Other
    columns are ignored. Raises ``FileExistsError`` if the folder already contains a corpus.
    """
    spark = docs.sparkSession
    shards_path = join_path(folder, _SHARDS)
    if exists(spark, shards_path):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer_json = read_tokenizer(spark, tokenizer_file)
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = np.min_scalar_type(max_token_id)
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_json))
    tokenize_udf = chunked_udf(
        spark, partial(_tokenize, encoder, end_id, id_type), "binary"
    )

    with staging_folder(spark) as staging_dir:
        tokens_df = docs.select(
            "doc_id", tokenize_udf(text_or_empty("text")).alias("ids")
        )
        staging_path = join_path(staging_dir, "ids")
        tokens_df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
            staging_path, compression="zstd"
        )
        tokens_df = spark.read.schema(tokens_df.schema).parquet(staging_path)

        token_counts = _count_token_frequencies(tokens_df, id_type, max_token_id)
        code = HuffmanCode(code_lengths(token_counts, max_code_bits), block_tokens)
        compress = partial(_compress, spark.sparkContext.broadcast(code), id_type)
        compress_udf = chunked_udf(
            spark, compress, "n_tokens long, checkpoints array<long>, bits binary"
        )
        encoded_df = tokens_df.select(
            "doc_id", compress_udf("ids").alias("coded")
        ).select("doc_id", "coded.*")
        num_shards = max(
            -(-int(token_counts.sum()) // shard_tokens),
            spark.sparkContext.defaultParallelism,
        )
        sort_keys = ["doc_id", xxhash64("bits", "n_tokens")]
        encoded_df = encoded_df.repartitionByRange(
            num_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        # Offsets depend on preceding rows, so the optimizer must not push this UDF below the sort.
        offset_udf = arrow_udf(_running_offsets, "long").asNondeterministic()
        encoded_df = encoded_df.withColumns(
            {"shard": spark_partition_id(), "offset": offset_udf("n_tokens")}
        )
        encoded_df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
            shards_path, compression="none"
        )

    shards_df = spark.read.schema(encoded_df.schema).parquet(shards_path)
    shard_sizes = dict(shards_df.groupBy("shard").sum("n_tokens").collect())
    manifest = {
        "end_id": end_id,
        "block_tokens": block_tokens,
        "shard_tokens": [
            shard_sizes.get(shard, 0)
            for shard in range(max(shard_sizes, default=0) + 1)
        ],
        "code_lengths": code.lengths.tolist(),
    }
    write_record(spark, join_path(folder, _MANIFEST), manifest)


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``token_ids``.

    Token IDs are returned as an array, or as little-endian uint32 bytes if ``packed`` is set.
    """
    manifest = read_record(spark, join_path(folder, _MANIFEST))
    if manifest is None:
        raise FileNotFoundError(f"{folder} holds no complete token files")
    code = HuffmanCode(manifest["code_lengths"], manifest["block_tokens"])
    decompress = partial(_decompress, spark.sparkContext.broadcast(code), packed)
    decompress_udf = chunked_udf(
        spark, decompress, "binary" if packed else "array<int>"
    )
    shard_offsets = from_json(
        lit(str(offsets_from_sizes(manifest["shard_tokens"]).tolist())), "array<long>"
    )
    return spark.read.parquet(join_path(folder, _SHARDS)).select(
        "doc_id",
        (shard_offsets[col("shard")] + col("offset")).alias("start"),
        "n_tokens",
        decompress_udf("bits", "checkpoints", "n_tokens").alias("token_ids"),
    )


def _tokenize(
    encoder: Broadcast, end_id: int, id_type: np.dtype, texts: pa.Array
) -> pa.Array:
    ids, offsets = encoder.value.encode(texts)
    terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
    return to_binary(terminated_ids, offsets + np.arange(len(offsets)))


def _count_token_frequencies(
    tokens_df: DataFrame, id_type: np.dtype, max_token_id: int
) -> np.ndarray:
    """Count occurrences of each token ID, pre-aggregating to at most one row per ID and task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(max_token_id + 1, np.int64)
        for batch in batches:
            local_counts += np.bincount(
                from_binary(batch["ids"], id_type)[0], minlength=len(local_counts)
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(local_counts), "seen": local_counts[local_counts > 0]}
        )

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_partition, "id long, seen long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros(max_token_id + 1, np.int64)
    counts[totals["id"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def _compress(code: Broadcast, id_type: np.dtype, packed: pa.Array) -> pa.Array:
    ids, offsets = from_binary(packed, id_type)
    encoded = code.value.encode(ids, offsets)
    columns = {
        "n_tokens": pa.array(np.diff(offsets)),
        "checkpoints": to_lists(encoded.checkpoints, encoded.checkpoint_offsets),
        "bits": to_binary(encoded.data, encoded.data_offsets),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _running_offsets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield the exclusive prefix sum of sizes across all batches in a partition."""
    running_total = 0
    for sizes in batches:
        offsets = running_total + offsets_from_sizes(sizes.to_numpy())
        running_total = offsets[-1]
        yield pa.array(offsets[:-1])


def _decompress(
    code: Broadcast,
    packed: bool,
    bits: pa.Array,
    checkpoints: pa.Array,
    n_tokens: pa.Array,
) -> pa.Array:
    checkpoint_offsets = get_arrow_offsets(checkpoints)
    sizes = n_tokens.to_numpy()
    block_starts = checkpoints.flatten().to_numpy()
    ids = code.value.decode(
        EncodedSequences(
            *from_binary(bits, np.uint8),
            block_starts,
            checkpoint_offsets - checkpoint_offsets[0],
        ),
        sizes,
    )
    return (to_binary if packed else to_lists)(
        ids.view("<i4"), offsets_from_sizes(sizes)
    )
