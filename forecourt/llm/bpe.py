"""Streaming BPE encoding and decoding of a corpus, without a shuffle."""

from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, size

from forecourt.llm.arrays import get_arrow_offsets, to_binary, to_lists
from forecourt.llm.bpe_stream import BpeRules, StreamDecoder, StreamEncoder
from forecourt.llm.tokenizing import (
    RaggedArray,
    TextEncoder,
    encode_each,
    read_tokenizer,
)
from forecourt.llm.workers import chunked_udf, text_or_empty

CHUNK_SIZE = 1 << 14


def encode_texts(
    docs: DataFrame, tokenizer_file: str | None = None, text: str = "text"
) -> DataFrame:
    """Tokenize each full text, adding ``token_ids`` and ``n_tokens`` columns.

    The ids match those from the tokenizers library. Special tokens are recognised in the text but
    never added. Null text is treated as empty and produces no ids. All rows are preserved,
    including duplicates. Existing columns with the output names are overwritten.
    """
    spark = docs.sparkSession
    encode_udf = chunked_udf(
        spark, partial(_encode, _broadcast_codec(spark, tokenizer_file)), "array<int>"
    )
    encoded_df = docs.withColumn("token_ids", encode_udf(text_or_empty(text)))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


def decode_ids(
    df: DataFrame,
    tokenizer_file: str | None = None,
    token_ids: str = "token_ids",
    readable: bool = False,
) -> DataFrame:
    """Decode each array of token ids into a ``decoded`` column, keeping special tokens.

    See ``StreamDecoder`` for ``readable``. Null arrays are treated as empty, and null or unknown
    ids are skipped. All rows are preserved. An existing ``decoded`` column is overwritten.
    """
    spark = df.sparkSession
    decode_udf = chunked_udf(
        spark,
        partial(_decode, _broadcast_codec(spark, tokenizer_file, readable)),
        "string",
    )
    ids = coalesce(col(token_ids).cast("array<int>"), array())
    return df.withColumn("decoded", decode_udf(ids))


def round_trip(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    text: str = "text",
    readable: bool = False,
) -> DataFrame:
    """Encode and decode in one pass, adding ``n_tokens``, ``packed_ids`` and ``decoded``.

    The ids are packed as little-endian unsigned 32-bit integers. Nulls, duplicate rows and column
    name collisions are handled as in ``encode_texts``.
    """
    spark = docs.sparkSession
    round_trip_fn = partial(
        _round_trip, _broadcast_codec(spark, tokenizer_file, readable)
    )
    schema = "n_tokens long, packed_ids binary, decoded string"
    result = chunked_udf(spark, round_trip_fn, schema)(text_or_empty(text))
    return docs.withColumns(
        {name: result[name] for name in ("n_tokens", "packed_ids", "decoded")}
    )


class StreamCodec(TextEncoder):
    """A per-worker streaming encoder and decoder. The word cache only stores encoder output."""

    def __init__(self, tokenizer_json: str, readable: bool = False) -> None:
        super().__init__(tokenizer_json)
        self._readable = readable

    @cached_property
    def _transducers(self) -> tuple[StreamEncoder, StreamDecoder]:
        rules = BpeRules(self.tokenizer_json)
        return StreamEncoder(rules), StreamDecoder(rules, self._readable)

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Encode each text to token ids, bypassing the cache."""
        feed = self._transducers[0].feed
        return [
            (
                feed(text, True)
                if len(text) <= CHUNK_SIZE
                else list(
                    chain.from_iterable(feed(*chunk) for chunk in _iter_chunks(text))
                )
            )
            for text in texts
        ]

    def encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words missing from the cache, each as a separate stream."""
        return encode_each(self.encode_all, words)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of a ragged array of token ids to text."""
        feed = self._transducers[1].feed
        rows = (ids[start:end] for start, end in pairwise(offsets.tolist()))
        texts = ["".join(feed(*chunk) for chunk in _iter_chunks(row)) for row in rows]
        return pa.array(texts, pa.string())


def _iter_chunks(stream: Sequence) -> Iterator[tuple[Sequence, bool]]:
    for start in range(0, len(stream), CHUNK_SIZE):
        yield stream[start : start + CHUNK_SIZE], start + CHUNK_SIZE >= len(stream)


def _broadcast_codec(
    spark: SparkSession, tokenizer_file: str | None, readable: bool = False
) -> Broadcast:
    codec = StreamCodec(read_tokenizer(spark, tokenizer_file), readable)
    return spark.sparkContext.broadcast(codec)


def _encode(codec: Broadcast, texts: pa.Array) -> pa.Array:
    ids, offsets = codec.value.encode(texts)
    return to_lists(ids.view(np.int32), offsets)


def _decode(codec: Broadcast, lists: pa.Array) -> pa.Array:
    offsets = get_arrow_offsets(lists)
    return codec.value.decode(
        lists.flatten().fill_null(-1).to_numpy(), offsets - offsets[0]
    )


def _round_trip(codec: Broadcast, texts: pa.Array) -> pa.Array:
    ids, offsets = codec.value.encode(texts)
    columns = {
        "n_tokens": pa.array(np.diff(offsets)),
        "packed_ids": to_binary(ids.astype("<u4", copy=False), offsets),
        "decoded": codec.value.decode(ids, offsets),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
