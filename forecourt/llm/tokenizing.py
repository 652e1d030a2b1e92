"""Load tokenizer files and encode text, caching token IDs to avoid re-encoding repeated words."""

import json
import os
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from forecourt.llm.arrays import (
    offsets_from_sizes,
    get_arrow_offsets,
    concat_ranges,
    to_lists,
)
from forecourt.llm.words import (
    WHITESPACE_TABLE,
    LANE_BYTES,
    MAX_LANES,
    WordSpans,
    combine_hashes,
)
from forecourt.sources.files import join_path, read_file

DEFAULT_TOKENIZER = "word_bpe_49k.json"
CACHE_SLOT_BITS = 21
MAX_CACHED_IDS = 12 << 20

# Pre-tokenizer patterns for two byte-level tokenizer families: one drops whitespace, one keeps it.
WORD_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
GPT2_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Non-whitespace Latin, Greek and Cyrillic characters that keep their byte length when normalized.
NORMALIZATION_SAFE_CHARS = "!-~¡-įı-ſΑ-ώЀ-џ"

_ENCODE_BATCH_SIZE = 4096
_WORDS_PER_LINE = 64
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": WORD_PRETOKENIZER_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

EncodeFn = Callable[[list[str]], Sequence[Sequence[int]]]
RaggedArray = tuple[np.ndarray, np.ndarray]


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read a tokenizer file's JSON, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    path = path or join_path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return read_file(spark, path).decode()


def get_pretokenizer_pattern(spec: dict) -> str | None:
    """Return the pre-tokenizer regex of a standard byte-level BPE, or None if unrecognized."""
    model = spec["model"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    if model["type"] != "BPE" or any(map(model.get, unsupported_model_options)):
        return None
    normalizers = _get_stage_steps(spec["normalizer"], "normalizers")
    *split_steps, last_step = _get_stage_steps(
        spec["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        return None
    for token in spec["added_tokens"]:
        if any(map(token.get, unsupported_token_options)) or token[
            "content"
        ].split() != [token["content"]]:
            return None
    if last_step["use_regex"]:
        return None if split_steps or normalizers else GPT2_PRETOKENIZER_PATTERN
    supported_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        _WHITESPACE_NORMALIZER,
    ]
    is_supported = split_steps == [_WORD_PRETOKENIZER] and all(
        step in supported_normalizers for step in normalizers
    )
    return WORD_PRETOKENIZER_PATTERN if is_supported else None


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def encode_each(encode: EncodeFn, texts: pa.Array) -> RaggedArray:
    """Encode texts in batches and return their token IDs as a ragged array."""
    texts = texts.to_numpy(zero_copy_only=False)
    ids = [np.zeros(0, np.uint32)]
    sizes = []
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        encoded = encode(texts[start : start + _ENCODE_BATCH_SIZE].tolist())
        ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        sizes += map(len, encoded)
    return np.concatenate(ids), offsets_from_sizes(np.array(sizes, np.int64))


class WordTokenCache:
    """A fixed-size hash table that caches the token IDs of recently seen words.

    Results are exact for tokenizers that drop whitespace and encode each word independently. Each
    slot stores the word's bytes, so a hash collision only causes the word to be re-encoded.
    """

    def __init__(
        self, bits: int = CACHE_SLOT_BITS, max_ids: int = MAX_CACHED_IDS
    ) -> None:
        self._drop = np.uint64(64 - bits)
        # Slot layout: the word's lanes, then the pool offset and count of its token IDs.
        self._slots = np.zeros((1 << bits, MAX_LANES + 1), np.uint64)
        self._pool = np.empty(max_ids, np.uint32)
        self._used = 0
        self._max_ids = max_ids

    def __call__(
        self, texts: pa.Array, encode: Callable[[pa.Array], RaggedArray]
    ) -> RaggedArray:
        """Return the token IDs of ``texts``, calling ``encode`` on cache misses.

        The cache keeps no reference to its encoder, so a worker frees both as soon as a job ends.
        """
        if self._used > 0.9 * self._max_ids:
            self._slots[:], self._used = 0, 0
        words = WordSpans(texts, WHITESPACE_TABLE)
        lane0, lane1, lane2 = (
            words.lane(LANE_BYTES * lane) for lane in range(MAX_LANES)
        )
        slots = (combine_hashes(lane0 ^ lane2, lane1) >> self._drop).view(np.int64)
        cached = self._slots.take(slots, axis=0)
        is_too_long = words.sizes > LANE_BYTES * MAX_LANES
        is_mismatch = (
            (cached[:, 0] != lane0) | (cached[:, 1] != lane1) | (cached[:, 2] != lane2)
        )
        pool_spans = cached[:, -1].astype(np.int64)
        misses = np.flatnonzero(is_mismatch | is_too_long)

        pool_spans[misses] = self._learn(words.take(misses).cast(pa.string()), encode)
        misses = misses[~is_too_long[misses]]
        entries = [
            lane0[misses],
            lane1[misses],
            lane2[misses],
            pool_spans[misses].view(np.uint64),
        ]
        self._slots[slots[misses]] = np.stack(entries, axis=1)

        sizes = pool_spans & 0xFFFFFFFF
        return (
            self._pool.take(concat_ranges(pool_spans >> 32, sizes)),
            offsets_from_sizes(sizes)[words.offsets],
        )

    def _learn(
        self, words: pa.Array, encode: Callable[[pa.Array], RaggedArray]
    ) -> np.ndarray:
        dict_encoded = words.dictionary_encode()
        ids, offsets = encode(dict_encoded.dictionary)
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return ((start + offsets[:-1]) << 32 | np.diff(offsets))[
            dict_encoded.indices.to_numpy()
        ]


class TextEncoder:
    """Encodes texts with the tokenizers library, without special tokens, truncation or padding.

    Only the JSON is sent to workers. Each worker builds its tokenizer once and keeps its word
    cache for the lifetime of the broadcast variable that holds this object.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer_json = tokenizer_json

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode non-null texts and return their token IDs as a ragged array."""
        if self._memo:
            return self._memo(texts, self.encode_words)
        return encode_each(self.encode_all, texts)

    def encode_all(self, texts: list[str]) -> Sequence[Sequence[int]]:
        """Return the token IDs of each text, bypassing the word cache."""
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words that are missing from the cache.

        The tokenizers library has high per-text overhead, so words that keep their byte length
        when normalized are joined into lines before encoding. Word boundaries are then recovered
        from the byte length of each token.
        """
        is_safe = pc.match_substring_regex(words, rf"\A[{NORMALIZATION_SAFE_CHARS}]+\z")
        safe_words = words.filter(is_safe)
        other_words = words.filter(pc.invert(is_safe))
        line_offsets = np.append(
            np.arange(0, len(safe_words), _WORDS_PER_LINE), len(safe_words)
        )
        ids, _ = encode_each(
            self.encode_all, pc.binary_join(to_lists(safe_words, line_offsets), " ")
        )
        offsets = np.searchsorted(
            offsets_from_sizes(self._token_bytes[ids]), get_arrow_offsets(safe_words)
        )

        other_ids, other_offsets = encode_each(self.encode_all, other_words)
        offsets = np.append(offsets[:-1], len(ids) + other_offsets)
        inverse_indices = np.argsort(
            pc.array_sort_indices(is_safe, "descending").to_numpy()
        )
        sizes = np.diff(offsets)[inverse_indices]
        return np.append(ids, other_ids)[
            concat_ranges(offsets[inverse_indices], sizes)
        ], offsets_from_sizes(sizes)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        word_suffix = self._tokenizer.model.end_of_word_suffix or ""
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = [
            len(token.removesuffix(word_suffix)) for token in vocabulary
        ]
        return sizes

    @cached_property
    def _memo(self) -> WordTokenCache | None:
        is_cacheable = (
            get_pretokenizer_pattern(json.loads(self.tokenizer_json))
            == WORD_PRETOKENIZER_PATTERN
        )
        return WordTokenCache() if is_cacheable else None

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
