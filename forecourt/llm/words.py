"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import (
    from_binary,
    offsets_from_sizes,
    concat_ranges,
    to_binary,
)

LANE_BYTES = 8
MAX_LANES = 3

_SPACE = ord(" ")
_SPACE_LANE = np.uint64(int.from_bytes(b" " * LANE_BYTES, "little"))
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(LANE_BYTES + 1)], np.uint64
)

# Odd multipliers from the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def build_translation_table(separator_pattern: bytes, fold_case: bool) -> bytes:
    """Build a table that maps separator bytes to spaces and optionally lowercases ASCII letters."""
    table = re.sub(separator_pattern, b" ", bytes(range(256)))
    return table.lower() if fold_case else table


WHITESPACE_TABLE = build_translation_table(rb"[\x09-\x0D]", fold_case=False)
ALPHANUMERIC_TABLE = build_translation_table(
    rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", fold_case=True
)


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Compute 64-bit hashes of ordered (hash, value) pairs. The high bits are the best mixed."""
    mixed = hashes * _GOLDEN
    mixed ^= mixed >> np.uint64(32)
    mixed += values
    mixed *= _SCRAMBLE
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, indexed by start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    windows = hashes[:num_windows] * _GOLDEN
    for offset in range(1, window_size):
        windows += hashes[offset : offset + num_windows]
        windows *= _GOLDEN
    return windows


class WordSpans:
    """The words in a batch of non-null texts, as byte ranges ``[starts, ends)`` into ``data``.

    Text ``i`` begins at byte ``text_starts[i]`` and has words ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        padded_texts = pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
        text_bytes, text_offsets = from_binary(padded_texts, np.uint8)
        self.data = text_bytes.tobytes().translate(translation_table) + b" " * (
            LANE_BYTES * MAX_LANES
        )
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.sizes = self.ends - self.starts
        self.text_starts = text_offsets[:-1] + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)

    def lane(self, byte_offset: np.ndarray | int) -> np.ndarray:
        """Losslessly pack up to 8 bytes of each word, starting at ``byte_offset``, into a uint64."""
        num_positions = len(self.data) - LANE_BYTES + 1
        lanes = np.ndarray(num_positions, "<u8", self.data, strides=(1,))[
            self.starts + byte_offset
        ]
        # Words never contain spaces, so XOR with spaces keeps word bytes distinct from zero padding.
        lanes ^= _SPACE_LANE
        lanes &= _LOW_BYTE_MASKS.take(self.sizes - byte_offset, mode="clip")
        return lanes

    def hashes(self) -> np.ndarray:
        """Hash each word by its length and its first and last eight bytes."""
        suffixes = self.lane(np.maximum(self.sizes - LANE_BYTES, 0))
        return combine_hashes(
            combine_hashes(self.lane(0), suffixes), self.sizes.view(np.uint64)
        )

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow binary array."""
        sizes = self.sizes[indices]
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices], sizes)
        ]
        return to_binary(word_bytes, offsets_from_sizes(sizes))

    def phrase(self, start: int, num_words: int) -> bytes:
        """Return ``num_words`` consecutive words from index ``start``, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[start + num_words - 1]].split()
        )
