"""Length-limited canonical Huffman codes with vectorised encoding and decoding."""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from forecourt.llm.arrays import (
    offsets_from_sizes,
    concat_ranges,
    row_indices_from_offsets,
)

MAX_CODE_BITS = 18
BLOCK_SYMBOLS = 256

# A code plus its offset within the first byte (up to 7 bits) must fit in one 32-bit read.
_MAX_DECODABLE_BITS = 25


class EncodedSequences(NamedTuple):
    """Byte-aligned encoded sequences and their checkpoints, stored as two ragged arrays.

    A checkpoint is the bit offset of a block relative to the start of its sequence.
    """

    data: np.ndarray
    data_offsets: np.ndarray
    checkpoints: np.ndarray
    checkpoint_offsets: np.ndarray


def code_lengths(counts: np.ndarray, max_bits: int = MAX_CODE_BITS) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``, with zero for unused symbols.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Ties are broken by symbol.
    If only one symbol occurs, it gets a one-bit code.
    """
    symbols = np.flatnonzero(counts)
    if not 0 < max_bits <= _MAX_DECODABLE_BITS or len(symbols) > 1 << max_bits:
        raise ValueError(
            f"{len(symbols)} symbols cannot have codes of at most {max_bits} bits"
        )
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    leaves = counts[symbols].astype(np.int64)
    packages, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_items = max(2 * len(symbols) - 2, len(symbols))
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_items].sum())
        lengths[symbols[:num_leaves]] += 1
        num_items = 2 * (num_items - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, ordered by length and then by symbol."""

    def __init__(self, lengths: np.ndarray, block_symbols: int = BLOCK_SYMBOLS) -> None:
        self.lengths = np.asarray(lengths, np.uint8)
        self.block_symbols = block_symbols
        self._width = int(self.lengths.max(initial=1))
        symbols = np.flatnonzero(self.lengths)
        self._symbols = symbols[np.argsort(self.lengths[symbols], kind="stable")]
        padding_bits = self._width - self.lengths[self._symbols].astype(np.int64)
        self._table_rows = 1 << padding_bits
        self.codes = np.zeros(len(self.lengths), np.uint32)
        self.codes[self._symbols] = (
            offsets_from_sizes(self._table_rows)[:-1] >> padding_bits
        )

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps the next ``_width`` bits to ``symbol << 5 | code_length``."""
        entries = (self._symbols << 5 | self.lengths[self._symbols]).astype(np.uint32)
        table = np.repeat(entries, self._table_rows)
        return np.pad(table, (0, (1 << self._width) - len(table)))

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> EncodedSequences:
        """Encode the sequences of a ragged array, most significant bit first."""
        lengths = self.lengths[symbols]
        sizes = np.diff(offsets)
        if not lengths.all():
            raise ValueError("a symbol has no code")
        bit_offsets = offsets_from_sizes(lengths)
        data_offsets = offsets_from_sizes(-(-np.diff(bit_offsets[offsets]) // 8))
        starts = bit_offsets[:-1] + np.repeat(
            (8 * data_offsets - bit_offsets[offsets])[:-1], sizes
        )

        # Shift each code into a 64-bit window aligned to the 32-bit word where the code starts.
        shifted_codes = self.codes[symbols].astype(np.uint64)
        shifted_codes <<= (64 - (starts & 31) - lengths).view(np.uint64)
        word_pairs = np.zeros(data_offsets[-1] // 4 + 2, np.uint64)
        np.add.at(word_pairs, starts >> 5, shifted_codes)
        words = word_pairs >> np.uint64(32)
        words[1:] |= word_pairs[:-1] & np.uint64(0xFFFFFFFF)
        data = words.astype(">u4").view(np.uint8)[: data_offsets[-1]]

        num_blocks = -(-sizes // self.block_symbols)
        seq_starts = np.repeat(offsets[:-1], num_blocks)
        block_starts = (
            seq_starts
            + concat_ranges(np.zeros_like(num_blocks), num_blocks) * self.block_symbols
        )
        checkpoints = bit_offsets[block_starts] - bit_offsets[seq_starts]
        return EncodedSequences(
            data, data_offsets, checkpoints, offsets_from_sizes(num_blocks)
        )

    def decode(self, encoded: EncodedSequences, sizes: np.ndarray) -> np.ndarray:
        """Decode sequences of the given sizes into one flat array of symbols."""
        seq_idx = row_indices_from_offsets(encoded.checkpoint_offsets)
        block_idx = np.arange(len(seq_idx)) - encoded.checkpoint_offsets[seq_idx]
        counts = np.minimum(
            sizes[seq_idx] - block_idx * self.block_symbols, self.block_symbols
        )
        starts = 8 * encoded.data_offsets[seq_idx] + encoded.checkpoints
        return self.decode_blocks(encoded.data, starts, counts)

    def decode_blocks(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode ``counts`` symbols from each of the bit offsets ``starts``.

        Blocks are independent, so each step decodes one symbol per block in a vectorised lookup.
        """
        steps = int(counts.max(initial=0))
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        positions = starts.astype(np.int64)
        entries = np.empty((steps, len(starts)), np.uint32)
        for step_entries in entries:
            bits = windows.take(positions >> 3, mode="clip")
            bits <<= (positions & 7).astype(np.uint32)
            bits >>= 32 - self._width
            self._table.take(bits, out=step_entries, mode="clip")
            positions += step_entries & 31
        return entries.T[np.arange(steps) < counts[:, None]] >> 5
