"""Suffix array utilities for finding repeated substrings in token streams."""

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix, in lexicographic order of the suffixes.

    Uses prefix doubling: each pass doubles the prefix length and sorts only suffixes still tied.
    """
    size = len(tokens)
    suffix_array = np.argsort(tokens)
    rank = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    keys = tokens[suffix_array]
    prefix_len = 1
    while len(tied):
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_boundary[:-1], tied + 1, 0)
        )
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * (size + 1) + rank[suffixes + prefix_len]
        key_order = np.argsort(keys)
        suffix_array[tied], keys, prefix_len = (
            suffixes[key_order],
            keys[key_order],
            2 * prefix_len,
        )
    return suffix_array


def build_lcp_array(
    tokens: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with its predecessor, up to ``limit``."""
    lcp = np.zeros(len(suffix_array), np.int32)
    active = np.arange(1, len(suffix_array))
    for offset in range(limit):
        active = active[
            np.maximum(suffix_array[active - 1], suffix_array[active]) + offset
            < len(tokens)
        ]
        active = active[
            tokens[suffix_array[active - 1] + offset]
            == tokens[suffix_array[active] + offset]
        ]
        lcp[active] += 1
    return lcp


def substring_document_frequencies(
    tokens: np.ndarray, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one position and the document frequency of each distinct ``length``-token substring.

    ``doc_ids`` holds the document index of each token in the concatenated stream. Substrings that
    cross a document boundary are ignored. Suffixes with a common prefix are adjacent in the suffix
    array, so every longer repeat appears as a sequence of these overlapping substrings.
    """
    suffix_array = build_suffix_array(tokens)
    substring_ids = np.cumsum(build_lcp_array(tokens, suffix_array, length) < length)
    within_doc = (
        doc_ids[suffix_array]
        == np.append(doc_ids, np.full(length, -1))[suffix_array + length - 1]
    )
    suffix_array = suffix_array[within_doc]
    substring_ids = substring_ids[within_doc]
    group_starts = np.flatnonzero(np.diff(substring_ids, prepend=0))
    pair_keys = np.sort(
        substring_ids * (doc_ids.max(initial=0) + 1) + doc_ids[suffix_array]
    )
    return suffix_array[group_starts], np.add.reduceat(
        np.diff(pair_keys, prepend=-1) > 0, group_starts, dtype=int
    )
