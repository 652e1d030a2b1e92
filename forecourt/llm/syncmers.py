"""Document fingerprinting with closed syncmers, using only built-in Spark functions.

A k-mer is a sequence of k consecutive words. It is a closed syncmer if the s-mer with the smallest
hash inside it is its first or last (Edgar, "Syncmers are more sensitive than minimizers for
selecting conserved k-mers in biological sequences", 2021). Selection depends only on the k-mer
itself, so a passage has the same anchors wherever it occurs. Anchors are at most k - s words
apart, so every word is covered by one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    get,
    least,
    lit,
    lower,
    lpad,
    regexp_replace,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from forecourt.functions.columns import ColumnOrName, as_column, let

K_WORDS = 5
S_WORDS = 2
NEAR_DUPLICATE_THRESHOLD = 0.8

# Thai, kana and Han are written without spaces, so each of their characters counts as a word.
# The leading wide range is a prefilter, so most characters skip the slower three-range check.
_UNSEGMENTED_SCRIPT_PATTERN = r"[฀-鿿](?<=[฀-๿぀-ヿ㐀-鿿])"
_LOW_32_BITS_MASK = (1 << 32) - 1
_SECOND_TEXT_FLAG = 1 << 31


def anchors(text: ColumnOrName, k: int = K_WORDS, s: int = S_WORDS) -> Column:
    """Return the starting word ``positions`` and ``hashes`` of a text's closed syncmers, in order.

    Case and spacing are ignored. The text is padded with k - 1 blanks at both ends, so even a
    single word has anchors; positions in the leading padding are negative. A null or blank text
    has no anchors.
    """
    if not 0 < s < k:
        raise ValueError("s must be at least 1 and less than k")
    last_offset = k - s

    def hash_smers(words: Column) -> Column:
        hashes = words
        for offset in range(1, s):
            hashes = zip_with(
                hashes,
                _drop_first(words, offset),
                lambda acc, word: xxhash64(acc, word),
            )
        return hashes

    def select_syncmers(smer_hashes: Column) -> Column:
        def is_closed_syncmer(start: Column) -> Column:
            boundary_min = least(smer_hashes[start], smer_hashes[start + last_offset])
            interior = [smer_hashes[start + i] for i in range(1, last_offset)] or [
                boundary_min
            ]
            return boundary_min <= reduce(least, interior)

        def hash_kmer(start: Column) -> Column:
            covering = (
                smer_hashes[start + i] for i in [*range(s, last_offset, s), last_offset]
            )
            return xxhash64(smer_hashes[start], *covering)

        def build_anchors(anchor_starts: Column) -> Column:
            positions = transform(anchor_starts, lambda start: start - (k - 1)).alias(
                "positions"
            )
            return struct(
                positions, transform(anchor_starts, hash_kmer).alias("hashes")
            )

        starts = when(
            size(smer_hashes) > 2 * (k - 1), sequence(lit(0), size(smer_hashes) - k)
        )
        return let(
            F.filter(starts.otherwise(array()), is_closed_syncmer), build_anchors
        )

    padding = array_repeat(lit(0).cast("long"), k - 1)
    word_hashes = transform(_words(as_column(text)), lambda word: xxhash64(word))
    return let(let(concat(padding, word_hashes, padding), hash_smers), select_syncmers)


def fingerprint_documents(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "anchors",
    k: int = K_WORDS,
    s: int = S_WORDS,
) -> DataFrame:
    """Add each document's ``anchors`` as ``output_col``, replacing any column of that name.

    Null and blank texts get empty arrays. All rows are kept, including duplicates. No shuffle is
    required.
    """
    return docs.withColumn(output_col, anchors(text_col, k, s))


def fingerprint_to_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as eight hex digits per anchor hash, for display or grouping."""
    hashes = as_column(fingerprint)["hashes"]
    digits = transform(hashes, lambda h: lpad(F.hex(shiftrightunsigned(h, 32)), 8, "0"))
    return lower(array_join(digits, ""))


def likeness(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchors, or 1 if both are empty.

    Texts scoring at least ``NEAR_DUPLICATE_THRESHOLD`` are usually considered near duplicates.
    """
    left_hashes = as_column(left)["hashes"]
    right_hashes = as_column(right)["hashes"]
    intersection_size = size(array_intersect(left_hashes, right_hashes))
    union_size = size(array_union(left_hashes, right_hashes))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def align_fingerprints(
    pairs: DataFrame, left_col: str, right_col: str, output_col: str = "alignment"
) -> DataFrame:
    """Add two fingerprints' alignment: the ``shift`` in words that matches the most ``anchors``.

    An anchor at position p in the left text occurs at p + shift in the right. Anchors from both are
    sorted together to avoid generating all pairs, and a repeated anchor counts once. Ties resolve
    to the lowest shift. The shift is null if no anchor is shared. Any existing ``output_col``
    column is replaced.
    """
    # Each step is a separate column because Spark only uses codegen for sorts outside a lambda.
    return (
        pairs.withColumn(
            output_col,
            sort_array(
                concat(_pack_anchors(left_col, False), _pack_anchors(right_col, True))
            ),
        )
        .withColumn(output_col, sort_array(_candidate_shifts(col(output_col))))
        .withColumn(output_col, _most_common_shift(col(output_col)))
    )


def _words(text: Column) -> Column:
    normalized = regexp_replace(lower(coalesce(text, lit(""))), r"[\t-\r]", " ")
    return array_remove(
        split(regexp_replace(normalized, _UNSEGMENTED_SCRIPT_PATTERN, " $0 "), " "), ""
    )


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, size(values))


def _pack_anchors(fingerprint: str, is_second_text: bool) -> Column:
    """Pack anchors into (hash, text) sort keys that make both texts' first occurrences adjacent."""
    midpoint = lit(_SECOND_TEXT_FLAG // 2 + _SECOND_TEXT_FLAG * is_second_text).cast(
        "long"
    )

    def pack_anchor(anchor_hash: Column, position: Column) -> Column:
        low_bits = midpoint + position if is_second_text else midpoint - position
        return coalesce(
            anchor_hash.bitwiseAND(~_LOW_32_BITS_MASK).bitwiseOR(low_bits), lit(0)
        )

    return zip_with(
        col(fingerprint)["hashes"], col(fingerprint)["positions"], pack_anchor
    )


def _candidate_shifts(packed_anchors: Column) -> Column:
    def compute_shift(left: Column, right: Column) -> Column:
        low_bits_sum = left.bitwiseAND(_LOW_32_BITS_MASK) + right.bitwiseAND(
            _LOW_32_BITS_MASK
        )
        return when(
            shiftright(left.bitwiseXOR(right), 31) == 1,
            low_bits_sum - 2 * _SECOND_TEXT_FLAG,
        )

    return array_compact(
        zip_with(packed_anchors, _drop_first(packed_anchors, 1), compute_shift)
    )


def _most_common_shift(shifts: Column) -> Column:
    def mark_run_end(shift: Column, index: Column) -> Column:
        return when(~shift.eqNullSafe(get(shifts, index + 1)), index)

    def find_longest_run(run_ends: Column) -> Column:
        def build_run(end: Column, index: Column) -> Column:
            run_length = end - coalesce(get(run_ends, index - 1), lit(-1))
            return struct((-run_length).alias("fewest"), shifts[end].alias("shift"))

        return array_min(transform(run_ends, build_run))

    def build_alignment(longest_run: Column) -> Column:
        anchor_count = coalesce(-longest_run["fewest"], lit(0))
        return struct(
            longest_run["shift"].alias("shift"), anchor_count.alias("anchors")
        )

    return let(
        let(array_compact(transform(shifts, mark_run_end)), find_longest_run),
        build_alignment,
    )
