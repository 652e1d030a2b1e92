"""Normalized keys for fuzzy name matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    flatten,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_replace,
    sequence,
    substr,
    transform,
    translate,
    trim,
    upper,
    xxhash64,
)

from forecourt.functions.columns import ColumnOrName, as_column

# Maps each accented Latin letter to its base letter.
_UNACCENTED = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if not unicodedata.is_normalized("NFD", letter)
}


def spelling_key(name: ColumnOrName) -> Column:
    """Uppercase a name, strip accents and punctuation, and collapse whitespace."""
    unaccented = translate(
        upper(name), "".join(_UNACCENTED), "".join(_UNACCENTED.values())
    )
    stripped = regexp_replace(unaccented, r"[\u0300-\u036f'’]", "")
    return trim(regexp_replace(stripped, r"[^\p{L}\p{M}\p{N}]+", " "))


def typo_patterns(key: ColumnOrName) -> Column:
    """Return pattern hashes that overlap exactly when two spelling keys are within one edit.

    An edit is a substitution, deletion, insertion or adjacent transposition. For example,
    ``DIESEL`` and ``DESEL`` share the pattern ``D?ESEL``. Every hash includes the key's digits, so
    ``OIL 1L`` is not treated as a misspelling of ``OIL 5L``.
    """
    key = as_column(key)
    digits = regexp_replace(key, r"\P{N}+", "")

    def hash_pattern(pos: Column, placeholder: Column, n_replaced: int) -> Column:
        return xxhash64(
            left(key, pos), placeholder, substr(key, pos + n_replaced + 1), digits
        )

    def hash_edits_at(pos: Column) -> Column:
        char = substr(key, pos + 1, lit(1))
        next_char = substr(key, pos + 2, lit(1))
        sorted_pair = concat(
            lit("~"), least(char, next_char), greatest(char, next_char)
        )
        wildcard = lit("?")
        return array(
            hash_pattern(pos, wildcard, 0),
            hash_pattern(pos, wildcard, 1),
            hash_pattern(pos, sorted_pair, 2),
        )

    return array_distinct(
        flatten(transform(sequence(lit(0), length(key)), hash_edits_at))
    )
