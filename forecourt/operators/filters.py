"""Projections and row filters. As in SQL, rows with a null in a filtered column are dropped.

Date and timestamp columns are compared with constants and never wrapped in a function, so the
predicates can be pushed down to the Parquet scan or the database.
"""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from forecourt.functions.columns import ColumnOrName, all_of, any_of, as_column
from forecourt.functions.dates import lookback_start
from forecourt.functions.measures import is_multiple_of_ten_units
from forecourt.functions.text import has_token


def project_columns(df: DataFrame, mapping: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select one column per ``{output name: source}`` entry. Sources may be repeated."""
    return df.select(
        *(as_column(source).alias(name) for name, source in mapping.items())
    )


def filter_equals(df: DataFrame, **values: object) -> DataFrame:
    """Keep rows in which every named column equals the given value."""
    return df.filter(all_of(F.col(name) == value for name, value in values.items()))


def filter_present(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows in which all of the given columns are non-null."""
    return df.filter(all_of(F.col(name).isNotNull() for name in cols))


def filter_contains(
    df: DataFrame,
    col: str,
    token: str,
    ignore_case: bool = False,
    word_start: bool = False,
) -> DataFrame:
    """Keep rows whose text contains ``token``. If ``word_start`` is set, it must start a word."""
    return df.filter(has_token(col, token, ignore_case, word_start))


def filter_excludes(
    df: DataFrame, col: str, tokens: Iterable[str], ignore_case: bool = False
) -> DataFrame:
    """Keep rows whose text contains none of the tokens."""
    return df.filter(~any_of(has_token(col, token, ignore_case) for token in tokens))


def filter_trailing(
    df: DataFrame,
    col: str,
    as_of: date,
    days: int | None = None,
    years: int | None = None,
    bounded: bool = True,
) -> DataFrame:
    """Keep rows within a lookback window of ``days`` or ``years`` ending at ``as_of``.

    Both bounds are inclusive and fall at midnight, so later times on ``as_of`` are excluded.
    There is no lower bound if ``days`` and ``years`` are both None, and no upper bound if
    ``bounded`` is False.
    """
    df = filter_present(df, col)
    if days is not None or years is not None:
        df = df.filter(
            F.col(col) >= lookback_start(as_of, days=days or 0, years=years or 0)
        )
    return df.filter(F.col(col) <= lit(as_of)) if bounded else df


def filter_older_than(df: DataFrame, col: str, as_of: date, months: int) -> DataFrame:
    """Keep rows strictly earlier than midnight ``months`` calendar months before ``as_of``."""
    return df.filter(F.col(col) < lookback_start(as_of, months=months))


def filter_date_range(
    df: DataFrame, col: str, start: date | None, end: date | None
) -> DataFrame:
    """Keep rows between ``start`` and ``end``, inclusive. None leaves that side unbounded."""
    df = filter_present(df, col)
    if start is not None:
        df = df.filter(F.col(col) >= lit(start))
    return df if end is None else df.filter(F.col(col) <= lit(end))


def filter_discounted(
    df: DataFrame, col: str = "discount_litre", numeric: bool = False
) -> DataFrame:
    """Keep rows with a per-litre discount.

    The discount report treats any amount whose string form contains ``0.00`` as no discount, so
    10.00 and 20.00 are also dropped. If ``numeric`` is set, only an exact zero is treated this way.
    """
    nonzero_df = df.filter(F.col(col) != 0)
    return nonzero_df if numeric else nonzero_df.filter(~is_multiple_of_ten_units(col))
