"""Parse archived CSV lines into typed rows.

Spark's CSV parser silently repairs malformed quotes and accepts ``NaN`` as a number. Lines are
validated with regexes instead, so malformed records are quarantined with a reason, not coerced.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    size,
    when,
)

from forecourt.functions.columns import named

LINE_COLUMNS = ("file_name", "line_no", "report", "exported_on")
TEXT_FIELDS = ("sale_date", "site_id", "site_name", "product")
NUMBER_FIELDS = ("total_litres", "total_amount", "avg_price")
FIELDS = TEXT_FIELDS + NUMBER_FIELDS

# Possessive quantifiers never backtrack, so long lines match in linear time without stack overflow.
_NEXT_FIELD = r'\G("(?:[^"]++|"")*+"|[^",]*+),'
_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def validate_lines(archive: DataFrame) -> DataFrame:
    """Split each line after the file header into string fields and validate it.

    ``reason`` is null for valid lines. Pass the result to ``parse_valid_lines`` and ``bad_lines``.
    """
    line, cells = col("csv_line"), col("cells")
    # Matching stops at the first malformed field, leaving the rest of the line unmatched.
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD))
    reason = (
        when(line == "", "blank_line")
        .when(array_join(cells, ",") != line, "broken_quotes")
        .when(size(cells) != len(FIELDS), "wrong_field_count")
    )
    for name in NUMBER_FIELDS:
        error = when(col(name) == name, "repeated_header").otherwise(
            f"{name}_not_a_number"
        )
        overflows = F.abs(col(name).try_cast("double")) == float("inf")
        reason = reason.when(~col(name).rlike(_NUMBER) | overflows, error)
    return (
        archive.filter(col("line_no") != 1)
        # Wrap the split in a generator so it is evaluated once, not in every downstream filter.
        .withColumn("cells", explode(array(raw_fields)))
        .withColumns(
            {name: _unquote(get(cells, index)) for index, name in enumerate(FIELDS)}
        )
        .select(*LINE_COLUMNS, "csv_line", *FIELDS, reason.alias("reason"))
    )


def parse_valid_lines(validated: DataFrame) -> DataFrame:
    """Return valid lines as typed rows. Rows with an unparseable date are kept with a null date."""
    sale_date = col("sale_date")
    typed_cols = {
        **{name: col(name) for name in TEXT_FIELDS},
        "sale_date": when(
            sale_date.rlike(_DATE), sale_date.substr(1, 10).try_cast("date")
        ),
        **{name: col(name).try_cast("double") for name in NUMBER_FIELDS},
    }
    return validated.filter(col("reason").isNull()).select(
        *LINE_COLUMNS, *named(typed_cols)
    )


def bad_lines(validated: DataFrame) -> DataFrame:
    """Return the raw invalid lines with their rejection reasons."""
    return validated.filter(col("reason").isNotNull()).select(
        *LINE_COLUMNS, "csv_line", "reason"
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return nullif(when(cell.startswith('"'), unquoted).otherwise(cell), lit(""))
