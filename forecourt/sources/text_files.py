"""I/O for spreadsheet-compatible CSV and human-readable text files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from forecourt.functions.dates import parse_timestamp
from forecourt.functions.measures import finite
from forecourt.session import create_local_dataframe
from forecourt.sources.files import (
    join_path,
    list_directory,
    resolve_hadoop_path,
    read_file,
)
from forecourt.sources.schemas import DATE, DOUBLE, LOCAL_TIME, TEXT, build_schema

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads a whole file), so keep them small.
ROWS_PER_FILE = 500_000

_MAX_HEADER_BYTES = 1 << 16


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a directory of CSV files with headers, overwriting any existing output.

    Nulls are written as empty fields, and timestamps include fractional seconds only if non-zero.
    If ``df`` is sorted, reading the files in name order preserves the sort order.
    """
    timestamp_casts = {
        f.name: df[f.name].cast(TEXT) for f in df.schema if f.dataType == LOCAL_TIME
    }
    writer = df.withColumns(timestamp_casts).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, mode="overwrite", lineSep="\n")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory. Headers must match ``schema``.

    Empty fields and unparseable dates become null, and dates may include a time component. Any
    other malformed input, such as a truncated record or an invalid number, fails the job that
    reads it. The line separator (LF or CRLF) is detected from the first file's header.
    """
    date_types = {
        f.name: f.dataType for f in schema if f.dataType in (DATE, LOCAL_TIME)
    }
    raw_schema = build_schema(
        **{f.name: TEXT if f.name in date_types else f.dataType for f in schema}
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # Set lineSep explicitly: Spark's auto-detection would also normalize line breaks inside fields.
    raw_df = reader.csv(path, raw_schema, lineSep=_detect_line_separator(spark, path))
    parsed_dates = {
        name: parse_timestamp(name).cast(data_type)
        for name, data_type in date_types.items()
    }
    validated_doubles = {
        f.name: _require_finite(f.name, path) for f in schema if f.dataType == DOUBLE
    }
    return raw_df.withColumns(parsed_dates | validated_doubles)


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """Write a short string as a single-file directory, overwriting any existing output."""
    create_local_dataframe(spark, [(text,)], "value string").write.mode(
        "overwrite"
    ).text(path)


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        names = [
            name
            for name in list_directory(spark, path)
            if not name.startswith(("_", "."))
        ]
        return (
            _detect_line_separator(spark, join_path(path, names[0])) if names else "\n"
        )
    header = read_file(spark, path, _MAX_HEADER_BYTES).partition(b"\n")[0]
    return "\r\n" if header.endswith(b"\r") else "\n"


def _require_finite(column_name: str, path: str) -> Column:
    is_non_finite = col(column_name).isNotNull() & finite(column_name).isNull()
    error = raise_error(f"{column_name} in {path} is not a finite number")
    return when(is_non_finite, error).otherwise(col(column_name))
