"""Compute channel totals from single-file CSV sales exports that may contain malformed lines.

Files are read line by line, so large files can be split across tasks and a malformed line cannot
corrupt other records. Dashboard exports may have multiline fields and are read by ``read_csv``.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    substring_index,
)

from forecourt.archive.parsing import (
    LINE_COLUMNS,
    bad_lines,
    parse_valid_lines,
    validate_lines,
)
from forecourt.functions.measures import sum_or_zero
from forecourt.operators.joins import union_all
from forecourt.sales.channels import CHANNELS
from forecourt.sources.workspace import materialize, write_table

_SALES_FILES = "{" + ",".join(channel.report for channel in CHANNELS.values()) + "}.csv"
_SUMS = ("total_litres", "total_amount")


def read_export_lines(
    spark: SparkSession, dirs_by_date: Mapping[date, Sequence[str]]
) -> DataFrame:
    """Read and number the lines of every sales ``<report>.csv`` under each run date's directories.

    The columns match the ``export_archive`` table. Both LF and CRLF line endings are supported.
    """
    reader = spark.read.options(
        pathGlobFilter=_SALES_FILES, recursiveFileLookup=True, lineSep="\n"
    )
    raw_lines = union_all(
        reader.text(list(dirs)).select(
            lit(run_date).alias("exported_on"),
            col("_metadata.file_path").alias("file_name"),
            substring_index("_metadata.file_name", ".", 1).alias("report"),
            col("_metadata.file_block_start").alias("block"),
            regexp_replace("value", r"\r\z", "").alias("csv_line"),
        )
        for run_date, dirs in dirs_by_date.items()
    )
    lines = materialize(raw_lines.withColumn("row", monotonically_increasing_id()))
    # Row ids are consecutive within a file block, so the window only needs per-block row counts.
    keys = ["exported_on", "file_name", "block"]
    prior_rows = F.sum("rows").over(
        Window.partitionBy(*keys[:2]).orderBy("block")
    ) - col("rows")
    offsets = (
        lines.groupBy(*keys)
        .agg(count("*").alias("rows"), F.min("row").alias("first"))
        .select(*keys, (prior_rows + 1 - col("first")).alias("shift"))
    )
    numbered_lines = lines.join(offsets, keys).withColumn(
        "line_no", col("row") + col("shift")
    )
    return numbered_lines.select(*LINE_COLUMNS, "csv_line")


def export_totals(
    lines: DataFrame, quarantine_path: str, start: date | None = None
) -> DataFrame:
    """Aggregate totals by run date and report, using only the files for that run date.

    The date range runs from ``start`` (default: the earliest sale in those files) to the run date.
    ``row_count`` counts valid lines in the range, ``outside_rows`` the remaining valid lines and
    ``bad_lines`` the invalid lines, which are written to ``quarantine_path``. A header-only file
    produces a row of zeros.
    """
    export_keys = ["exported_on", "report"]
    validated = materialize(validate_lines(lines))
    quarantined = write_table(bad_lines(validated), quarantine_path)
    partial_totals = [
        lines.select(*export_keys).distinct(),
        quarantined.groupBy(*export_keys).agg(count("*").alias("bad")),
        parse_valid_lines(validated)
        .groupBy(*export_keys, "sale_date")
        .agg(count("*").alias("good"), *(F.sum(name).alias(name) for name in _SUMS)),
    ]
    min_sale_date = F.min("sale_date").over(Window.partitionBy("run_date"))
    in_range = col("sale_date").between(col("start_date"), col("run_date"))
    return (
        union_all(partial_totals)
        .withColumnRenamed("exported_on", "run_date")
        .withColumn("start_date", coalesce(lit(start), min_sale_date, "run_date"))
        .groupBy("run_date", "report", "start_date")
        .agg(
            sum_or_zero("good", in_range).alias("row_count"),
            (sum_or_zero("good") - sum_or_zero("good", in_range)).alias("outside_rows"),
            sum_or_zero("bad").alias("bad_lines"),
            *(sum_or_zero(name, in_range).alias(name) for name in _SUMS),
        )
    )
