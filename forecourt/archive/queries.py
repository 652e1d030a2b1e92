"""Entry points that run the archive jobs against a data directory."""

import math
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.archive.export_files import export_totals, read_export_lines
from forecourt.archive.history import merge_exports, find_restated_figures
from forecourt.archive.parsing import bad_lines, parse_valid_lines, validate_lines
from forecourt.operators.filters import filter_date_range
from forecourt.sources.files import join_path
from forecourt.sources.stored_table import read_stored_table
from forecourt.sources.tables import read_table
from forecourt.sources.workspace import materialize, resolve_output_dir, write_table


def parse_archived_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the archive into typed rows, quarantining invalid lines in ``<out_dir>/bad_lines``."""
    validated = materialize(
        validate_lines(read_table(spark, data_dir, "export_archive"))
    )
    write_table(
        bad_lines(validated), join_path(resolve_output_dir(spark, out_dir), "bad_lines")
    )
    return parse_valid_lines(validated)


def merge_archived_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the archive into the table ``<out_dir>/archived_sales`` and return that table.

    Export dates are processed in up to ``loads`` batches, oldest first. Each batch rewrites only
    the monthly partitions it affects.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    path = join_path(output_dir, "archived_sales")
    lines = parse_archived_exports(spark, data_dir, output_dir)
    dates = sorted(
        day for (day,) in lines.select("exported_on").distinct().collect()
    ) or [None]
    batch_size = math.ceil(len(dates) / loads)
    # A date may have new files since the last run, so use a unique id to avoid skipping its load.
    run_id = uuid.uuid4().hex
    for offset in range(0, len(dates), batch_size):
        batch_dates = dates[offset : offset + batch_size]
        batch_lines = filter_date_range(
            lines, "exported_on", batch_dates[0], batch_dates[-1]
        )
        merge_exports(batch_lines, path, load=f"{batch_dates[0]}-{run_id}")
    return read_stored_table(spark, path)


def restated_archive_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily figures restated by a later export or correction."""
    lines = parse_valid_lines(
        validate_lines(read_table(spark, data_dir, "export_archive"))
    )
    return find_restated_figures(lines)


def total_export_files(
    spark: SparkSession,
    exports_dirs: str,
    as_of: date,
    start: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute channel totals up to the run date from exported ``<report>.csv`` files.

    ``exports_dirs`` is a directory or a glob such as ``exports/{north,south}``, and is searched
    recursively. Malformed lines are quarantined in ``<out_dir>/bad_lines``.
    """
    lines = read_export_lines(spark, {as_of: [exports_dirs]})
    return export_totals(
        lines, join_path(resolve_output_dir(spark, out_dir), "bad_lines"), start
    )
