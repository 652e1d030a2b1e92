"""Validate and deduplicate raw sales rows before reporting."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, count_if, lit, trim, when

from forecourt.functions.columns import named, unused_name
from forecourt.functions.dates import sale_day
from forecourt.functions.measures import from_hundredths, sum_or_zero
from forecourt.operators.joins import union_all
from forecourt.operators.skew import repeat_rows
from forecourt.session import create_local_dataframe, session_settings
from forecourt.sources.files import join_path
from forecourt.sources.schemas import SALES_TABLES
from forecourt.sources.tables import table_path
from forecourt.sources.workspace import staging_folder, write_table

# A task falls back to sorting once this many file writers are open. Staging needs only two.
UNSORTED_STAGING_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def first_validation_error(table: str, as_of: date) -> Column:
    """Return the first validation error for a sales row, or null if the row is valid."""
    return coalesce(
        *(
            when(condition, error)
            for error, condition in _validation_error_conditions(table, as_of).items()
        )
    )


def validate_sales(df: DataFrame, table: str, as_of: date, out_dir: str) -> DataFrame:
    """Split a sales table into valid and invalid rows, and return totals per ``verdict``.

    Valid rows are deduplicated and written to ``<out_dir>/clean``, a data directory with the source
    schema. Their duplicates and all invalid rows go to ``<out_dir>/quarantine`` with a ``verdict``.
    Duplicates are counted rather than ranked, so even a heavily duplicated row is shuffled only
    once per input partition. Invalid rows are read in a separate scan and are never shuffled.
    """
    spark = df.sparkSession
    checked_df = df.withColumn("verdict", first_validation_error(table, as_of))
    is_valid = col("verdict").isNull()
    dup_count_col, has_dups_col = (
        unused_name(name, df) for name in ("repeats", "resent")
    )
    deduped_df = (
        checked_df.filter(is_valid)
        .groupBy(*df.columns)
        .agg((count("*") - 1).alias(dup_count_col))
    )
    with staging_folder(spark) as staging_dir, session_settings(
        spark, UNSORTED_STAGING_CONF
    ):
        # Partition by the duplicate flag so the quarantine step reads only rows with duplicates.
        deduped_df = write_table(
            deduped_df.withColumn(has_dups_col, col(dup_count_col) > 0),
            staging_dir,
            [has_dups_col],
        )
        clean_totals_df = _write_with_totals(
            deduped_df.drop(dup_count_col, has_dups_col),
            table_path(join_path(out_dir, "clean"), table),
            {"ok": lit(True)},
        )
        duplicates_df = repeat_rows(
            deduped_df.filter(col(has_dups_col)).drop(has_dups_col), dup_count_col
        )
        quarantine_totals_df = _write_with_totals(
            checked_df.filter(~is_valid).unionByName(
                duplicates_df.withColumn("verdict", lit("repeated"))
            ),
            table_path(join_path(out_dir, "quarantine"), table),
            {
                name: col("verdict") == name
                for name in (*_validation_error_conditions(table, as_of), "repeated")
            },
        )
    return union_all([clean_totals_df, quarantine_totals_df]).select(
        lit(table).alias("source_table"), "*"
    )


def _validation_error_conditions(table: str, as_of: date) -> dict[str, Column]:
    time_col, site_col, _ = SALES_TABLES[table]
    return {
        "no_time": col(time_col).isNull(),
        "future_time": sale_day(time_col) > lit(as_of),
        "no_site": col(site_col).isNull() | (trim(site_col) == ""),
        "no_amount": col("amount").isNull(),
    }


def _write_with_totals(
    df: DataFrame, path: str, verdict_conditions: Mapping[str, Column]
) -> DataFrame:
    """Write a table and return the row count and amount per verdict, observed during the write."""
    agg_exprs, observation = {}, Observation()
    for verdict, condition in verdict_conditions.items():
        agg_exprs[f"{verdict}_rows"] = count_if(condition)
        agg_exprs[f"{verdict}_amount"] = from_hundredths(
            sum_or_zero("amount", condition)
        )
    write_table(df.observe(observation, *named(agg_exprs)), path)
    metrics = observation.get
    totals = [
        (name, metrics[f"{name}_rows"], metrics[f"{name}_amount"])
        for name in verdict_conditions
    ]
    schema = "verdict string, row_count bigint, total_amount double"
    return create_local_dataframe(df.sparkSession, totals, schema).filter(
        col("row_count") > 0
    )
