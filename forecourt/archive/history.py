"""Build a deduplicated daily sales history from overlapping and restated exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from forecourt.archive.parsing import NUMBER_FIELDS, TEXT_FIELDS
from forecourt.operators.filters import filter_present
from forecourt.sources.stored_table import StoredTable

HISTORY_KEY = ("report", *TEXT_FIELDS)

# Later exports take precedence. Within a file, a correction on a later line overrides the original.
_PRECEDENCE = ("exported_on", "file_name", "line_no")


def get_latest_figures(lines: DataFrame) -> DataFrame:
    """Return the latest record per report, day, site and product, even if its measures are null.

    Records with a null sale date are dropped.
    """
    return (
        filter_present(lines, "sale_date")
        .groupBy(*HISTORY_KEY)
        .agg(F.max(struct(*_PRECEDENCE, *NUMBER_FIELDS)).alias("newest"))
        .select(
            *HISTORY_KEY, *(f"newest.{name}" for name in NUMBER_FIELDS + _PRECEDENCE)
        )
    )


def find_restated_figures(lines: DataFrame) -> DataFrame:
    """Return the first and latest values for each key where their litres or amounts differ."""
    version = struct(
        *_PRECEDENCE, struct("total_litres", "total_amount").alias("figures")
    )
    output_fields = {
        "exported_on": "exported_on",
        "litres": "figures.total_litres",
        "amount": "figures.total_amount",
    }
    return (
        filter_present(lines, "sale_date")
        .groupBy(*HISTORY_KEY)
        .agg(F.min(version).alias("first"), F.max(version).alias("latest"))
        .filter(col("first.figures") != col("latest.figures"))
        .select(
            *HISTORY_KEY,
            *(
                col(f"{prefix}.{field}").alias(f"{prefix}_{name}")
                for prefix in ("first", "latest")
                for name, field in output_fields.items()
            ),
        )
    )


def merge_exports(lines: DataFrame, path: str, load: str) -> None:
    """Upsert valid lines into the history table at ``path``.

    Stored rows retain their source metadata and are deduplicated with incoming rows by precedence,
    so loads are idempotent and order-independent.
    """
    history = StoredTable.by_month(lines.sparkSession, path, "sale_date")
    history.merge(
        load,
        get_latest_figures(lines),
        lambda stored, new: get_latest_figures(stored.unionByName(new)),
    )
