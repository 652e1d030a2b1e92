"""Track the latest stock per station and product from the live feed of tank readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.measures import EXACT_LITRES
from forecourt.operators.filters import filter_present, filter_trailing
from forecourt.sources.stored_table import StoredTable, declare_table
from forecourt.streaming.feeds import StreamSink

_TANK_KEYS = ("service_station", "product")
_NUM_BUCKETS = 8


def start_latest_stock(
    stock: DataFrame, as_of: date, destination: StreamSink
) -> StreamingQuery:
    """Maintain the latest closing stock per station and product, up to ``as_of``.

    The result table is the only state: readings for the stored date are added to its total, and
    readings for a later date replace it. Earlier dates are discarded.
    """
    readings = filter_present(
        filter_trailing(stock, "date", as_of), *_TANK_KEYS, "amount"
    ).select(
        *_TANK_KEYS,
        col("date").alias("reading_date"),
        lit(1).alias("readings"),
        col("amount").alias("exact_litres"),
    )
    table = StoredTable.by_hash(
        stock.sparkSession, destination.result_path, _TANK_KEYS, _NUM_BUCKETS
    )
    declare_table(table.spark, table.path, _aggregate_latest_day(readings).schema)

    def merge_batch(batch_df: DataFrame, load_id: str) -> None:
        table.merge(
            load_id,
            _aggregate_latest_day(batch_df),
            lambda stored, new: _aggregate_latest_day(stored.unionByName(new)),
        )

    return destination.for_each_batch(readings, merge_batch)


def read_latest_stock(spark: SparkSession, destination: StreamSink) -> DataFrame:
    """Read the current stock, dropping the decimal sum used for incremental updates."""
    return destination.read(spark).drop("exact_litres")


def _aggregate_latest_day(readings: DataFrame) -> DataFrame:
    return (
        readings.groupBy(*_TANK_KEYS, "reading_date")
        .agg(F.sum("exact_litres").alias("litres"), F.sum("readings").alias("readings"))
        .groupBy(*_TANK_KEYS)
        .agg(F.max(struct("reading_date", "litres", "readings")).alias("latest"))
        .select(
            *_TANK_KEYS,
            "latest.reading_date",
            col("latest.litres").cast("double").alias("closing_stock_litres"),
            "latest.readings",
            col("latest.litres").cast(EXACT_LITRES).alias("exact_litres"),
        )
    )
