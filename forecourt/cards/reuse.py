"""Detect impossible travel: cards used at two stations within a short time window.

A sweep-line algorithm avoids a self-join. Each visit increments a running count when it occurs and
decrements it when it leaves the lookback window, so the work stays linear even for dense bursts.
Each card's visits are partitioned into time blocks, which spreads a hot key across many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lag,
    last,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from forecourt.functions.columns import as_rows
from forecourt.functions.dates import MICROS_PER_SECOND, clock_micros
from forecourt.operators.filters import filter_present
from forecourt.reports.daily_sales import is_card_debit

REUSE_SECONDS = 600

# Block length in lookback windows. With N windows, about 1 in N visits is copied to the next block.
_WINDOWS_PER_BLOCK = 12

_STATION = "service_station_id"
_VISIT = ("pan", "created_at", _STATION)
_BLOCK = ("pan", "block")


def card_reuse_across_stations(
    card_txns: DataFrame, seconds: int = REUSE_SECONDS
) -> DataFrame:
    """Find visits where the card was used at another station in the last ``seconds``, inclusive.

    ``conflicts`` counts the conflicting visits and ``other_stations`` their distinct stations. The
    ``nearest_*`` columns describe the latest conflict, with ties broken by smallest station id.
    """
    if seconds <= 0:
        raise ValueError("seconds must be positive")
    lookback_micros = seconds * MICROS_PER_SECOND
    visits = (
        filter_present(card_txns.filter(is_card_debit()), *_VISIT)
        .select(*_VISIT)
        .distinct()
    )
    return (
        _assign_time_blocks(visits, lookback_micros)
        .transform(_with_latest_other_station_visit)
        .transform(_with_conflicts, lookback_micros)
        .filter(col("own_block") & (col("conflicts") > 0))
        .select(
            *_VISIT,
            "conflicts",
            "other_stations",
            col("nearest.created_at").alias("nearest_at"),
            col("nearest")[_STATION].alias("nearest_station_id"),
        )
    )


def _assign_time_blocks(visits: DataFrame, reach: int) -> DataFrame:
    """Assign each visit to its own block and any block starting in the next ``reach`` microseconds.

    Blocks with only one station are dropped.
    """
    block_size = reach * _WINDOWS_PER_BLOCK
    start, end = col("at"), col("at") + reach
    first_block = start - pmod(start, block_size)
    last_block = end - pmod(end, block_size)
    window = Window.partitionBy(*_BLOCK)
    return (
        visits.withColumn("at", clock_micros("created_at"))
        .withColumn(
            "block", explode(sequence(first_block, last_block, lit(block_size)))
        )
        .withColumn("own_block", col("block") == first_block)
        .withColumn(
            "contested", F.min(_STATION).over(window) != F.max(_STATION).over(window)
        )
        .filter("contested")
    )


def _with_latest_other_station_visit(visits: DataFrame) -> DataFrame:
    """Add ``nearest``: the block's latest visit to another station at or before this timestamp."""
    visit = struct("created_at", _STATION)
    # Sort stations descending so the smallest id comes last when timestamps tie.
    block_window = Window.partitionBy(*_BLOCK).orderBy("at", desc(_STATION))
    timestamp_window = Window.partitionBy(*_BLOCK, "at")
    previous = col("previous")
    latest = col("latest")
    prev_other_visit = when(previous[_STATION] != col(_STATION), previous)
    nearest = when(latest[_STATION] != col(_STATION), latest).otherwise(
        col("last_left")
    )
    return (
        visits.withColumn("previous", lag(visit).over(block_window))
        .withColumn(
            "last_left", last(prev_other_visit, ignorenulls=True).over(block_window)
        )
        .withColumn("latest", F.min(visit).over(timestamp_window))
        .select(*visits.columns, nearest.alias("nearest"))
    )


def _with_conflicts(visits: DataFrame, reach: int) -> DataFrame:
    """Add counts of other stations, and of visits to them, in the last ``reach`` microseconds."""
    delta = col("step")
    station_visits = col("open_here")
    events = [
        {"tick": col("at"), "step": 1},
        {"tick": col("at") + reach + 1, "step": -1},
    ]
    station_window = Window.partitionBy(*_BLOCK, _STATION).orderBy("tick", "step")
    block_window = Window.partitionBy(*_BLOCK).orderBy("tick")
    station_delta = (station_visits > 0).cast("int") - (
        station_visits - delta > 0
    ).cast("int")
    counts = {
        "conflicts": F.sum(delta).over(block_window) - station_visits,
        "other_stations": F.sum(station_delta).over(block_window) - 1,
    }
    return (
        visits.select("*", as_rows(events))
        .withColumn("open_here", F.sum(delta).over(station_window))
        .withColumns(counts)
        .filter(delta == 1)
    )
