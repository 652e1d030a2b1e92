"""Detect card sharing and estimate active card counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from forecourt.functions.dates import month_start
from forecourt.operators.components import connected_components
from forecourt.operators.filters import filter_equals, filter_present
from forecourt.operators.skew import with_group_totals
from forecourt.reports.daily_sales import is_card_debit
from forecourt.sources.workspace import materialize

# Each sketch retains 2^13 hashes: counts are exact up to that size, with about 1% error above it.
SKETCH_BITS = 13

# Aggregation level names for the station and month cube, indexed by grouping id.
_LEVELS = ("station_month", "station", "month", "all")


def linked_card_holders(card_txns: DataFrame) -> DataFrame:
    """Find connected components of cardholders linked directly or transitively by shared cards.

    The group id is the smallest customer id in the component. Each card's holders are linked to
    its smallest holder id instead of pairwise, so a widely shared card adds one edge per holder.
    """
    holder_cards = (
        filter_present(filter_equals(card_txns, deleted=0), "customer_id", "pan")
        .select("customer_id", "pan")
        .distinct()
        .transform(materialize)
        .transform(
            with_group_totals, "pan", "customer_id", first_holder=(F.min, "customer_id")
        )
    )
    # Attribute each card only to its smallest holder id so it is counted once per group.
    edges = materialize(holder_cards.groupBy("customer_id", "first_holder").count())
    card_counts = edges.filter(col("customer_id") == col("first_holder"))
    members = (
        connected_components(edges, "customer_id", "first_holder")
        .toDF("customer_id", "group_id")
        .join(card_counts, "customer_id", "left")
    )
    return with_group_totals(
        members,
        "group_id",
        spread_by="customer_id",
        group_holders=(F.sum, lit(1)),
        group_cards=(F.sum, "count"),
    ).select("customer_id", "group_id", "group_holders", "group_cards")


def approx_active_cards(card_txns: DataFrame) -> DataFrame:
    """Estimate distinct cards per station and month, per station, per month and overall.

    One sketch is built per station and month, then merged for the higher aggregation levels. Theta
    sketches retain the smallest hashes, so duplicates and row order do not affect the estimates.
    """
    group_keys = ("service_station_id", "month")
    return (
        filter_present(
            card_txns.filter(is_card_debit()), "created_at", "service_station_id", "pan"
        )
        .withColumn("month", month_start("created_at"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("transactions"),
            # Hash the card number first because the sketch ignores empty strings.
            theta_sketch_agg(xxhash64("pan"), SKETCH_BITS).alias("cards"),
        )
        .cube(*group_keys)
        .agg(
            lit(list(_LEVELS))[grouping_id()].alias("level"),
            F.sum("transactions").alias("transactions"),
            theta_sketch_estimate(theta_union_agg("cards", SKETCH_BITS)).alias(
                "active_cards"
            ),
        )
        .select("level", *group_keys, "transactions", "active_cards")
    )
