"""Detect fuel losses from tank leaks and delivery shortfalls.

``periods`` is the output of ``stock_periods``, and ``notes`` is the ``fuel_delivery`` table.
Every window partition and percentile group has at most one row per day for a site and fuel.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    lag,
    last,
    lead,
    lit,
    percentile,
    sqrt,
    struct,
    when,
)

from forecourt.functions.columns import any_of, named
from forecourt.functions.measures import EXACT_LITRES, ratio, sum_or_zero
from forecourt.functions.text import classify_fuel, normalize_name
from forecourt.operators.filters import filter_present
from forecourt.operators.joins import union_all
from forecourt.stock.site_fuel import SITE_FUEL_KEYS

# An unexplained change above this fraction of the tank level counts as a jump.
JUMP_THRESHOLD_RATIO = 0.1

# To flag a leak, the median daily loss must reach a fraction of daily sales, a minimum volume and
# a number of standard errors (to rule out gauge noise), over a minimum number of quiet periods.
LEAK_THRESHOLD_RATIO = 0.015
LEAK_MIN_LITRES = 1.0
LEAK_STANDARD_ERRORS = 3
LEAK_MIN_PERIODS = 10

# Standard error of the median = this factor * IQR / sqrt(n).
_MEDIAN_STD_ERROR_FACTOR = 0.93
# Leaves precision headroom so that Spark does not reduce the scale when adding litres.
_LITRES_DECIMAL_TYPE = "decimal(34,12)"


def with_deliveries(periods: DataFrame, notes: DataFrame) -> DataFrame:
    """Add the number of ``deliveries`` in each period and their ``billed_litres``.

    Deliveries are assumed to arrive before that day's reading. Notes are deduplicated, and a note
    with null litres makes the period's sum null.
    """
    daily_notes = (
        filter_present(_deduplicate_and_add_join_keys(notes), *SITE_FUEL_KEYS, "date")
        .groupBy(*SITE_FUEL_KEYS, "date")
        .agg(
            count("*").alias("notes"),
            count("litres").alias("measured"),
            F.sum("litres").alias("litres"),
        )
    )
    value_columns = [name for name in periods.columns if name not in SITE_FUEL_KEYS]
    period_ends = periods.select(
        *SITE_FUEL_KEYS, "date", struct(*value_columns).alias("period")
    )
    backfill_window = Window.partitionBy(*SITE_FUEL_KEYS).orderBy(desc("date"))
    all_have_litres = F.sum("measured") == F.sum("notes")
    return (
        union_all([period_ends, daily_notes])
        .withColumn("period", last("period", ignorenulls=True).over(backfill_window))
        .transform(filter_present, "period")
        .groupBy(*SITE_FUEL_KEYS, "period")
        .agg(
            sum_or_zero("notes", col("period.previous_date").isNotNull()).alias(
                "deliveries"
            ),
            when(all_have_litres, F.sum("litres")).alias("billed_litres"),
        )
        .select(*SITE_FUEL_KEYS, "period.*", "deliveries", "billed_litres")
    )


def unmatched_notes(periods: DataFrame, notes: DataFrame) -> DataFrame:
    """Return the distinct delivery notes that match no period and so cannot be reconciled."""
    reading_ranges = periods.groupBy(*SITE_FUEL_KEYS).agg(
        F.min("date").alias("first_reading"), F.max("date").alias("last_reading")
    )
    in_range = (col("date") > col("first_reading")) & (
        col("date") <= col("last_reading")
    )
    return (
        _deduplicate_and_add_join_keys(notes)
        .join(reading_ranges, list(SITE_FUEL_KEYS), "left")
        .filter(~in_range.eqNullSafe(True))
        .select(*notes.columns)
    )


def suspected_tank_leaks(periods: DataFrame, notes: DataFrame) -> DataFrame:
    """Compute losses between deliveries and flag leaks for each site and fuel with a reading.

    ``daily_loss`` is the median over the quiet periods; the other litre columns are sums over them.
    A period is quiet unless it has a delivery note, an upward stock jump, or a downward jump that
    an adjacent period offsets (as with a single bad reading). Losses of any size therefore count,
    including those from tanks with no sales.
    """
    is_quiet = col("quiet")
    loss = -col("net_inflow")
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    std_error = _MEDIAN_STD_ERROR_FACTOR * ratio(q3 - q1, sqrt("quiet_periods"))
    leak_threshold = greatest(
        LEAK_STANDARD_ERRORS * std_error,
        LEAK_THRESHOLD_RATIO * ratio("sold_litres", "quiet_days"),
        lit(LEAK_MIN_LITRES),
    )
    return (
        _with_daily_loss(periods, notes)
        .groupBy(*SITE_FUEL_KEYS)
        .agg(
            count("previous_date").alias("periods"),
            count_if(is_quiet).alias("quiet_periods"),
            sum_or_zero("days", is_quiet).alias("quiet_days"),
            sum_or_zero("sold_litres", is_quiet).cast("double").alias("sold_litres"),
            sum_or_zero(loss, is_quiet).cast("double").alias("lost_litres"),
            percentile("quiet_loss", [0.25, 0.5, 0.75]).alias("quartiles"),
        )
        .withColumns(
            {
                "loss_share": ratio("lost_litres", "sold_litres"),
                "daily_loss": median,
                "leak_suspected": (col("quiet_periods") >= LEAK_MIN_PERIODS)
                & (median >= leak_threshold),
            }
        )
        .drop("quiet_days", "quartiles")
    )


def delivery_shortfalls(periods: DataFrame, notes: DataFrame) -> DataFrame:
    """Compute billed minus received litres for each period with a delivery note.

    ``usual_loss`` is the ``daily_loss`` from ``suspected_tank_leaks``, floored at zero, times the
    days in the period. It is subtracted so that a leak is not reported as a short delivery. Bad
    readings and misdated notes are not corrected.
    """
    daily_loss = F.median("quiet_loss").over(Window.partitionBy(*SITE_FUEL_KEYS))
    usual_loss = F.round(greatest(daily_loss, lit(0.0)) * col("days"), 6)
    billed, inflow, loss_allowance = (
        col(name).cast(_LITRES_DECIMAL_TYPE)
        for name in ("billed_litres", "net_inflow", "usual_loss")
    )
    litre_columns = {
        "billed_litres": billed,
        "net_inflow": inflow,
        "usual_loss": loss_allowance,
        "shortfall_litres": billed - inflow - loss_allowance,
    }
    decimal_columns = named(
        {name: expr.cast(EXACT_LITRES) for name, expr in litre_columns.items()}
    )
    return (
        _with_daily_loss(periods, notes)
        .withColumn("usual_loss", usual_loss)
        .filter(col("deliveries") > 0)
        .select(
            *SITE_FUEL_KEYS, "date", "previous_date", "deliveries", *decimal_columns
        )
    )


def _deduplicate_and_add_join_keys(notes: DataFrame) -> DataFrame:
    join_keys = {
        "site": normalize_name("service_station"),
        "fuel": classify_fuel("product"),
    }
    return notes.distinct().withColumns(join_keys)


def _with_daily_loss(periods: DataFrame, notes: DataFrame) -> DataFrame:
    """Add each period's ``days``, ``quiet`` flag and, if quiet, ``quiet_loss`` per day."""
    return (
        with_deliveries(periods, notes)
        .withColumns({"days": datediff("date", "previous_date"), "quiet": _is_quiet()})
        .withColumn("quiet_loss", when(col("quiet"), ratio(-col("net_inflow"), "days")))
    )


def _is_quiet() -> Column:
    window = Window.partitionBy(*SITE_FUEL_KEYS).orderBy("date")
    inflow = col("net_inflow").cast("double")
    threshold = JUMP_THRESHOLD_RATIO * greatest(
        F.abs("opening_litres"), F.abs("closing_litres")
    ).cast("double")
    unbilled = inflow - coalesce(col("billed_litres").cast("double"), lit(0.0))
    adjacent_gains = (
        coalesce(fn(unbilled).over(window), lit(0.0)) for fn in (lag, lead)
    )
    is_offset = (inflow < -threshold) & any_of(
        2 * gain > -inflow for gain in adjacent_gains
    )
    return coalesce(
        (col("deliveries") == 0) & (inflow <= threshold) & ~is_offset, lit(False)
    )
