"""Derive pump prices from card sales and compare them with competitor prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    min_by,
    nullif,
    struct,
    trim,
    when,
)

from forecourt.functions.dates import sale_day
from forecourt.functions.measures import (
    from_hundredths,
    mean,
    ratio,
    sum_or_zero,
    whole_units,
)
from forecourt.functions.text import classify_fuel, normalize_name
from forecourt.operators.filters import filter_present
from forecourt.operators.series import join_as_of
from forecourt.reports.daily_sales import STATION_DAY_KEYS, is_card_debit
from forecourt.sources.workspace import materialize
from forecourt.stock.site_fuel import SITE_FUEL_KEYS, with_site_and_fuel

STUCK_PRICE_MIN_SALES = 3

_STATION_FUEL_DAY_KEYS = ["service_station_id", "fuel", "day"]
_STATION_PRODUCT_DAY_KEYS = ["service_station_id", "product", "day"]


def competitor_price_gap(card_lines: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Compare each site's daily card price with its latest competitor price as of that day.

    Competitor prices never expire. Daily card report rows with null litres or amount are excluded.
    """
    sum_exprs = [F.sum("litres").alias("litres"), F.sum("amount").alias("amount")]
    own_prices = (
        card_lines.groupBy(*STATION_DAY_KEYS)
        .agg(*sum_exprs)
        .transform(filter_present, "litres", "amount")
        .transform(with_site_and_fuel, "service_station_name")
        .groupBy(*SITE_FUEL_KEYS, "sale_date")
        .agg(*sum_exprs)
        .filter(col("litres") > 0)
        .select(
            *SITE_FUEL_KEYS,
            "sale_date",
            ratio(whole_units("amount"), "litres").alias("own_price"),
        )
    )
    competitor_prices = (
        filter_present(comparisons, "date", "competitor_price")
        .transform(with_site_and_fuel, "site")
        .groupBy(*SITE_FUEL_KEYS, col("date").alias("survey_date"))
        .agg(mean("competitor_price").alias("competitor_price"))
    )
    return join_as_of(
        own_prices, competitor_prices, SITE_FUEL_KEYS, "sale_date", "survey_date"
    ).withColumn("price_ratio", ratio("own_price", "competitor_price"))


def pump_price_periods(card: DataFrame) -> DataFrame:
    """Return each station's price history as validity periods, which can span days without sales.

    Each day uses its modal price, so that a terminal with a stale price is ignored.
    """
    keys = ("service_station_id", "fuel")
    pump_window = Window.partitionBy(*keys)
    day_window = pump_window.orderBy("day")
    period_window = pump_window.orderBy("valid_from")
    price_changed = ~col("pump_price").eqNullSafe(lag("pump_price").over(day_window))
    return (
        _get_daily_modal_prices(_filter_fuel_debits(card))
        .withColumn("change_day", when(price_changed, col("day")))
        .withColumn("valid_from", F.max("change_day").over(day_window))
        .groupBy(*keys, "valid_from", from_hundredths("pump_price").alias("price"))
        .agg(count("*").alias("sale_days"))
        .select(
            *keys,
            "valid_from",
            lead("valid_from").over(period_window).alias("valid_to"),
            "price",
            lag("price").over(period_window).alias("previous_price"),
            "sale_days",
        )
    )


def off_price_terminals(card: DataFrame) -> DataFrame:
    """Return terminals whose price differed from the station's effective price at the time of sale.

    ``undercharged`` and ``overcharged`` are the price differences times the litres sold.
    ``stuck_days`` distinguishes persistent mispricing from occasional errors: it counts the days on
    which most of a terminal's sales, and at least ``STUCK_PRICE_MIN_SALES``, were mispriced.

    Sales with a null or blank ``tid`` are grouped into one row per station, with a null ``tid``
    and null ``stuck_days``. They are not used to determine the effective price.
    """
    normalized = {
        "product": normalize_name("product"),
        "tid": nullif(trim("tid"), lit("")),
    }
    sales = _filter_fuel_debits(card).withColumns(normalized)
    before_change = col("created_at") < col("changed_at")
    effective_price = when(before_change, col("earlier_price")).otherwise(
        col("closing_price")
    )
    price_diff = from_hundredths(col("unit_price") - effective_price)
    litres = col("litres")
    off_price_sales = col("off_price_sales")
    stuck_days = count_if(
        (off_price_sales >= STUCK_PRICE_MIN_SALES)
        & (2 * off_price_sales > col("fuel_sales"))
    )
    return (
        sales.join(
            materialize(_get_effective_prices(sales)), _STATION_PRODUCT_DAY_KEYS, "left"
        )
        .groupBy("service_station_id", "tid", "day")
        .agg(
            count("*").alias("fuel_sales"),
            count_if(price_diff != 0).alias("off_price_sales"),
            sum_or_zero(-price_diff * litres, price_diff < 0).alias("undercharged"),
            sum_or_zero(price_diff * litres, price_diff > 0).alias("overcharged"),
        )
        .groupBy("service_station_id", "tid")
        .agg(
            *(F.sum(name).alias(name) for name in ("fuel_sales", "off_price_sales")),
            F.max(when(off_price_sales > 0, col("day"))).alias("last_off_price"),
            *(F.sum(name).alias(name) for name in ("undercharged", "overcharged")),
            when(col("tid").isNotNull(), stuck_days).alias("stuck_days"),
        )
        .filter(off_price_sales > 0)
    )


def _get_effective_prices(sales: DataFrame) -> DataFrame:
    """Return the effective prices per station, product and day.

    ``closing_price`` is the price on which most terminals ended the day; ties go to the most
    recently adopted price. It applies from its first sale (``changed_at``), or all day if it matches
    the previous day's close. Until then ``earlier_price``, the most frequent earlier price, applies.
    """
    station, product, _ = _STATION_PRODUCT_DAY_KEYS
    day_window = Window.partitionBy(*_STATION_PRODUCT_DAY_KEYS)
    history_window = Window.partitionBy(station, product).orderBy("day")
    terminal_window = Window.partitionBy(station, product, "tid").orderBy(
        "last_at", "unit_price"
    )
    is_new_price = ~col("unit_price").eqNullSafe(
        lag("unit_price").over(terminal_window)
    )
    is_last = col("last_at") == F.max("last_at").over(
        Window.partitionBy(*_STATION_PRODUCT_DAY_KEYS, "tid")
    )
    ranking_key = struct("terminals", "adopted_at", "sales", "unit_price", "first_at")
    earlier_candidate = when(
        col("first_at") < col("closing.first_at"), struct("sales", "unit_price")
    )
    price_changed = ~col("closing_price").eqNullSafe(
        lag("closing_price").over(history_window)
    )
    return (
        filter_present(sales, "tid")
        .groupBy(*_STATION_PRODUCT_DAY_KEYS, "tid", "unit_price")
        .agg(
            count("*").alias("sales"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        # Shuffle once for all later steps, which have at most one row per day, terminal and price.
        .repartition(station, product)
        .withColumns(
            {"adopted_at": when(is_new_price, col("first_at")), "is_last": is_last}
        )
        .withColumn("adopted_at", F.max("adopted_at").over(terminal_window))
        .groupBy(*_STATION_PRODUCT_DAY_KEYS, "unit_price")
        .agg(
            count_if("is_last").alias("terminals"),
            F.max(when(col("is_last"), col("adopted_at"))).alias("adopted_at"),
            F.sum("sales").alias("sales"),
            F.min("first_at").alias("first_at"),
        )
        .withColumn("closing", F.max(ranking_key).over(day_window))
        .groupBy(*_STATION_PRODUCT_DAY_KEYS)
        .agg(
            F.max(earlier_candidate)["unit_price"].alias("earlier_price"),
            F.max("closing.first_at").alias("changed_at"),
            F.max("closing.unit_price").alias("closing_price"),
        )
        .withColumn("changed_at", when(price_changed, col("changed_at")))
    )


def _get_daily_modal_prices(debits: DataFrame) -> DataFrame:
    """Return the most frequent ``unit_price`` per station, fuel and day; ties go to the lowest."""
    return (
        debits.groupBy(*_STATION_FUEL_DAY_KEYS, "unit_price")
        .agg(count("*").alias("sales"))
        .groupBy(*_STATION_FUEL_DAY_KEYS)
        .agg(
            min_by("unit_price", struct(-col("sales"), "unit_price")).alias(
                "pump_price"
            )
        )
    )


def _filter_fuel_debits(card: DataFrame) -> DataFrame:
    return (
        card.filter(is_card_debit())
        .withColumns({"fuel": classify_fuel("product"), "day": sale_day("created_at")})
        .transform(
            filter_present, "created_at", "service_station_id", "unit_price", "fuel"
        )
    )
