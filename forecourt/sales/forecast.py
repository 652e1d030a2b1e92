"""Forecast each site's daily litres from a level and multiplicative weekday seasonality.

The level is a deseasonalized, exponentially weighted mean. Each site's seasonality is shrunk
toward the network-wide seasonality, which stabilizes it for sites with sparse sales. All sites
are fitted together in two aggregations.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    max_by,
    transform,
    when,
)

from forecourt.functions.measures import ratio, ratio_or_zero, sum_or_zero
from forecourt.sales.trends import site_litres_series
from forecourt.sources.workspace import materialize

WEEKDAYS = range(7)
HORIZON_DAYS = 14
HALF_LIFE_DAYS = 21

# Prior weight of the network-wide seasonality, as an equivalent number of site days with sales.
NETWORK_WEIGHT_DAYS = 280

# Treat a site as closed when the probability of its trailing run of no-sales days falls below this.
CLOSURE_PROBABILITY_THRESHOLD = 1e-4


def fit_demand(
    history_df: DataFrame, forecast_start: date, half_life: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Fit the demand model and return each site's ``expected`` litres for Monday to Sunday.

    ``history_df`` contains the rows of ``site_litres_series`` dated before ``forecast_start``.
    """
    history_df = history_df.withColumn(
        "litres", greatest(col("litres").cast("double"), lit(0.0))
    )
    network_factors = _network_seasonality(history_df)
    decay_weight = F.pow(0.5, datediff(lit(forecast_start), "sale_date") / half_life)
    site_stats_df = history_df.groupBy("site").agg(
        count("*").alias("days"),
        count_if(col("days_without_sales") == 0).alias("selling_days"),
        max_by("days_without_sales", "sale_date").alias("silent_days"),
        F.sum(decay_weight * col("litres")).alias("recent_litres"),
        array(
            *(sum_or_zero(decay_weight, _is_on_weekday(day)) for day in WEEKDAYS)
        ).alias("recent_days"),
        _weekday_seasonality().alias("own_pattern"),
    )
    site_weight = col("selling_days") / (col("selling_days") + NETWORK_WEIGHT_DAYS)
    seasonal_factors = [
        site_weight * col("own_pattern")[day] + (1 - site_weight) * network_factors[day]
        for day in WEEKDAYS
    ]
    exposure = sum(col("recent_days")[day] * col("pattern")[day] for day in WEEKDAYS)
    level = when(_is_likely_closed(), 0.0).otherwise(
        ratio_or_zero("recent_litres", exposure)
    )
    return site_stats_df.withColumn("pattern", array(*seasonal_factors)).select(
        "site", transform("pattern", lambda factor: level * factor).alias("expected")
    )


def forecast_site_litres(
    lines_df: DataFrame, forecast_start: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast ``days`` days from ``forecast_start`` for each site with earlier sales.

    The model is fitted only on earlier sales. The output also includes actuals and a seasonal
    naive baseline: litres sold on the same weekday in the week before ``forecast_start``.
    """
    series_df = materialize(
        site_litres_series(lines_df, forecast_start + timedelta(days - 1))
    )
    sale_date = col("sale_date")
    weekday = F.weekday("sale_date")
    history_df = series_df.filter(sale_date < lit(forecast_start))
    last_week_df = history_df.filter(
        sale_date >= lit(forecast_start - timedelta(7))
    ).select("site", weekday.alias("weekday"), col("litres").alias("baseline"))
    return (
        series_df.filter(sale_date >= lit(forecast_start))
        .withColumn("weekday", weekday)
        .join(fit_demand(history_df, forecast_start), "site")
        .join(last_week_df, ["site", "weekday"], "left")
        .select(
            "site",
            "sale_date",
            col("litres").cast("double").alias("actual_litres"),
            coalesce("baseline", lit(0)).cast("double").alias("baseline_litres"),
            col("expected")[col("weekday")].alias("forecast_litres"),
        )
    )


def _is_on_weekday(weekday: int) -> Column:
    return F.weekday("sale_date") == weekday


def _weekday_seasonality() -> Column:
    """Return an aggregate of each weekday's mean litres / overall mean, or 1 where undefined."""
    factors = (
        ratio(avg(when(_is_on_weekday(day), col("litres"))), avg("litres"))
        for day in WEEKDAYS
    )
    return array(*(coalesce(factor, lit(1.0)) for factor in factors))


def _network_seasonality(history_df: DataFrame) -> list[float]:
    return history_df.agg(_weekday_seasonality()).first()[0]


def _is_likely_closed() -> Column:
    """Flag sites whose trailing run of no-sales days is improbable given past sales frequency."""
    open_days = col("days") - col("silent_days")
    no_sales_probability = (open_days - col("selling_days") + 1) / (open_days + 2)
    return F.pow(no_sales_probability, "silent_days") < CLOSURE_PROBABILITY_THRESHOLD
