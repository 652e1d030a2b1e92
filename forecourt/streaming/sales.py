"""Sales reports from the live feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.dates import hour_start
from forecourt.functions.measures import EXACT_LITRES, sum_or_zero
from forecourt.functions.text import has_token
from forecourt.operators.filters import filter_date_range, filter_equals, filter_present
from forecourt.reports.customers import company_fuel, discounted_transactions
from forecourt.reports.daily_sales import REDEEMED_TOKEN
from forecourt.sales.channels import line_totals, build_sale_lines
from forecourt.settings import LOOKBACK_DAYS
from forecourt.sources.tables import Tables
from forecourt.streaming.feeds import StreamSink

_STATION_HOUR_KEYS = ("hour_start", "service_station_id")


def start_channel_litres(
    feeds: Tables,
    as_of: date,
    destination: StreamSink,
    days: int | None = LOOKBACK_DAYS,
) -> StreamingQuery:
    """Upsert litres and revenue per day and channel for the ``days`` up to ``as_of``."""
    lines = filter_date_range(
        build_sale_lines(feeds, as_of, days), "sale_date", None, as_of
    )
    key = ("sale_date", "channel")
    return destination.upsert(lines.groupBy(*key).agg(*line_totals()), key)


def start_coupon_redemptions(
    coupon_txn: DataFrame, destination: StreamSink
) -> StreamingQuery:
    """Maintain counts of coupon attempts, successes and failures per hour and station.

    Duplicate rows are counted once, no matter how late they arrive.
    """
    attempts = filter_present(filter_equals(coupon_txn, deleted=0), "created_at")
    return destination.add_distinct(
        attempts, _STATION_HOUR_KEYS, _hourly_redemptions, _aggregate_hourly_totals
    )


def read_coupon_redemptions(spark: SparkSession, destination: StreamSink) -> DataFrame:
    """Read the current hourly totals, dropping the decimal sum used for incremental updates."""
    return destination.read(spark).drop("exact_litres")


def start_discounted_transactions(
    card: DataFrame,
    company: DataFrame,
    card_holder: DataFrame,
    as_of: date,
    destination: StreamSink,
    days: int | None = LOOKBACK_DAYS,
) -> StreamingQuery:
    """Append discounted card transactions to the discount report, with names from static tables."""
    return destination.append(
        discounted_transactions(card, company, card_holder, as_of, days)
    )


def start_company_fuel(
    card: DataFrame,
    company: DataFrame,
    as_of: date,
    destination: StreamSink,
    days: int | None = LOOKBACK_DAYS,
) -> StreamingQuery:
    """Incrementally update the company fuel report. Its state is one row per day and company."""
    report = company_fuel(company, card, as_of, days)
    return destination.upsert(report, key=("date", "company_name"))


def _hourly_redemptions(attempts: DataFrame) -> DataFrame:
    is_redeemed = has_token("response_description", REDEEMED_TOKEN, ignore_case=True)
    derived_columns = {
        "hour_start": hour_start("created_at"),
        "attempts": lit(1),
        "successes": is_redeemed.cast("int"),
        "exact_litres": when(is_redeemed, col("litres")),
    }
    return _aggregate_hourly_totals(attempts.withColumns(derived_columns))


def _aggregate_hourly_totals(hours: DataFrame) -> DataFrame:
    return hours.groupBy(*_STATION_HOUR_KEYS).agg(
        sum_or_zero("attempts").alias("attempts"),
        sum_or_zero("successes").alias("successes"),
        (sum_or_zero("attempts") - sum_or_zero("successes")).alias("failures"),
        sum_or_zero("exact_litres").cast("double").alias("litres"),
        sum_or_zero("exact_litres").cast(EXACT_LITRES).alias("exact_litres"),
    )
