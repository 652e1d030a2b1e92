"""Bringing the four sales channels together, as daily report rows or as single sale lines."""

from collections.abc import Callable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, upper, year

from forecourt.functions.measures import from_hundredths, sum_or_zero
from forecourt.operators.filters import filter_date_range
from forecourt.operators.joins import union_all
from forecourt.reports import daily_sales
from forecourt.reports.catalog import REPORTS
from forecourt.settings import LOOKBACK_DAYS
from forecourt.sources.tables import Tables


class Channel(NamedTuple):
    """A way to pay: its source table, its daily report and the rule for what counts as a sale."""

    table: str
    report: str
    lines: Callable[[DataFrame, date, int | None], DataFrame]


CHANNELS = {
    "Coupon": Channel("coupon_transaction", "coupon_sales", daily_sales.coupon_lines),
    "Card": Channel("card_transaction", "card_sales", daily_sales.card_lines),
    "Cash": Channel("cash_sale", "cash_sales", daily_sales.cash_lines),
    "Swipe": Channel("swipe_transaction", "swipe_sales", daily_sales.swipe_lines),
}

# The daily sales report of each channel, by channel name.
ChannelReports = Mapping[str, DataFrame]

_LINE_COLUMNS = ("channel", "sale_date", "site_name", "product", "litres", "amount")


def build_channel_reports(
    tables: Tables, as_of: date, days: int | None = LOOKBACK_DAYS
) -> ChannelReports:
    """Compute each channel's daily sales report."""
    return {
        name: REPORTS[channel.report].build(tables[channel.table], as_of, days)
        for name, channel in CHANNELS.items()
    }


def union_channels(reports: ChannelReports) -> DataFrame:
    """All report rows with their ``channel``. Each leaves the other pair of site columns null."""
    return union_all(
        rows.withColumn("channel", lit(name)) for name, rows in reports.items()
    )


def sales_detail(
    reports: ChannelReports, start: date | None, end: date | None
) -> DataFrame:
    """All channels' report rows in a date range, without saying which channel each is from."""
    return filter_date_range(union_all(reports.values()), "sale_date", start, end)


def sales_ledger(reports: ChannelReports) -> DataFrame:
    """All report rows with one site id and name, the channel in capitals, and the year."""
    site_id = coalesce(col("service_station_id").cast("string"), "site_id")
    return union_channels(reports).select(
        "sale_date",
        site_id.alias("service_station_id"),
        coalesce("service_station_name", "site_name").alias("site_name"),
        "product",
        "total_litres",
        "total_amount",
        "avg_price",
        upper("channel").alias("channel"),
        year("sale_date").alias("year"),
    )


def build_sale_lines(
    tables: Tables, as_of: date, days: int | None = LOOKBACK_DAYS
) -> DataFrame:
    """The transactions behind all four reports, with exact ``litres`` and ``amount`` in cents.

    Totals over lines equal totals over the reports, but need one shuffle rather than five and
    read no site or product column that they do not group by.
    """
    return union_all(
        channel.lines(tables[channel.table], as_of, days)
        .withColumnRenamed("service_station_name", "site_name")
        .withColumn("channel", lit(name))
        .select(*_LINE_COLUMNS)
        for name, channel in CHANNELS.items()
    )


def reports_to_sale_lines(reports: ChannelReports) -> DataFrame:
    """Report rows in the shape of ``sale_lines``, for when only the exports are at hand."""
    exact = {
        "site_name": coalesce("service_station_name", "site_name"),
        "litres": col("total_litres").cast("decimal(28,14)"),
        "amount": col("total_amount").cast("decimal(24,4)") * 100,
    }
    return union_channels(reports).withColumns(exact).select(*_LINE_COLUMNS)


def line_totals() -> list[Column]:
    """Aggregates over lines: ``total_litres``, and ``total_amount`` in whole currency units."""
    return [
        sum_or_zero("litres").cast("double").alias("total_litres"),
        from_hundredths(sum_or_zero("amount")).alias("total_amount"),
    ]


def channel_litres() -> dict[str, Column]:
    """Aggregates over lines: ``coupon_litres``, ``card_litres`` and so on."""
    return {
        f"{name.lower()}_litres": sum_or_zero("litres", col("channel") == name).cast(
            "double"
        )
        for name in CHANNELS
    }


def aggregate_daily_channel_lines(lines: DataFrame) -> DataFrame:
    """Lines added up to one per day and channel, without site or product."""
    return lines.groupBy("sale_date", "channel").agg(
        sum_or_zero("litres").alias("litres"), sum_or_zero("amount").alias("amount")
    )
