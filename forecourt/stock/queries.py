"""Run the stock and price analytics on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.filters import filter_trailing
from forecourt.reports.daily_sales import card_lines
from forecourt.reports.sites import closing_stock
from forecourt.sales.channels import build_sale_lines
from forecourt.settings import DEFAULT_RUN_DATE, LOOKBACK_DAYS
from forecourt.sources.files import join_path
from forecourt.sources.tables import ParquetTables, read_table
from forecourt.sources.workspace import materialize, resolve_output_dir, write_table
from forecourt.stock import levels, losses, prices


def stock_daily_filled(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return forward-filled stock levels per station, product and day for the last 300 days."""
    report = closing_stock(read_table(spark, data_dir, "site_stock"), as_of)
    return levels.stock_daily_filled(report, as_of)


def stock_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Infer deliveries and losses from the last 300 days of readings and sales."""
    return levels.stock_reconciliation(
        *_load_readings_and_sale_lines(spark, data_dir, as_of)
    )


def suspected_tank_leaks(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    days: int | None = None,
) -> DataFrame:
    """Compute losses per site and fuel, and flag persistent losses as suspected leaks.

    Covers all history up to the run date, or only the last ``days`` if given.
    """
    periods = levels.stock_periods(
        *_load_readings_and_sale_lines(spark, data_dir, as_of, days)
    )
    return losses.suspected_tank_leaks(
        periods, read_table(spark, data_dir, "fuel_delivery")
    )


def delivery_shortfalls(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    days: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare billed and received litres, adjusting for each tank's usual loss.

    Covers all history up to the run date, or only the last ``days`` if given. Delivery notes that
    cannot be reconciled with those readings are written to the table ``<out_dir>/unmatched_notes``.
    """
    periods = materialize(
        levels.stock_periods(
            *_load_readings_and_sale_lines(spark, data_dir, as_of, days)
        )
    )
    notes = read_table(spark, data_dir, "fuel_delivery")
    path = join_path(resolve_output_dir(spark, out_dir), "unmatched_notes")
    write_table(losses.unmatched_notes(periods, notes), path)
    return losses.delivery_shortfalls(periods, notes)


def stock_days_of_cover(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate how many days each site's latest diesel and petrol stock will last."""
    return levels.stock_days_of_cover(
        *_load_readings_and_sale_lines(spark, data_dir, as_of)
    )


def competitor_price_gap(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare the last 300 days of card prices with the latest known competitor prices."""
    tables = ParquetTables(spark, data_dir)
    lines = card_lines(tables["card_transaction"], as_of)
    return prices.competitor_price_gap(lines, tables["price_comparisons"])


def pump_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full diesel and petrol price history for each station."""
    return prices.pump_price_periods(read_table(spark, data_dir, "card_transaction"))


def off_price_terminals(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_RUN_DATE,
    days: int | None = None,
) -> DataFrame:
    """Return the card terminals that charged a price other than their station's effective price.

    Covers the whole table, or only the last ``days`` before the run date if given.
    """
    card = read_table(spark, data_dir, "card_transaction")
    if days is not None:
        card = filter_trailing(card, "created_at", as_of, days)
    return prices.off_price_terminals(card)


def _load_readings_and_sale_lines(
    spark: SparkSession, data_dir: str, as_of: date, days: int | None = LOOKBACK_DAYS
) -> tuple[DataFrame, DataFrame]:
    tables = ParquetTables(spark, data_dir)
    readings = filter_trailing(tables["site_stock"], "date", as_of, days)
    return readings, build_sale_lines(tables, as_of, days)
