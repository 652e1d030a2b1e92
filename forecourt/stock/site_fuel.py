"""Shared join keys for stock, sales and prices, since not all of them have a station ID."""

from pyspark.sql import DataFrame

from forecourt.functions.text import classify_fuel, normalize_name
from forecourt.operators.filters import filter_present

SITE_FUEL_KEYS = ("site", "fuel")


def with_site_and_fuel(df: DataFrame, site_name: str) -> DataFrame:
    """Set ``site`` to the normalized site name, add ``fuel`` and drop rows where either is null."""
    return (
        filter_present(df, site_name)
        .withColumns(
            {"site": normalize_name(site_name), "fuel": classify_fuel("product")}
        )
        .transform(filter_present, "fuel")
    )
