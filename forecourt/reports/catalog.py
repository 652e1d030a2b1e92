"""Report catalog: each report's source tables, schema and sort order, plus CSV I/O."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import asc, count, desc, xxhash64
from pyspark.sql.types import StructType

from forecourt.functions.text import FUEL_BUCKETS
from forecourt.reports import customers, daily_sales, lubricants, sites
from forecourt.sources.files import exists
from forecourt.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    LOCAL_TIME,
    TEXT,
    build_schema,
)
from forecourt.sources.tables import Tables
from forecourt.sources.text_files import read_csv, write_csv


@dataclass(frozen=True)
class ReportSpec:
    """A report definition. ``build`` takes the ``sources`` in order, then the run date."""

    build: Callable[..., DataFrame]
    sources: tuple[str, ...]
    schema: StructType
    order_by: tuple[str, ...] = ()
    newest_first: bool = False

    @property
    def date_column(self) -> str:
        """The name of the report's only date or timestamp column."""
        return next(f.name for f in self.schema if f.dataType in (DATE, LOCAL_TIME))

    def compute(self, tables: Tables, as_of: date) -> DataFrame:
        """Build the report for a run date."""
        return self.build(*(tables[source] for source in self.sources), as_of)


_METRIC_FIELDS = {"total_litres": DOUBLE, "total_amount": DOUBLE, "avg_price": DOUBLE}
_STATION_SALES_SCHEMA = build_schema(
    sale_date=DATE,
    service_station_id=BIGINT,
    service_station_name=TEXT,
    product=TEXT,
    **_METRIC_FIELDS,
)
_SITE_SALES_SCHEMA = build_schema(
    sale_date=DATE, site_id=TEXT, site_name=TEXT, product=TEXT, **_METRIC_FIELDS
)
_BUCKET_SUM_FIELDS = {
    f"{b.name}_{unit}": DOUBLE for b in FUEL_BUCKETS for unit in ("amount", "litres")
}

REPORTS = {
    "coupon_sales": ReportSpec(
        daily_sales.coupon_sales, ("coupon_transaction",), _STATION_SALES_SCHEMA
    ),
    "card_sales": ReportSpec(
        daily_sales.card_sales, ("card_transaction",), _STATION_SALES_SCHEMA
    ),
    "cash_sales": ReportSpec(
        daily_sales.cash_sales,
        ("cash_sale",),
        _SITE_SALES_SCHEMA,
        order_by=("sale_date",),
    ),
    "swipe_sales": ReportSpec(
        daily_sales.swipe_sales,
        ("swipe_transaction",),
        _SITE_SALES_SCHEMA,
        order_by=("sale_date",),
    ),
    "closing_stock": ReportSpec(
        sites.closing_stock,
        ("site_stock",),
        build_schema(
            date=DATE, service_station=TEXT, product=TEXT, closing_stock_litres=DOUBLE
        ),
        order_by=("date",),
        newest_first=True,
    ),
    "price_history": ReportSpec(
        sites.price_history,
        ("price_comparisons",),
        build_schema(date=DATE, site=TEXT, product=TEXT, price=DOUBLE),
        order_by=("date",),
        newest_first=True,
    ),
    "discounted_transactions": ReportSpec(
        customers.discounted_transactions,
        ("card_transaction", "company", "card_holder"),
        build_schema(
            created_at=LOCAL_TIME,
            name=TEXT,
            first_name=TEXT,
            description=TEXT,
            amount=DOUBLE,
            discount=DOUBLE,
            discount_type=TEXT,
            litres=DOUBLE,
            pan=TEXT,
            unit_price=DOUBLE,
            discount_litre=DOUBLE,
        ),
        order_by=("created_at",),
        newest_first=True,
    ),
    "expired_coupons": ReportSpec(
        customers.expired_coupons,
        ("coupon", "coupon_booklet", "company"),
        build_schema(
            barcode=TEXT,
            booklet_number=TEXT,
            activation_date=LOCAL_TIME,
            company_name=TEXT,
            coupon_status=TEXT,
        ),
    ),
    "lubricants_cash": ReportSpec(
        lubricants.lubricants_cash,
        ("cash_sale",),
        build_schema(created_at=LOCAL_TIME, product=TEXT, amount=DOUBLE),
    ),
    "lubricants_card": ReportSpec(
        lubricants.lubricants_card,
        ("card_transaction",),
        build_schema(
            created_at=LOCAL_TIME, description=TEXT, product=TEXT, amount=DOUBLE
        ),
    ),
    "company_fuel": ReportSpec(
        customers.company_fuel,
        ("company", "card_transaction"),
        build_schema(date=DATE, company_name=TEXT, **_BUCKET_SUM_FIELDS),
        order_by=("date", "company_name"),
    ),
}

DASHBOARD_REPORTS = tuple(
    name for name in REPORTS if not name.startswith("lubricants_")
)


def sort_report(df: DataFrame, report: str) -> DataFrame:
    """Sort a report by its ``order_by`` columns, if any.

    Ties are broken by a row hash, which spreads a heavily skewed date across many tasks.
    """
    spec = REPORTS[report]
    if not spec.order_by:
        return df
    direction = desc if spec.newest_first else asc
    return df.orderBy(*map(direction, spec.order_by), xxhash64(*df.columns))


def write_report_csv(df: DataFrame, path: str, report: str) -> int:
    """Write a report in its sort order to a directory of CSV files and return the row count."""
    observation = Observation()
    write_csv(
        sort_report(df, report).observe(observation, count("*").alias("records")), path
    )
    return observation.get["records"]


def read_report_csv(spark: SparkSession, path: str, report: str) -> DataFrame:
    """Read a report with its declared schema from ``path``, falling back to ``<path>.csv``.

    ``path`` may be a file or a directory. A header-only file is read as an empty report.
    """
    return read_csv(
        spark, path if exists(spark, path) else f"{path}.csv", REPORTS[report].schema
    )
