"""Builders for small test source tables. All names, card numbers and barcodes are synthetic."""

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType

from forecourt.session import create_local_dataframe
from forecourt.sources.schemas import DATE, DOUBLE, LOCAL_TIME, SOURCE_SCHEMAS

AS_OF = date(2025, 5, 31)

# Defaults for all tables: 20 litres of diesel for 30.00, which passes every report's filters.
COLUMN_DEFAULTS = {
    "created_at": "2025-05-05 10:00",
    "transacted_at": "2025-05-05 10:00",
    "date": "2025-05-05",
    "service_station_id": 1,
    "service_stationid": 1,
    "service_station": "North",
    "service_station_name": "North",
    "site": "NORTH",
    "product": "DIESEL",
    "litres": 20,
    "amount": 3000,
    "unit_price": 150,
    "competitor_price": 1.5,
    "deleted": 0,
    "debit_txn": 1,
    "transaction_type": "SALE",
    "description": "POS SALE",
    "response_description": "Success",
    "type": "SWIPE",
    "tid": "T1",
    "pan": "CARD-1",
    "discount": 100,
    "discount_type": "PER_LITRE",
    "discount_litre": 5,
    "id": 1,
    "company_id": 1,
    "customer_id": 1,
    "coupon_booklet_id": 1,
    "name": "Acme",
    "first_name": "Sam",
    "booklet_number": "B-1",
    "barcode": "0001",
    "activation_date": "2025-01-01",
    "status": "ACTIVE",
    "transaction_amount": 50,
    "account_age_days": 400,
    "num_transactions_today": 2,
    "avg_transaction_amount": 40,
    "time_since_last_transaction": 12,
    "merchant_category": "gas",
    "weekend_transaction": 0,
    "is_fraud": 0,
    "file_name": "a.csv",
    "report": "card_sales",
    "exported_on": "2019-03-31",
}


def table(
    spark: SparkSession, name: str, /, *rows: dict, **column_values: list
) -> DataFrame:
    """Build a source table from the column defaults and the given overrides.

    Pass overrides as one dict per row or one list per column. Transaction IDs and line
    numbers auto-increment.
    """
    rows += tuple(
        dict(zip(column_values, values))
        for values in zip(*column_values.values(), strict=True)
    )
    schema = SOURCE_SCHEMAS[name]
    assert all(
        set(row) <= set(schema.names) for row in rows
    ), f"not all columns of {name}"
    full_rows = [
        COLUMN_DEFAULTS | {"txn_id": n + 1, "line_no": n + 2} | row
        for n, row in enumerate(rows)
    ]
    typed_rows = (
        [_coerce_value(row[f.name], f.dataType) for f in schema] for row in full_rows
    )
    return create_local_dataframe(spark, typed_rows, schema)


def build_source_tables(
    spark: SparkSession, **rows: list[dict]
) -> dict[str, DataFrame]:
    """Build all source tables, leaving unspecified ones empty."""
    return {name: table(spark, name, *rows.get(name, [])) for name in SOURCE_SCHEMAS}


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def day(text: str) -> date:
    """Parse an ISO 8601 date."""
    return date.fromisoformat(text)


def collect_sorted_column(df: DataFrame, name: str) -> list:
    """Collect a column's values, sorted with nulls first."""
    values = [value for (value,) in df.select(name).collect()]
    return sorted(values, key=lambda value: (value is not None, value))


def read_csv_records(directory: Path) -> tuple[list[str], list[list[str]]]:
    """Read the header and records of a CSV directory independently of Spark."""
    headers, records = [], []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *body = csv.reader(file)
        headers.append(header)
        records += body
    assert headers and all(header == headers[0] for header in headers)
    return headers[0], records


def get_parquet_mtimes(directory: Path) -> dict[str, int]:
    """Map the relative path of each Parquet file under a directory to its modification time."""
    return {
        str(p.relative_to(directory)): p.stat().st_mtime_ns
        for p in directory.rglob("*.parquet")
    }


def _coerce_value(value: object, data_type: DataType) -> object:
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if data_type == DOUBLE:
        return float(value)
    if isinstance(value, str) and data_type in (DATE, LOCAL_TIME):
        return day(value) if data_type == DATE else at(value)
    return value
