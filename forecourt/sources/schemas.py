"""Declared schemas of the source tables. Columns are nullable unless noted otherwise."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()
CENTS = DecimalType(18, 2)
VOLUME = DecimalType(24, 12)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_SCHEMAS = {
    # One row per fuel-card transaction: a sale, top-up, refund or transfer.
    "card_transaction": build_schema(
        created_at=LOCAL_TIME,
        service_station_id=BIGINT,
        service_station=TEXT,
        product=TEXT,
        litres=VOLUME,
        amount=CENTS,
        unit_price=CENTS,
        deleted=INT,
        debit_txn=INT,
        transaction_type=TEXT,
        description=TEXT,
        tid=TEXT,
        pan=TEXT,
        discount=CENTS,
        discount_type=TEXT,
        discount_litre=CENTS,
        company_id=BIGINT,
        customer_id=BIGINT,
    ),
    # One row per coupon redemption attempt.
    "coupon_transaction": build_schema(
        created_at=LOCAL_TIME,
        service_station_id=BIGINT,
        service_station_name=TEXT,
        product=TEXT,
        litres=VOLUME,
        amount=CENTS,
        unit_price=CENTS,
        deleted=INT,
        response_description=TEXT,
    ),
    # One row per cash sale. transacted_at is the event time; created_at is when it was recorded.
    "cash_sale": build_schema(
        transacted_at=LOCAL_TIME,
        created_at=LOCAL_TIME,
        service_stationid=BIGINT,
        service_station=TEXT,
        product=TEXT,
        litres=VOLUME,
        amount=CENTS,
    ),
    # One row per bank terminal payment. The litres column is in hundredths of a litre.
    "swipe_transaction": build_schema(
        created_at=LOCAL_TIME,
        site=TEXT,
        product=TEXT,
        type=TEXT,
        litres=VOLUME,
        amount=CENTS,
    ),
    # One row per daily closing reading of a tank. amount is in litres.
    "site_stock": build_schema(
        date=DATE, service_station=TEXT, product=TEXT, amount=VOLUME
    ),
    # One row per delivery note, in billed litres. delivery_id is non-null; resent notes repeat it.
    "fuel_delivery": build_schema(
        delivery_id=BIGINT, date=DATE, service_station=TEXT, product=TEXT, litres=VOLUME
    ),
    # One row per competitor price near a site, in major currency units per litre.
    "price_comparisons": build_schema(
        date=DATE, site=TEXT, product=TEXT, competitor_price=DecimalType(18, 4)
    ),
    # In these three tables, id is the primary key (unique and non-null).
    "company": build_schema(id=BIGINT, name=TEXT),
    "card_holder": build_schema(id=BIGINT, first_name=TEXT),
    "coupon_booklet": build_schema(id=BIGINT, booklet_number=TEXT, company_id=BIGINT),
    # One row per prepaid coupon.
    "coupon": build_schema(
        barcode=TEXT, coupon_booklet_id=BIGINT, activation_date=LOCAL_TIME, status=TEXT
    ),
    # One row per bank-card payment. txn_id is unique and non-null; is_fraud is null until labelled.
    "fraud_transaction": build_schema(
        txn_id=BIGINT,
        transaction_amount=DOUBLE,
        account_age_days=INT,
        num_transactions_today=INT,
        avg_transaction_amount=DOUBLE,
        time_since_last_transaction=DOUBLE,
        merchant_category=TEXT,
        weekend_transaction=INT,
        is_fraud=INT,
    ),
    # One row per line of an archived daily-sales CSV file. All columns are non-null.
    "export_archive": build_schema(
        file_name=TEXT, line_no=BIGINT, report=TEXT, exported_on=DATE, csv_line=TEXT
    ),
}


class SiteColumns(NamedTuple):
    """Names of a table's event time, site name and optional station ID columns."""

    time: str
    site_name: str
    station_id: str | None = None


SALES_TABLES = {
    "coupon_transaction": SiteColumns(
        "created_at", "service_station_name", "service_station_id"
    ),
    "card_transaction": SiteColumns(
        "created_at", "service_station", "service_station_id"
    ),
    "cash_sale": SiteColumns("transacted_at", "service_station", "service_stationid"),
    "swipe_transaction": SiteColumns("created_at", "site"),
}

SITE_TABLES = SALES_TABLES | {
    "site_stock": SiteColumns("date", "service_station"),
    "price_comparisons": SiteColumns("date", "site"),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has a different type."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` if any declared column of ``table`` is missing or mistyped."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in SOURCE_SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
