"""Generate synthetic source rows by sampling each column from a small set of edge-case values.

Low cardinality yields many ties, duplicates and null keys. The values target the boundary
conditions of the report rules.
"""

import math
import random

from pyspark.sql import SparkSession

from forecourt.sources.schemas import SOURCE_SCHEMAS
from forecourt.sources.tables import read_table, table_path
from tests.building import table

_DAYS = """2000-01-01 2020-05-31 2024-05-31 2024-07-28 2024-08-03 2024-08-04 2024-10-01 2024-11-30
    2025-02-28 2025-03-31 2025-05-01 2025-05-24 2025-05-31 2025-06-01 2031-01-01""".split()
_TIMES_OF_DAY = ["00:00", "00:00", "00:00:00.000001", "00:10", "23:59:59.999999"]
_TIMESTAMPS = [f"{day} {time_of_day}" for day in _DAYS for time_of_day in _TIMES_OF_DAY]
_SITES = ["Côte", "Côte", " CÔTE ", "", "  ", "\tCôte", 'Mill, "Old"\\', "Мост\r\n2"]
_PRODUCTS = [
    "DIESEL",
    "petrol",
    "usd diesel litres",
    "USD PETROL LITRES",
    "Cripps Diesel USD",
]
_PRODUCTS += ["PETROL/DIESEL", "OIL", "oil ", "Battery", ""]
_IDS = [1, -1, -2, -3, 2**62]
_AMOUNTS = [0, 1, "0.01", 3000, -3000, 60_000, "123456.78"]
_NUMBERS = [0, 0.1, 7, 500, 500.01, -3, 9e5, math.nan, math.inf, -math.inf]
_CSV_FIELD_VALUES = [
    ["2019-01-01", "2019-01-01 12:00:00", '"2019-02-01"', "2019-02-30", ""],
    ["1", "", '""'],
    ["a", '"a, ""b"""', "a", "a", '"a'],
    ["x", "x", "x", "x,y"],
    *[["1", "1", "-2.5e1", ".5", "", '"3"', "NaN"]] * 3,
]

_VALUES_BY_COLUMN = {
    **dict.fromkeys(["created_at", "transacted_at", "activation_date"], _TIMESTAMPS),
    **dict.fromkeys(["service_station", "service_station_name", "site"], _SITES),
    **dict.fromkeys(
        ["name", "first_name", "booklet_number", "barcode", "discount_type"], _SITES
    ),
    **dict.fromkeys(
        ["service_station_id", "service_stationid", "coupon_booklet_id"], _IDS
    ),
    **dict.fromkeys(["company_id", "customer_id"], _IDS),
    **dict.fromkeys(["amount", "discount"], _AMOUNTS),
    **dict.fromkeys(["transaction_amount", "avg_transaction_amount"], _NUMBERS),
    "time_since_last_transaction": _NUMBERS,
    "date": _DAYS,
    "product": _PRODUCTS,
    "litres": [0, 20, -20, 8, "0.0066225165", "133.3333333333"],
    "unit_price": [0, 150, 151],
    "competitor_price": [0, "1.4999", 150],
    "discount_litre": [0, "0.5", 5, 10, -20],
    "deleted": [0, 0, 0, 0, 1, 2],
    "debit_txn": [1, 1, 1, 1, 0, 2],
    "transaction_type": ["SALE", "sale", " SALE", "PRESALE"],
    "description": ["wholesale\n", "TOP UP", ""],
    "response_description": ["Success", "Unsuccessful", "Declined", ""],
    "type": ["SWIPE", "POS SWIPE", "swipe", "CASH"],
    "status": ["ACTIVE", " active", "INACTIVE", "REDEEMED"],
    "tid": ["T1", "T2", ""],
    "pan": ["CARD", "CARD", "CARD", "card", ""],
    "account_age_days": [-1, 89, 90, 400, 401, 2**31 - 1],
    "num_transactions_today": [0, 10, 11],
    "merchant_category": ["gas", "Gas", "gas ", "", "café"],
    "weekend_transaction": [0, 1, 2],
    "is_fraud": [0, 0, 1, -1],
}


def add_edge_case_rows(
    spark: SparkSession, data_dir: str, out_dir: str, num_rows: int = 1200
) -> None:
    """Copy every source table from `data_dir` to `out_dir`, appending edge-case rows."""
    rng = random.Random(3)

    def generate_value(column: str, row_index: int) -> object:
        match column:
            case "id" | "txn_id" | "delivery_id":
                return -1 - row_index
            case "line_no":
                return row_index + 1
            case "csv_line":
                return ",".join(map(rng.choice, _CSV_FIELD_VALUES))
            case "file_name" | "report":
                return rng.choice(["a", "B"])
            case "exported_on":
                return rng.choice(_DAYS[:3])
        return None if rng.random() < 0.1 else rng.choice(_VALUES_BY_COLUMN[column])

    for source, schema in SOURCE_SCHEMAS.items():
        rows = [
            {column: generate_value(column, i) for column in schema.names}
            for i in range(num_rows)
        ]
        duplicates = (
            []
            if {"id", "txn_id", "line_no"} & set(schema.names)
            else rows[: num_rows // 10]
        )
        edge_case_df = table(spark, source, *rows, *duplicates).coalesce(2)
        read_table(spark, data_dir, source).union(edge_case_df).write.parquet(
            table_path(out_dir, source)
        )
