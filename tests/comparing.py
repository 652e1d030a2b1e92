"""Order-insensitive assertions that compare Spark results with expected rows or DuckDB SQL."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def open_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Only floats get a tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    actual_rows = sorted(map(tuple, actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert rows_match, f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    with open_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [str(name).lower() for name in relation.types]
        columns = zip(
            relation.columns, (_SPARK_TYPE_NAMES.get(t, t) for t in types), strict=True
        )
        assert result.dtypes == list(columns), f"{result.dtypes} differ from {types}"
        expected = relation.fetchall()
    assert_rows_equal(result, expected)
    return len(expected)


def assert_approx_quantile(
    estimate: float, values: np.ndarray, probability: float
) -> None:
    """Assert that an estimated quantile is one of the values, within 0.1% of its true rank."""
    rank_tolerance = 0.001 * len(values) + 1
    assert estimate in values
    assert (values < estimate).sum() <= probability * len(values) + rank_tolerance
    assert (values <= estimate).sum() >= probability * len(values) - rank_tolerance


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted


def _sort_key(row: tuple) -> list[tuple[int, object]]:
    def value_sort_key(value: object) -> tuple[int, object]:
        if isinstance(value, float):
            return (0, "nan") if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, "null") if value is None else (1, value)

    return [value_sort_key(value) for value in row]
