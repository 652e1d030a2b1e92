"""Source tables stored as Parquet at ``<data_dir>/<table>.parquet`` (a file or a directory)."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.files import join_path
from forecourt.sources.schemas import SOURCE_SCHEMAS

# Input to multi-source jobs: DataFrames keyed by table name, regardless of storage backend.
Tables = Mapping[str, DataFrame]


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return join_path(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_table_with_file_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a source table with the schema inferred from its files, for validation or profiling."""
    return spark.read.parquet(table_path(data_dir, table))


class ParquetTables(Mapping[str, DataFrame]):
    """A mapping of the source tables in a data directory. Tables are loaded lazily on access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, table)

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)
