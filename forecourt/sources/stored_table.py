"""Idempotent upserts into a partitioned Parquet table.

A load rewrites only the affected partitions. The merged rows are staged in the shared directory
and the load is marked as pending before any partition is overwritten, so an interrupted load is
completed by the next one and is never applied twice. Concurrent writers are not supported.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from forecourt.functions.dates import month_start, sale_day
from forecourt.operators.joins import null_safe_join_condition
from forecourt.session import create_local_dataframe
from forecourt.sources.files import (
    exists,
    join_path,
    list_directory,
    read_record,
    write_record,
)
from forecourt.sources.workspace import staging_folder, write_table

log = logging.getLogger(__name__)

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def overwrite_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the partitions present in ``rows``. Large partitions are split across tasks."""
    writer = rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, wanted: DataFrame
) -> DataFrame:
    """Read the partitions whose values appear in the single date or integer column of ``wanted``.

    Files in other partitions are not listed, so the cost does not grow with the table's history.
    """
    (column_name,) = wanted.columns
    values = (
        _NULL_PARTITION if v is None else v for (v,) in wanted.distinct().collect()
    )
    dirs = {f"{column_name}={value}" for value in values}.intersection(
        list_directory(spark, path)
    )
    if not dirs:
        return create_local_dataframe(spark, [], schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(
        *(join_path(path, partition_dir) for partition_dir in sorted(dirs))
    )


def declare_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Save the schema of a new table, so that it can be read while it is still empty."""
    if _read_stored_schema(spark, path) is None:
        write_record(spark, join_path(path, "_schema"), schema.jsonValue())


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows of a declared table, excluding its partition column."""
    schema = _read_stored_schema(spark, path)
    if schema is None:
        raise FileNotFoundError(f"no table has been stored at {path}")
    return spark.read.schema(schema).parquet(path).select(*schema.names)


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A partitioned Parquet table at ``path``.

    ``partition_by`` names the partition column and ``partition`` is the expression that derives it.
    """

    spark: SparkSession
    path: str
    partition_by: str
    partition: Column

    @classmethod
    def by_month(
        cls, spark: SparkSession, path: str, date_column: str
    ) -> "StoredTable":
        """Return a table partitioned by the month of a date or timestamp column."""
        return cls(spark, path, "month", month_start(date_column))

    @classmethod
    def by_day(cls, spark: SparkSession, path: str, date_column: str) -> "StoredTable":
        """Return a table partitioned by the day of a date or timestamp column."""
        return cls(spark, path, "day", sale_day(date_column))

    @classmethod
    def by_hash(
        cls, spark: SparkSession, path: str, key: Sequence[str], buckets: int
    ) -> "StoredTable":
        """Return a table hash-partitioned on ``key`` into a fixed number of buckets."""
        return cls(spark, path, "bucket", pmod(xxhash64(*key), buckets))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others unchanged."""
        declare_table(self.spark, self.path, rows.schema)
        partitioned = rows.withColumn(self.partition_by, self.partition)
        overwrite_partitions(partitioned, self.path, self.partition_by)

    def merge(
        self,
        load: str,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> bool:
        """Merge ``changes`` under the load ID ``load``; return False if it was already applied.

        ``merge_fn(existing, changes)`` receives the existing rows of the affected partitions and
        returns their new contents. For a new table, ``existing`` has the schema of ``changes``.
        """
        self._finish_pending_load()
        if exists(self.spark, self._receipt(load)):
            log.info("Load %r is already in %s", load, self.path)
            return False
        with staging_folder(self.spark) as staging_dir:
            # Write instead of caching: a stateful streaming micro-batch must run exactly once.
            changes = write_table(changes, join_path(staging_dir, "changes"))
            schema = _read_stored_schema(self.spark, self.path) or changes.schema
            affected_partitions = changes.select(
                self.partition.alias(self.partition_by)
            )
            existing = read_partitions(
                self.spark, self.path, schema, affected_partitions
            )
            staged_path = join_path(staging_dir, "merged")
            merged = write_table(merge_fn(existing, changes), staged_path)
            write_record(
                self.spark, self._pending, {"load": load, "staged": staged_path}
            )
            self._publish(load, merged)
        return True

    def upsert(self, load: str, changes: DataFrame, key: Sequence[str]) -> bool:
        """Upsert ``changes``, replacing existing rows that match on ``key`` (null-safe)."""

        def upsert_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return existing.join(
                updates, null_safe_join_condition(existing, updates, key), "left_anti"
            ).unionByName(updates)

        return self.merge(load, changes, upsert_rows)

    @property
    def _pending(self) -> str:
        return join_path(self.path, "_pending")

    def _receipt(self, load: str) -> str:
        return join_path(self.path, "_loads", quote(load, safe=""))

    def _publish(self, load: str, merged: DataFrame) -> None:
        self.replace_partitions(merged)
        write_record(self.spark, self._receipt(load), {"load": load})
        log.info("Applied load %r to %s", load, self.path)

    def _finish_pending_load(self) -> None:
        pending = read_record(self.spark, self._pending)
        if pending and not exists(self.spark, self._receipt(pending["load"])):
            log.warning(
                "Finishing the interrupted load %r of %s", pending["load"], self.path
            )
            self._publish(pending["load"], self.spark.read.parquet(pending["staged"]))


def _read_stored_schema(spark: SparkSession, path: str) -> StructType | None:
    schema_json = read_record(spark, join_path(path, "_schema"))
    return None if schema_json is None else StructType.fromJson(schema_json)
