"""Streaming sources and sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forecourt.session import session_settings
from forecourt.sources.files import join_path
from forecourt.sources.schemas import SOURCE_SCHEMAS
from forecourt.sources.stored_table import StoredTable, declare_table, read_stored_table
from forecourt.sources.tables import table_path

FILES_PER_BATCH = 1000

# State is never evicted, so keep it on disk in RocksDB, where a batch accesses only its own keys.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession,
    feeds_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere below ``<feeds_dir>/<table>.parquet``."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(table_path(feeds_dir, table))


@dataclass(frozen=True)
class StreamSink:
    """A sink that stores one stream's ``result`` table and ``checkpoint`` in a shared directory.

    Restarting a job on the same directory resumes it. With a trigger ``interval`` such as
    ``"1 minute"`` it runs indefinitely; otherwise it processes the available data and stops.

    Each batch rewrites the daily partitions it changes. ``by_month`` partitions by month instead,
    which gives fewer files when each batch spans years. It must not change when a job is resumed.
    """

    folder: str
    interval: str | None = None
    by_month: bool = False

    @property
    def result_path(self) -> str:
        """The path of the result table."""
        return join_path(self.folder, "result")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the result table as of the last completed batch."""
        return read_stored_table(spark, self.result_path)

    def append(self, df: DataFrame) -> StreamingQuery:
        """Append each batch exactly once, relying on the Spark file sink's commit log."""
        declare_table(df.sparkSession, self.result_path, df.schema)
        return self._writer(df).format("parquet").start(self.result_path)

    def upsert(self, totals: DataFrame, key: Sequence[str]) -> StreamingQuery:
        """Upsert the aggregates that each batch changes. ``key`` must start with a date column."""
        table = self._dated_table(totals, key[0])

        def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
            if not table.upsert(load_id, batch_df, key):
                _rebuild_state(batch_df)

        return self.for_each_batch(totals, upsert_batch)

    def add_distinct(
        self,
        df: DataFrame,
        key: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Deduplicate across batches, ``aggregate`` the new rows and add them to the stored totals.

        ``combine`` merges totals with the same ``key``, which must start with a date column.
        Deduplication uses a stateful aggregation which, unlike ``dropDuplicates``, collapses large
        numbers of duplicates before the shuffle.
        """
        table = self._dated_table(aggregate(df), key[0])
        # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
        timestamped = df.withColumn("_seen", current_timestamp())
        deduplicated = timestamped.groupBy(*df.columns).agg(
            (F.min("_seen") == F.max("_seen")).alias("_new")
        )

        def merge_batch(batch_df: DataFrame, load_id: str) -> None:
            new_totals = aggregate(batch_df.filter("_new"))
            if not table.merge(
                load_id,
                new_totals,
                lambda stored, new: combine(stored.unionByName(new)),
            ):
                _rebuild_state(batch_df)

        return self.for_each_batch(deduplicated, merge_batch)

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each batch's new or changed rows and a replay-stable ID."""
        spark = df.sparkSession
        writer = self._writer(df).outputMode("update")
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
        )
        state_config = {
            name: spark.conf.get(name, value)
            for name, value in ROCKSDB_STATE_STORE_CONFIG.items()
        }
        with session_settings(spark, state_config):
            return writer.start()

    def _dated_table(self, result: DataFrame, date_column: str) -> StoredTable:
        declare_table(result.sparkSession, self.result_path, result.schema)
        table_factory = StoredTable.by_month if self.by_month else StoredTable.by_day
        return table_factory(result.sparkSession, self.result_path, date_column)

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.option(
            "checkpointLocation", join_path(self.folder, "checkpoint")
        )
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def _rebuild_state(replayed_df: DataFrame) -> None:
    """Evaluate a replayed batch that is in the result table but not yet in Spark's state store."""
    replayed_df.write.format("noop").mode("append").save()
