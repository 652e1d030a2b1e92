"""Working folders on the storage that the cluster names in ``spark.checkpoint.dir``.

What is written there outlives any executor, so it is where jobs cut their lineage.
"""

import logging
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.files import (
    qualify_path,
    exists,
    join_path,
    list_directory,
    resolve_hadoop_path,
    move,
)

log = logging.getLogger(__name__)

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


def create_unique_dir(spark: SparkSession, label: str) -> str:
    """Create a uniquely named subdirectory of the shared directory."""
    directory = join_path(get_shared_dir(spark), f"{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)
    return directory


def create_temp_dir(spark: SparkSession) -> str:
    """Create a shared temporary directory that is deleted when the application exits."""
    temp_dir = qualify_path(spark, create_unique_dir(spark, "scratch"))
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a temporary directory deleted on application exit."""
    resolved_dir = out_dir or create_temp_dir(spark)
    log.info("Writing to %s", resolved_dir)
    return resolved_dir


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new staging directory that is deleted on success and kept for recovery on failure."""
    staging_dir = create_unique_dir(spark, "staging")
    yield staging_dir
    fs, hadoop_path = resolve_hadoop_path(spark, staging_dir)
    fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, out_dir: str) -> Iterator[str]:
    """Yield a staging directory whose entries are moved into ``out_dir`` on success.

    Existing output is unchanged until then, and a failed swap is rolled back. Replaced entries
    are backed up in ``<out_dir>/_replaced/<run_id>`` so they can be restored.
    """
    run_id = f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    staging_dir = join_path(out_dir, f"_staged-{run_id}")
    try:
        yield staging_dir
        with ExitStack() as rollback:
            for name in list_directory(spark, staging_dir):
                target_path = join_path(out_dir, name)
                if exists(spark, target_path):
                    backup_path = join_path(out_dir, "_replaced", run_id, name)
                    move(spark, target_path, backup_path)
                    rollback.callback(move, spark, backup_path, target_path)
                move(spark, join_path(staging_dir, name), target_path)
                rollback.callback(
                    move, spark, target_path, join_path(staging_dir, name)
                )
            rollback.pop_all()
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a DataFrame that reads it."""
    df.write.mode("overwrite").parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a shared temporary directory that lasts until the application exits.

    Downstream steps avoid recomputation, the result survives executor loss, and the optimizer
    gets accurate size statistics before it decides whether to broadcast it.
    """
    return write_table(df, join_path(create_temp_dir(df.sparkSession), "rows"))
