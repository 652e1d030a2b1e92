"""Make this package importable in Spark's Python workers."""

import io
import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from forecourt.sources.files import create_file, join_path
from forecourt.sources.workspace import create_temp_dir

_PACKAGE_DIR = Path(__file__).resolve().parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, so it need not be installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                name = source.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(name, source.read_bytes())
        path = join_path(
            create_temp_dir(spark), f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
        )
        with create_file(spark, path) as write:
            write(buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)
