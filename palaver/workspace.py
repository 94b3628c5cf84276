"""Working space in the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.

Intermediate results go there rather than to executor memory or disks, so losing an executor never
loses them. Only scratch folders that this application made itself are ever removed.
"""

from __future__ import annotations

import io
import logging
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, Observation, SparkSession

logger = logging.getLogger(__name__)

_scoped_scratch_folders: ContextVar[list | None] = ContextVar(
    "made_in_scope", default=None
)
_sessions_with_package: WeakSet = WeakSet()
_ship_lock = threading.Lock()


def create_result_folder(spark: SparkSession, purpose: str) -> str:
    """Create a persistent folder for a job's output and log its location."""
    folder = _create_folder(spark, purpose)[1].toString()
    logger.info("%s stored in %s", purpose, folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    filesystem, folder = _create_folder(spark, "scratch")
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        filesystem.deleteOnExit(folder)
    else:
        scoped_folders.append((filesystem, folder))
    return folder.toString()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this context's scratch folders on exit, so long-running jobs do not accumulate them."""
    scoped_folders: list = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for filesystem, folder in scoped_folders:
            filesystem.delete(folder, True)


def store(rows: DataFrame, folder: str, spark: SparkSession | None = None) -> DataFrame:
    """Write rows as a Parquet table in a new folder and read it back."""
    rows.write.parquet(f"{folder}/rows")
    return (
        (spark or rows.sparkSession).read.schema(rows.schema).parquet(f"{folder}/rows")
    )


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute rows once, write them to a scratch table and return that table.

    This truncates the lineage and gives the optimizer accurate size statistics for later joins. Pass
    ``spark`` to move a micro-batch out of its streaming session, where adaptive execution is disabled.
    """
    return store(rows, create_scratch_folder(rows.sparkSession), spark)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize rows and compute aggregate metrics over them in the same job."""
    observation = Observation()
    aliased_metrics = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *aliased_metrics)), observation.get


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, so they do not need it installed."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        # A package running from an archive was already distributed through ``--py-files``.
        if spark.sparkContext in _sessions_with_package or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        filesystem, folder = _create_folder(spark, "code")
        filesystem.deleteOnExit(folder)
        zip_path = folder.suffix(f"/{folder.getName()}.zip")
        output_stream = filesystem.create(zip_path)
        output_stream.write(zip_buffer.getvalue())
        output_stream.close()
        spark.sparkContext.addPyFile(zip_path.toUri().toString())
        _sessions_with_package.add(spark.sparkContext)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark would use."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def _create_folder(spark: SparkSession, purpose: str):
    name = f"palaver-{purpose}-{uuid.uuid4().hex}"
    filesystem, folder = _resolve_hadoop_path(
        spark, f"{_get_shared_folder(spark)}/{name}"
    )
    filesystem.mkdirs(folder)
    return filesystem, folder


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="palaver-")
