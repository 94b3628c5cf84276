"""Spark session setup tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Text processing is CPU-intensive per byte, so even small shuffles benefit from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs, batches and iterations repeat the same stages. Stable class names, a shared class loader
    # and a larger codegen cache let them reuse generated code without recompiling it.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Most words are rare, so they would miss the small first-level hash map and be hashed twice.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. By default, ``spark-submit`` sets the master."""
    builder = SparkSession.builder.appName("palaver").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in file_listing_conf(spark).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Return a context manager that applies only the settings not already set on the session."""
    unset_keys = (key for key in settings if spark.conf.get(key, None) is None)
    return overriding(spark, {key: settings[key] for key in unset_keys})


def file_listing_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that limit file listing to one task per core.

    By default, Spark launches one task per subfolder.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores)}


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
