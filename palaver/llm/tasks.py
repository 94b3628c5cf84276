"""Run vectorised code on size-bounded Arrow batches in Spark, and clean up intermediate data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce, wraps
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from palaver.llm.arrays import slice_by_size, find_run_offsets
from palaver.session import shuffle_partitions, with_conf_defaults
from palaver.workspace import create_scratch_folder, scratch_scope, ship_package, store

Batches = Iterable[pa.RecordBatch]
# Task output: one sequence of columns per result batch, in schema order.
Results = Iterator[Sequence]

_STAGING_CONF = {
    # A materialized table is never recomputed, so its shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# Target shuffle size per wave. Each wave rereads the input, so the number of waves is capped.
WAVE_BYTES = 256 << 20
_MAX_WAVES = 4


@dataclass(frozen=True)
class Wave:
    """One of ``count`` sequential passes of a shuffle, each processing a subset of its groups."""

    number: int
    count: int

    def holds(self, key: Column | np.ndarray) -> Column | np.ndarray:
        """Return whether a non-negative group key belongs to this wave."""
        return key % self.count == self.number


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Results], schema: str
) -> DataFrame:
    """Apply ``func`` to the non-empty batches of each partition."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if len(batch)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[Batches], Results],
    schema: str,
    order: Sequence[str] = (),
    waves: int = 1,
) -> DataFrame:
    """Apply ``func`` to each group, streamed as batches sorted by ``order``.

    Keys must be non-null integers. A group's cost depends on computation rather than size, so an
    explicit partition count stops Spark from coalescing small partitions. That count is divided by
    the number of ``waves``.
    """

    def process_groups(batches: Batches) -> Results:
        for _, group in groupby(_split_batches_by_key(batches, keys), itemgetter(0)):
            yield from func(batch for _, batch in group)

    partitioned_df = rows.repartition(-(-shuffle_partitions(rows) // waves), *keys)
    return map_batches(
        partitioned_df.sortWithinPartitions(*keys, *order), process_groups, schema
    )


def split_batches_by_bytes(
    batches: Batches, column: str = "text", max_bytes: int = 1 << 19
) -> Batches:
    """Split batches by the byte size of a column to limit memory use. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in slice_by_size(sizes, max_bytes):
            yield batch[row_slice]


def concat_batches(batches: Batches) -> pa.RecordBatch:
    """Concatenate the batches of a size-bounded group into a single batch."""
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def columns_to_numpy(batch: pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """Convert the given non-null columns of a batch to NumPy arrays."""
    return [batch[column].to_numpy(zero_copy_only=False) for column in columns]


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_texts_with_id(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select the id and ``text_or_empty`` columns, dropping rows with a null id."""
    return documents.select(F.col(key).cast("long"), text_or_empty()).where(
        f"{key} IS NOT NULL"
    )


def staged(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to run eagerly and keep only its result, in a scratch table."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        return stored_in(
            spark, create_scratch_folder(spark), lambda: operator(rows, *args, **kwargs)
        )

    return wrapper


def stored_in(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a result in ``folder``, and delete its intermediate tables and shuffle files."""
    with staging(spark):
        return store(compute(), folder)


def materialize_in_waves(
    spark: SparkSession, folder: str, size: int, compute: Callable[[Wave], DataFrame]
) -> DataFrame:
    """Materialize a shuffle of ``size`` bytes, with one wave's shuffle files on disk at a time."""
    n_waves = min(size // WAVE_BYTES + 1, _MAX_WAVES)
    with staging(spark):
        wave_dfs = [
            store(compute(Wave(n, n_waves)), f"{folder}/{n}") for n in range(n_waves)
        ]
    return reduce(DataFrame.unionByName, wave_dfs)


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files once their result is materialized, and scratch tables on exit."""
    with scratch_scope(), with_conf_defaults(spark, _STAGING_CONF):
        yield


def _split_batches_by_key(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        columns = columns_to_numpy(batch, *keys)
        offsets = find_run_offsets(*columns).tolist()
        for start, end in zip(offsets, offsets[1:]):
            yield tuple(column[start] for column in columns), batch[start:end]
