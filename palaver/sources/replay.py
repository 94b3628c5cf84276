"""Replay a stored table in batches, to backfill incremental tables and streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palaver.sources.export_files import stream_export_files
from palaver.sources.uploads import unpack_uploads
from palaver.workspace import create_scratch_folder


def split_by_range(
    df: DataFrame, range_column: Column, n_splits: int
) -> list[DataFrame]:
    """Split a DataFrame into roughly equal, consecutive ranges of a non-null numeric column.

    Every row belongs to exactly one of the ``n_splits`` DataFrames.
    """
    if n_splits == 1:
        return [df]
    quantiles = [i / n_splits for i in range(1, n_splits)]
    bounds = df.select(F.percentile_approx(range_column, quantiles, 100)).first()[0]
    bounds = bounds or [0] * len(quantiles)
    inner_ranges = [
        (range_column > low) & (range_column <= high)
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        df.filter(predicate)
        for predicate in (
            range_column <= bounds[0],
            *inner_ranges,
            range_column > bounds[-1],
        )
    ]


class StreamReplay:
    """Replays a sequence of DataFrames through a file stream, one batch at a time."""

    def __init__(self, batches: Sequence[DataFrame]):
        self.batches = batches
        self.spark = batches[0].sparkSession
        self.folder = create_scratch_folder(self.spark)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the delivered batches."""
        return self.spark.readStream.schema(self.batches[0].schema).parquet(self.folder)

    def deliver(self, batch_index: int) -> None:
        """Write one batch to the stream's source folder."""
        self.batches[batch_index].write.mode("append").parquet(self.folder)


class UploadReplay(StreamReplay):
    """Replays a table of uploads as text files arriving in an upload folder."""

    def stream(self) -> DataFrame:
        return stream_export_files(self.spark, self.folder)

    def deliver(self, batch_index: int) -> None:
        unpack_uploads(self.batches[batch_index], self.folder)
