"""Skew-tolerant stream deduplication, even when a third of the rows duplicate a single row."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def drop_copies(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by key, keeping the first row no matter how late its duplicates arrive."""
    return deduplicate_within_arrow_batches(stream).dropDuplicates(list(keys))


def deduplicate_within_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` does no map-side deduplication, so on its own it would shuffle
    every duplicate of a row to the same task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
