"""Parquet tables with exactly-once batch updates, at a cost proportional to the batch size.

A batch writes only its changed rows, into a new subfolder of each table. It then commits by adding
one small state file, which lists the subfolders that make up each table::

    <folder>/<table>/<version>/part-*.parquet
    <folder>/states/<number>.json
    <folder>/batches/id=<batch id>

Commits are therefore atomic across tables, a failed batch can be retried, and no files are
overwritten or directories listed. A folder supports only one writer at a time.

Rows are sorted by key and lookups push key ranges down to the scan, so Parquet statistics skip most
of a large table. Tiered compaction merges small versions into progressively larger ones, so each
row is rewritten only a logarithmic number of times.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from urllib.parse import quote

from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from palaver.files import resolve_filesystem, write_atomically
from palaver.workspace import materialize, qualify_path, scratch_scope

# Number of versions in one generation that are compacted into one version of the next generation.
MERGE_AT = 8
# Limits for lookups: keys collected to the driver, and range predicates per key column.
_MAX_KEYS, _MAX_RANGES = 10_000, 16


@dataclass(frozen=True)
class Table:
    """A table definition: DDL schema, key columns, and sort ``order`` (defaults to the key).

    Tables without a key are append-only. With a key, a batch replaces all rows for each key written.
    """

    schema: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()


class TableSet:
    """The tables of one job, updated atomically."""

    def __init__(self, spark: SparkSession, folder: str, tables: Mapping[str, Table]):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.tables = tables
        # Subfolders written by this instance, which it is therefore allowed to delete.
        self.written: set[str] = set()
        self._filesystem, self._root = resolve_filesystem(self.folder)
        self._latest = {"number": 0, "batch": None, "versions": {}}

    def has_batch(self, batch_id: object) -> bool:
        """Return whether the batch has been committed."""
        return self._state()["batch"] == str(batch_id) or self._exists(
            _batch_marker_path(batch_id)
        )

    @contextmanager
    def batch(self, batch_id: object) -> Iterator[Batch]:
        """Open a batch for writing, and commit it if the block exits without an error."""
        if self.has_batch(batch_id):
            raise ValueError(f"batch {batch_id!r} is already in {self.folder}")
        with self._commit(str(batch_id)) as batch:
            yield batch
        for name in self.tables:
            while len(latest_versions := self.versions(name)[-MERGE_AT:]) == MERGE_AT:
                if _parse_generation(latest_versions[0]) > _parse_generation(
                    latest_versions[-1]
                ):
                    break
                self._merge(name, latest_versions)

    def read(
        self, name: str, keys: DataFrame | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Read the current rows of a table, optionally filtered.

        Args:
            name: the table name.
            keys: keep only rows matching one of these keys, ideally a materialized DataFrame. It
                may contain only key columns, or any columns if the table has no key.
            predicate: a row filter that is pushed down to the scan. If a row satisfies it, any row
                that replaces or deletes that row must satisfy it too.
        """
        versions = self.versions(name)
        rows = self.scan(name, versions)
        if predicate is not None:
            rows = rows.filter(predicate)
        if keys is not None and versions:
            lookup_keys = keys.distinct().toDF(
                *(f"_wanted_{column}" for column in keys.columns)
            )
            join_condition = " AND ".join(
                f"{column} <=> _wanted_{column}" for column in keys.columns
            )
            rows = rows.filter(_key_range_predicate(keys)).join(
                lookup_keys, F.expr(join_condition), "left_semi"
            )
        return _drop_tombstones(self._newest(name, rows) if len(versions) > 1 else rows)

    def compact(self, *names: str) -> None:
        """Compact the given tables (all by default) into a single version each."""
        for name in names or self.tables:
            if len(versions := self.versions(name)) > 1:
                self._merge(name, versions)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by compaction or failed batches, for a retention job to delete."""
        state, unused = self._state(), []
        for name in self.tables:
            selector = FileSelector(f"{self._root}/{name}", allow_not_found=True)
            stored_versions = {
                entry.base_name for entry in self._filesystem.get_file_info(selector)
            }
            for version in sorted(
                stored_versions - set(state["versions"].get(name, []))
            ):
                if (
                    version[0].isdigit()
                    and int(version.split("-")[0]) <= state["number"]
                ):
                    unused.append(f"{self.folder}/{name}/{version}")
        return unused

    def remove_own_unused(self) -> list[str]:
        """Delete unused folders written by this instance, and return the remaining unused ones."""
        active_folders = {
            f"{name}/{version}"
            for name in self.tables
            for version in self.versions(name)
        }
        for subfolder in self.written - active_folders:
            self._filesystem.delete_dir(f"{self._root}/{subfolder}")
            self.written.remove(subfolder)
        return self.unused_folders()

    def versions(self, name: str) -> list[str]:
        """Return the version subfolders that make up a table, oldest first."""
        return self._state()["versions"].get(name, [])

    def scan(self, name: str, versions: Sequence[str]) -> DataFrame:
        """Read the raw rows of the given table versions, including ``_version`` and ``_deleted``."""
        schema = f"{self.tables[name].schema}, _deleted boolean, _version bigint"
        paths = [f"{self.folder}/{name}/{version}" for version in versions]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _newest(self, name: str, rows: DataFrame) -> DataFrame:
        if not (key := self.tables[name].key):
            return rows
        version_rank = F.rank().over(
            Window.partitionBy(*key).orderBy(F.desc("_version"))
        )
        return rows.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def _merge(self, name: str, latest_versions: list[str]) -> None:
        rows = self._newest(name, self.scan(name, latest_versions))
        table = self.tables[name]
        older_versions = self.versions(name)[: -len(latest_versions)]
        # Tombstones are only needed while an older version may still contain their keys.
        rows = rows if older_versions else rows.filter("_deleted IS NOT TRUE")
        sort_columns = table.order or table.key
        rows = (
            rows.repartitionByRange(*sort_columns)
            if sort_columns
            else rows.hint("rebalance")
        )
        with self._commit(None) as batch:
            batch.store(
                name, rows, older_versions, _parse_generation(latest_versions[0]) + 1
            )

    @contextmanager
    def _commit(self, batch_id: str | None) -> Iterator[Batch]:
        previous_state = self._state()
        batch = Batch(self, previous_state["number"] + 1)
        with scratch_scope():
            yield batch
        if self._state() != previous_state:
            raise RuntimeError(f"another writer changed {self.folder} meanwhile")
        # Only the latest state is ever read, so record the previous batch in a marker file.
        if previous_state["batch"] is not None:
            write_atomically(
                self._filesystem,
                self._root,
                _batch_marker_path(previous_state["batch"]),
                [],
            )
        versions = {**previous_state["versions"], **batch.versions}
        state_json = json.dumps(
            {"number": batch.number, "batch": batch_id, "versions": versions}
        )
        write_atomically(
            self._filesystem,
            self._root,
            _state_file_path(batch.number),
            [state_json.encode()],
        )

    def _state(self) -> dict:
        """Return the latest state, using exponential search over the consecutive state numbers."""
        number, step = self._latest["number"], 1
        while step:
            if self._exists(_state_file_path(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        if number != self._latest["number"]:
            with self._filesystem.open_input_file(
                f"{self._root}/{_state_file_path(number)}"
            ) as file:
                self._latest = json.loads(file.read())
        return self._latest

    def _exists(self, file: str) -> bool:
        return self._filesystem.get_file_info(f"{self._root}/{file}").is_file


class Batch:
    """A single attempt at a batch. Its writes are not visible to table reads until it commits."""

    def __init__(self, tables: TableSet, number: int):
        self.tables = tables
        self.number = number
        # The post-commit version list of each table written by this batch.
        self.versions: dict[str, list[str]] = {}

    def write(
        self, name: str, rows: DataFrame, delete_if: Column | bool = False
    ) -> DataFrame:
        """Append or upsert rows, once per table. Rows matching ``delete_if`` delete their key.

        Returns the rows read back from storage, so reusing them does not trigger recomputation.
        """
        return self.store(
            name, self._stamped(name, rows, delete_if), self.tables.versions(name)
        )

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with the given rows, leaving all of its earlier files unreferenced."""
        generation = max(map(_parse_generation, self.tables.versions(name)), default=0)
        return self.store(name, self._stamped(name, rows, False), [], generation)

    def add(self, name: str, deltas: DataFrame) -> None:
        """Add deltas, which may be negative, to a keyed table of totals."""
        key = self.tables.tables[name].key
        sums = [
            F.sum(column).alias(column)
            for column in deltas.columns
            if column not in key
        ]
        net_deltas = materialize(deltas.groupBy(*key).agg(*sums), self.tables.spark)
        current_totals = self.tables.read(name, net_deltas.select(*key))
        self.write(
            name, current_totals.unionByName(net_deltas).groupBy(*key).agg(*sums)
        )

    def store(
        self, name: str, rows: DataFrame, older_versions: list[str], generation: int = 0
    ) -> DataFrame:
        """Write rows in the ``TableSet.scan`` schema as a new version after ``older_versions``."""
        if name in self.versions:
            raise ValueError(f"this batch has already written {name}")
        table = self.tables.tables[name]
        version = f"{self.number}-{generation}-{uuid.uuid4().hex}"
        sort_columns = table.order or table.key
        sorted_rows = rows.sortWithinPartitions(*sort_columns) if sort_columns else rows
        sorted_rows.write.parquet(f"{self.tables.folder}/{name}/{version}")
        self.tables.written.add(f"{name}/{version}")
        self.versions[name] = [*older_versions, version]
        return _drop_tombstones(self.tables.scan(name, [version]))

    def _stamped(
        self, name: str, rows: DataFrame, delete_if: Column | bool
    ) -> DataFrame:
        schema = StructType.fromDDL(
            f"{self.tables.tables[name].schema}, _deleted boolean"
        )
        conformed = rows.withColumn("_deleted", F.lit(delete_if)).to(schema)
        return conformed.selectExpr("*", f"{self.number}L AS _version")


def _key_range_predicate(keys: DataFrame) -> Column:
    """Build a range predicate on the integer and date columns that covers all the given keys."""
    range_columns = [
        f.name for f in keys.schema if isinstance(f.dataType, (IntegralType, DateType))
    ]
    if not range_columns:
        return F.lit(True)
    collected_keys, n_ranges = (
        keys.select(*range_columns).distinct().take(_MAX_KEYS + 1),
        _MAX_RANGES,
    )
    if len(collected_keys) > _MAX_KEYS:
        bounds = keys.select(
            *(F.struct(*map(agg, range_columns)) for agg in (F.min, F.max))
        ).first()
        collected_keys, n_ranges = [*bounds, [None] * len(range_columns)], 1
    conditions = []
    for index, name in enumerate(range_columns):
        distinct_values = {key[index] for key in collected_keys}
        values = sorted(distinct_values - {None})
        # Split the ranges at the widest gaps between consecutive values.
        gaps = sorted(
            range(1, len(values)), key=lambda i: values[i] - values[i - 1], reverse=True
        )
        boundaries = sorted({0, *gaps[: n_ranges - 1], len(values)})
        range_filters = (
            F.col(name).between(values[lo], values[hi - 1])
            for lo, hi in zip(boundaries, boundaries[1:])
        )
        conditions.append(
            reduce(
                or_,
                range_filters,
                F.col(name).isNull() & F.lit(None in distinct_values),
            )
        )
    return reduce(and_, conditions)


def _parse_generation(version: str) -> int:
    return int(version.split("-")[1])


def _state_file_path(number: int) -> str:
    return f"states/{number:010d}.json"


def _batch_marker_path(batch_id: object) -> str:
    return f"batches/id={quote(str(batch_id), safe='')}"


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter("_deleted IS NOT TRUE").drop("_version", "_deleted")
