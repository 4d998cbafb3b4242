"""Parquet tables that are updated together in atomic loads.

A load writes only its new and changed rows, each table to a new folder, and then creates one
commit marker file. Readers see only committed folders. A job that fails midway therefore leaves
the tables unchanged, on any file system, and nothing is ever overwritten or deleted::

    <path>/<table>/commit=<load number>-<id>/*.parquet
    <path>/_loads/<number of snapshots so far>/<load number>-<id>
    <path>/_snapshots/<last load number>-snapshot-<id>

Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, isnull, lit, row_number
from pyspark.sql.types import StructType

from reachbook.storage.folders import list_names, escape_glob, touch

LOAD_COLUMN = "load_no"

TableWriter = Callable[[str, DataFrame], DataFrame]

_MAX_FILTER_VALUES = 200


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        schema: the schema, as a DDL string.
        key: the upsert key. A row replaces any row from an earlier load with the same key.
        parent: a keyed table whose key columns this table shares. Writing a parent row replaces
            all of its child rows with those from the same load, even if there are none.
        partition_by: partition columns that readers filter on. In a keyed table they must be
            functionally dependent on the key.
        private: whether the table holds unmasked values and must be stored outside the shared path.
    """

    schema: str
    key: tuple[str, ...] = ()
    parent: str | None = None
    partition_by: tuple[str, ...] = ()
    private: bool = False

    @property
    def append_only(self) -> bool:
        """Whether rows are only appended and never replaced."""
        return not self.key and not self.parent


class Store:
    """A job's tables, stored under ``path``. Private tables are stored under ``private``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Mapping[str, Table],
        private: str | None = None,
    ) -> None:
        if not private and any(table.private for table in tables.values()):
            raise ValueError("A store with private tables needs a private path")
        self.spark = spark
        self.path = path.rstrip("/")
        self.tables = tables
        self.private = private

    def last_load(self) -> int:
        """Return the number of the latest committed load, or -1 if there is none."""
        snapshots, loads = self._markers()
        return max(
            (int(commit.split("-")[0]) for commit in snapshots + loads), default=-1
        )

    def read(self, name: str, with_load: bool = False) -> DataFrame:
        """Return a table's current rows, optionally with each row's load number."""
        table = self.tables[name]
        commits = self._commits(name)
        df = self._scan(name, commits)
        if table.key and len(commits) > 1:
            key_window = Window.partitionBy(*table.key, *table.partition_by).orderBy(
                desc(LOAD_COLUMN)
            )
            df = df.withColumn("_age", row_number().over(key_window))
            df = df.filter("_age = 1").drop("_age")
        if table.parent and len(commits) > 1:
            join_keys = [*self.tables[table.parent].key, LOAD_COLUMN]
            current_parents = self.read(table.parent, with_load=True).select(*join_keys)
            df = df.join(current_parents, join_keys, "left_semi").select(*df.columns)
        return df if with_load else df.drop(LOAD_COLUMN)

    def versions(self, name: str) -> DataFrame:
        """Return a table's current and superseded rows, avoiding the shuffle in :meth:`read`."""
        return self._scan(name, self._commits(name)).drop(LOAD_COLUMN)

    @contextmanager
    def load(self, load_no: int | None = None) -> Iterator[TableWriter]:
        """Start a load that is committed if the ``with`` block exits without an error.

        Yields ``write(table name, rows)``, which must be called once for each table. It returns
        the rows read back from storage, so later steps of the load need not recompute them.
        """
        load_no = self.last_load() + 1 if load_no is None else load_no
        commit = f"{load_no:012d}-{uuid.uuid4().hex}"
        pending_tables = set(self.tables)

        def write(name: str, rows: DataFrame) -> DataFrame:
            self._write(name, rows.withColumn(LOAD_COLUMN, lit(load_no)), commit)
            pending_tables.discard(name)
            return self._scan(name, [commit]).drop(LOAD_COLUMN)

        yield write
        if pending_tables:
            raise ValueError(f"The load left out tables: {sorted(pending_tables)}")
        snapshots, _ = self._markers()
        touch(self.spark, f"{self.path}/_loads/{len(snapshots)}/{commit}")

    def compact(self) -> None:
        """Compact the loads since the last snapshot into a new snapshot that supersedes them.

        Tables that allow updates are rewritten in full. Append-only tables write only the rows
        added since the last snapshot, to avoid repeatedly copying a long history.
        """
        _, loads = self._markers()
        if not loads:
            return
        commit = f"{self.last_load():012d}-snapshot-{uuid.uuid4().hex}"
        for name, table in self.tables.items():
            df = (
                self._scan(name, loads)
                if table.append_only
                else self.read(name, with_load=True)
            )
            self._write(name, df.hint("rebalance", *table.partition_by), commit)
        touch(self.spark, f"{self.path}/_snapshots/{commit}")

    def _markers(self) -> tuple[list[str], list[str]]:
        """List the commit markers of all snapshots and of the loads since the latest snapshot."""
        snapshots = list_names(self.spark, f"{self.path}/_snapshots")
        return snapshots, list_names(self.spark, f"{self.path}/_loads/{len(snapshots)}")

    def _commits(self, name: str) -> list[str]:
        """List the snapshot and load commits that make up a table."""
        snapshots, loads = self._markers()
        return (snapshots if self.tables[name].append_only else snapshots[-1:]) + loads

    def _root(self, name: str) -> str:
        return f"{self.private if self.tables[name].private else self.path}/{name}"

    def _schema(self, name: str) -> StructType:
        return StructType.fromDDL(f"{self.tables[name].schema}, {LOAD_COLUMN} bigint")

    def _write(self, name: str, rows: DataFrame, commit: str) -> None:
        writer = rows.to(self._schema(name)).write.partitionBy(
            *self.tables[name].partition_by
        )
        writer.parquet(f"{self._root(name)}/commit={commit}")

    def _scan(self, name: str, commits: list[str]) -> DataFrame:
        schema = self._schema(name)
        root = self._root(name)
        if not commits:
            return self.spark.range(0).select().to(schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", root)
        commit_paths = [f"{escape_glob(root)}/commit={commit}" for commit in commits]
        return reader.parquet(*commit_paths).to(schema)


def filter_affected_rows(
    rows: DataFrame, arrivals: DataFrame, column: str
) -> DataFrame:
    """Return the rows whose ``column`` value occurs in ``arrivals``, using null-safe equality.

    A load usually has few distinct values, so they are pushed down as a filter for partition
    pruning and Parquet row group skipping. Above ``_MAX_FILTER_VALUES``, a semi-join is used.
    """
    distinct_values = arrivals.select(col(column).alias("_touched")).distinct()
    filter_values = [value for (value,) in distinct_values.take(_MAX_FILTER_VALUES + 1)]
    if len(filter_values) > _MAX_FILTER_VALUES:
        return rows.join(
            distinct_values, col(column).eqNullSafe(col("_touched")), "left_semi"
        )
    predicate = col(column).isin(
        [value for value in filter_values if value is not None]
    )
    return rows.filter(
        predicate | isnull(column) if None in filter_values else predicate
    )
