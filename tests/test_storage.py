"""Tests for table stores and scratch folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from reachbook.concurrency import execute_concurrently
from reachbook.storage.folders import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_table,
)
from reachbook.storage.store import Store, Table, filter_affected_rows
from tests.compare import assert_rows, collect_sorted_rows

SCHEMA = "k int, v string"
TABLES = {
    "log": Table(SCHEMA),
    "state": Table(SCHEMA, key=("k",), partition_by=("k",)),
    "details": Table(SCHEMA, parent="state"),
}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a [store]"), TABLES)


def contents(store):
    return {name: collect_sorted_rows(store.read(name)) for name in TABLES}


def test_loads_append_upsert_by_key_and_replace_by_parent(store, frame):
    def load(rows, details):
        with store.load() as write:
            write("log", frame(SCHEMA, rows))
            write("state", frame(SCHEMA, rows))
            write("details", frame(SCHEMA, details))

    assert contents(store) == {"log": [], "state": [], "details": []}
    load([(1, "a"), (2, "a"), (3, "a")], [(1, "x"), (1, "y"), (2, "x"), (3, "x")])
    load([(1, "b"), (2, "b")], [(1, "z")])
    expected = {
        "log": [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "a")],
        "state": [(1, "b"), (2, "b"), (3, "a")],
        "details": [(1, "z"), (3, "x")],
    }
    assert contents(store) == expected

    paths_before_compaction = set(Path(store.path).rglob("*"))
    store.compact()
    assert contents(store) == expected and store.last_load() == 1
    assert all("snapshot" in file for file in store.read("log").inputFiles())
    assert paths_before_compaction < set(Path(store.path).rglob("*"))

    load([(3, "c")], [])
    expected = {
        "log": [*expected["log"], (3, "c")],
        "state": [(1, "b"), (2, "b"), (3, "c")],
        "details": [(1, "z")],
    }
    assert contents(store) == expected
    store.compact()
    assert contents(store) == expected and store.last_load() == 2


def test_incomplete_load_is_not_committed(store, frame):
    with pytest.raises(InterruptedError), store.load() as write:
        write("log", frame(SCHEMA, [(1, "a")]))
        raise InterruptedError
    with pytest.raises(ValueError, match="details"), store.load() as write:
        write("log", frame(SCHEMA, [(1, "a")]))
    assert store.last_load() == -1 and collect_sorted_rows(store.read("log")) == []


@pytest.mark.parametrize("keys", [[], [None], [3, 3, 5], [None, *range(0, 900, 2)]])
def test_filter_affected_rows(frame, keys):
    rows = [(key, "v") for key in [None, *range(1000)]]
    affected = filter_affected_rows(
        frame(SCHEMA, rows), frame("k int", [(key,) for key in keys]), "k"
    )
    assert_rows(affected, [row for row in rows if row[0] in keys])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(root.removeprefix("file:") in file for file in files)


def test_scratch_scope_removes_only_its_own_folders(spark):
    def create_folder():
        return Path(create_scratch_folder(spark, "test").removeprefix("file:"))

    unscoped_folder = create_folder()
    with scratch_scope(spark):
        scoped_folders = [
            create_folder(),
            *execute_concurrently(spark, create_folder, create_folder),
        ]
        assert all(folder.is_dir() for folder in scoped_folders)
    assert unscoped_folder.is_dir() and not any(
        folder.exists() for folder in scoped_folders
    )


def test_write_table_archives_previous_version_and_never_overwrites_input(
    spark, tmp_path
):
    path = str(tmp_path / "a table")
    write_table(spark.range(3), path)
    written = write_table(spark.range(1), path)
    (archived_path,) = tmp_path.glob("_superseded/*/a table")
    assert (written.count(), spark.read.parquet(str(archived_path)).count()) == (1, 3)
    with pytest.raises(ValueError, match="is an input"):
        write_table(written, path)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
