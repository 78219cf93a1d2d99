"""Tests that stored tables remain consistent after repeated, failed and partial writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from noticemill.sinks import stored_tables
from noticemill.sinks.workspace import Workspace
from tests.checks import to_multiset, collect_by_key

SCHEMA = "key int, value string"


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def test_overwritten_table_is_readable_as_plain_parquet(spark, workspace, rows):
    workspace.save("t", rows((1, "old")))
    workspace.save("t", rows((2, "new")))
    assert to_multiset(
        spark.read.parquet(workspace.table_path("t")).collect()
    ) == to_multiset([(2, "new")])


def test_failed_overwrite_preserves_existing_table(workspace, rows):
    workspace.save("t", rows((1, "old")))
    with pytest.raises(PySparkException):
        workspace.save(
            "t",
            rows((2, "new")).selectExpr("key", "string(raise_error(value)) AS value"),
        )
    assert collect_by_key(workspace.load("t"), "key", "value") == {1: "old"}


def test_batch_writes_are_idempotent_and_visible_only_after_commit(workspace, rows):
    table = workspace.batch_table("t", SCHEMA)
    assert table.read().isEmpty()
    table.write(0, rows((1, "a")))
    table.write(0, rows((1, "a")))
    writer_without_marker = rows((2, "half")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(table.folder(1))
    assert collect_by_key(table.read(), "key", "value") == {1: "a"}
    table.write(1, rows((2, "b")))
    assert collect_by_key(table.read(), "key", "value") == {1: "a", 2: "b"}


def test_upserts_are_idempotent_and_compacted_into_snapshots(
    workspace, rows, monkeypatch
):
    monkeypatch.setattr(stored_tables, "CHANGES_PER_SNAPSHOT", 2)
    table = workspace.keyed_table("t", SCHEMA, ["key"])
    expected = {}
    for version in (0, 1, 1, 2, 2, 3):
        changes = {0: f"set by {version}", version + 1: "inserted"}
        table.upsert(version, rows(*changes.items()))
        expected |= changes
        assert collect_by_key(table.read(), "key", "value") == expected
    assert table.next_version() == 4
    assert Path(workspace.table_path("t"), "snapshots", "batch=2").is_dir()


def test_temporary_workspace_gets_unique_root_under_checkpoint_dir(spark):
    first_root = Workspace(spark).root
    second_root = Workspace(spark).root
    assert first_root != second_root and first_root.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
