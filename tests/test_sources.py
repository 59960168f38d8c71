"""Tests for reading tables and SQLite files, and for fault-tolerant publishing of outputs."""

import sqlite3
from contextlib import closing
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from desktriage import runtime
from desktriage.sources import files
from desktriage.sources.releases import Release
from desktriage.sources.schemas import SCHEMAS
from desktriage.sources.sqlite import read_sqlite_store
from desktriage.sources.tables import TicketStore, read_table
from tests.support import get_physical_plan, setting, make_ticket


def inject_write_failure(monkeypatch, table_name: str, after: int = 0) -> None:
    """Patch ``Release.write`` to raise ``InterruptedError`` for ``table_name`` once it has had ``after`` writes."""
    original_write, attempts = Release.write, []

    def failing_write(release, table, *args):
        attempts.append(table)
        if table == table_name and attempts.count(table_name) > after:
            raise InterruptedError
        return original_write(release, table, *args)

    monkeypatch.setattr(Release, "write", failing_write)


def write_database(path, tickets: list[dict], tables=TicketStore._fields) -> str:
    with closing(sqlite3.connect(path)) as conn, conn:
        for table in tables:
            conn.execute(
                f"CREATE TABLE {table} (id INTEGER PRIMARY KEY, {', '.join(SCHEMAS[table].names[1:])})"
            )
        for row in tickets:
            values = row | {"created_at": row["created_at"].isoformat()}
            conn.execute(
                f"INSERT INTO tickets ({', '.join(row)}) VALUES (:{', :'.join(row)})",
                values,
            )
    return str(path)


def test_sqlite_table_above_broadcast_threshold_is_not_broadcast(spark, tmp_path):
    path = write_database(
        tmp_path / "large.db", [make_ticket(i, f"T{i}") for i in range(20_000)]
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "32k"):
        tickets_df = read_sqlite_store(spark, [path]).tickets
        assert "Broadcast" not in get_physical_plan(
            spark.range(10**6).join(tickets_df, "id", "left")
        )


def test_error_names_missing_sqlite_file_or_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.db"):
        read_sqlite_store(spark, [str(tmp_path / "absent.db")])
    assert not (tmp_path / "absent.db").exists()
    with pytest.raises(ValueError, match="'ticket_metadata' is missing"):
        read_sqlite_store(
            spark,
            [write_database(tmp_path / "partial.db", [], TicketStore._fields[:2])],
        )


def simulate_partial_write(partition_dir, table: pa.Table) -> None:
    """Create an incomplete partition, as left by a write interrupted after one file."""
    partition_dir.mkdir()
    pq.write_table(table, partition_dir / "part-stopped.parquet")


def test_only_small_lookups_are_broadcast(spark):
    lookup_df = spark.range(10)
    assert runtime.broadcast_if_small(lookup_df, max_rows=9) is lookup_df
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(10**9).join(runtime.broadcast_if_small(lookup_df), "id")
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in runtime.materialize(spark.range(3), "test").inputFiles()[0]
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    before_df = runtime.materialize(spark.range(3), "before")
    with runtime.scratch_scope(spark):
        (inside_df,) = runtime.run_concurrently(
            spark, [lambda: runtime.materialize(spark.range(3), "inside")]
        )
    after_df = runtime.materialize(spark.range(3), "after")
    assert [
        files.exists(spark, df.inputFiles()[0])
        for df in (before_df, inside_df, after_df)
    ] == [True, False, True]
