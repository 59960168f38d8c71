"""Tests for cleanup after materializing intermediate tables."""

import time
from pathlib import Path

from desktriage.runtime import run_concurrently, materialize

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_materialize_removes_shuffle_files_and_restores_session_config(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    materialized_dfs = run_concurrently(
        spark, [lambda: materialize(spark.range(1_000).repartition(3), "numbers")] * 3
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting
    assert [df.count() for df in materialized_dfs] == [1_000] * 3
