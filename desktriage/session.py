"""Spark session builder with defaults tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tree training shuffles a histogram per node, and Java serialization of those takes a third of the run time.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of each expression costs more than planning the wide projections here.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The streaming jobs retain state for every key they have seen, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under spark-submit, which supplies its own."""
    builder = SparkSession.builder.appName("desktriage").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", os.cpu_count())
    return builder.config(map=dict(settings or {})).getOrCreate()
