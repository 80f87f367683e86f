"""Spark session configuration for this package's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution for runtime size statistics and skew handling.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs and micro-batches repeatedly generate the same classes; cache them to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The streams never drop late rows, so their state outgrows the heap. Store it in RocksDB.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The operators also work with any caller-provided session."""
    merged = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("toposift").config(map=merged).getOrCreate()
