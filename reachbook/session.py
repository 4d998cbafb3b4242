"""Create a Spark session with the configuration these jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each job or micro-batch compiles more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_DEFAULT_CONFIG = {
    # Let AQE skip sorting with a shuffled hash join when all partitions of one side fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Use RocksDB because per-account streaming state grows too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def get_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or start one on the configured cluster with ``config`` applied."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("reachbook")
    spark = builder.config(map=_STARTUP_CONFIG | dict(config or {})).getOrCreate()
    defaults = dict(_DEFAULT_CONFIG)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # Opening a local file is cheap, so even small files are worth splitting across cores.
        defaults["spark.sql.files.openCostInBytes"] = "512k"
    for key, value in defaults.items():
        if not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
