"""Spark session setup with the settings that the jobs are tuned for."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A hub protein can appear in a third of all links, so splitting its skewed partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The revision streams never drop late data, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # These two settings only reduce query planning time, which adds up in iterative jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Limit the Arrow batch size for Python workers to suit long strings.
_WORKER_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. ``master`` defaults to the one passed to ``spark-submit``.

    In local mode, the number of shuffle partitions matches the core count unless explicitly configured.
    """
    builder = SparkSession.builder.appName("locusrank").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        local_defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        }
        _set_defaults(spark, local_defaults)
    return prepare_workers(spark)


def prepare_workers(spark: SparkSession) -> SparkSession:
    """Configure a session for text processing in Python workers, without overriding existing settings.

    In local mode, adds the library to the workers' ``PYTHONPATH``. On a cluster, install it or use ``--py-files``.
    """
    _set_defaults(spark, _WORKER_SETTINGS)
    sc = spark.sparkContext
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[1])
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
    return spark


def _set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, spark.conf.get(name, value))
