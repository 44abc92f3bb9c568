"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table truncates lineage and survives executor loss. Unlike ``DataFrame.checkpoint`` it also has a
measured size, so Spark broadcasts it only if it really is small, and it supports column pruning.
"""

import math
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, octet_length

from locusrank.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BYTES_PER_FILE = 16 << 20

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_temporary_tables: ContextVar[list[DataFrame]] = ContextVar("temporary")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage. Data written there is deleted when the application exits."""
    return f"{_get_run_dir(spark, _get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"


def compact_partitions(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Coalesce to the partitions needed for about ``size_bytes``, so that loops do not write many small files."""
    return rows.coalesce(size_bytes // _BYTES_PER_FILE + 1)


def materialize(rows: DataFrame, read_in: SparkSession | None = None) -> DataFrame:
    """Eagerly write the rows to Parquet and return a DataFrame that scans the written table.

    Pass ``read_in`` to read the table back in another session. A streaming micro-batch has its own session, which
    does not split hot join keys.
    """
    spark = read_in or rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[table] = path
    _temporary_tables.get([]).append(table)
    return table


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Mapping[str, Any]]:
    """Materialize the rows and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return table, observation.get


def materialize_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize the rows and count them, or those that meet ``condition``, in the same pass."""
    table, metrics = materialize_with_metrics(
        rows, rows_found=count("*") if condition is None else count_if(condition)
    )
    return table, metrics["rows_found"]


def store_and_track_row_count(
    rows: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Store the rows and, in the same pass, record their count for :func:`known_row_count`."""
    observation = Observation()
    table = store(rows.observe(observation, count("*").alias("rows")))
    _row_counts[table] = observation.get["rows"]
    return table


def known_row_count(table: DataFrame) -> float:
    """Return the row count recorded by :func:`store_and_track_row_count`, or infinity if it is unknown."""
    return _row_counts.get(table, math.inf)


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize rows with a flat schema and estimate their in-memory size in bytes.

    A table previously returned by this function is not written again.
    """
    if rows not in _sizes:
        string_sizes = (
            coalesce(octet_length(name), lit(0))
            for name, dtype in rows.dtypes
            if dtype == "string"
        )
        rows, metrics = materialize_with_metrics(
            rows, size=F.sum(sum(string_sizes, lit(16 * len(rows.columns))))
        )
        _sizes[rows] = metrics["size"] or 0
    return rows, _sizes[rows]


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by :func:`materialize`. Other DataFrames are ignored."""
    for table in tables:
        if table in _materialized_paths:
            filesystem, path = files.resolve_hadoop_path(
                table.sparkSession, _materialized_paths.pop(table)
            )
            filesystem.delete(path, True)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, release every table that this thread materialized inside the block.

    Yields a function that retains a table by moving it to the enclosing scope, and returns that table.
    """
    tables: list[DataFrame] = []
    outer_tables = _temporary_tables.get([])

    def retain(table: DataFrame) -> DataFrame:
        tables.remove(table)
        outer_tables.append(table)
        return table

    token = _temporary_tables.set(tables)
    try:
        yield retain
    finally:
        _temporary_tables.reset(token)
        release(*tables)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files as soon as each query ends instead of at the next garbage collection.

    Intended for queries that each write a table and together shuffle several times their input size.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors can reach")


@cache
def _get_run_dir(spark: SparkSession, shared_folder: str) -> str:
    run_dir = f"{shared_folder}/locusrank-{uuid4().hex}"
    filesystem, path = files.resolve_hadoop_path(spark, run_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return run_dir
