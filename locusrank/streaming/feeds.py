"""Helpers for reading file feeds and starting streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from locusrank.plans.scratch import materialize, temporary_tables
from locusrank.session import SETTINGS
from locusrank.sources import files, readers, schemas
from locusrank.sources.versioned import VersionedTable

BatchWriter = Callable[[DataFrame, int], None]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class TriggerConfig(NamedTuple):
    """Trigger and rate limit settings. By default, the query processes all available input and then stops.

    Attributes:
        interval: If set, keep running and poll for new files at this interval, such as ``"5 minutes"``.
        files_per_batch: Maximum number of files per micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None


class StreamingTable(NamedTuple):
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: VersionedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def read_feed(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Read a Parquet file or a directory of incoming Parquet files as a stream with the given schema."""
    if files.has_data(spark, path):
        # Validate the schema first, since columns missing from the files would silently be read as null.
        readers.read_table(spark, path, schema)
    reader = spark.readStream.schema(schemas.to_ddl(schema))
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        folder, _, filename = path.rpartition("/")
        path = f"{folder or '.'}/{{{filename}}}"
    return reader.parquet(path)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first occurrence of each row, assuming that rows with equal ``keys`` are identical.

    Streaming ``dropDuplicates`` has no map-side aggregation, so a heavily duplicated key would overload one task.
    Each Arrow batch is therefore deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


@contextmanager
def large_state(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Configure new queries started in this context to use off-heap state with at least ``partitions`` partitions.

    An explicitly configured state store provider is not overridden. Resumed queries keep their original settings.
    """
    overrides = (
        {_STATE_STORE_PROVIDER_KEY: SETTINGS[_STATE_STORE_PROVIDER_KEY]}
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
        else {}
    )
    if partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)):
        overrides[_SHUFFLE_PARTITIONS_KEY] = str(partitions)
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_aggregate_sink(
    aggregate: DataFrame, table: VersionedTable, trigger_config: TriggerConfig
) -> StreamingTable:
    """Upsert a streaming aggregate into a table keyed by the aggregate's grouping columns."""
    table.create(table.spark.createDataFrame([], aggregate.schema).limit(0))
    return _start_query(
        aggregate,
        "update",
        table,
        lambda batch_df, version: table.upsert(batch_df, version=version),
        trigger_config,
    )


def start_table_sink(
    stream: DataFrame,
    table: VersionedTable,
    apply_batch: BatchWriter,
    trigger_config: TriggerConfig,
) -> StreamingTable:
    """Call ``apply_batch`` with each materialized micro-batch and the table version to write.

    The callback must write ``table`` last, because a batch is considered applied once its version exists there.
    """

    def write_batch(batch_df: DataFrame, version: int) -> None:
        with temporary_tables():
            apply_batch(materialize(batch_df, read_in=table.spark), version)

    return _start_query(stream, "append", table, write_batch, trigger_config)


def _start_query(
    stream: DataFrame,
    output_mode: str,
    table: VersionedTable,
    write_batch: BatchWriter,
    trigger_config: TriggerConfig,
) -> StreamingTable:
    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.version():
            # A replayed batch is already applied, but must still run to commit the streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id + 1)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_idempotently)
        .option("checkpointLocation", f"{table.path}_checkpoint")
        .trigger(**trigger)
        .start()
    )
    return StreamingTable(query, table)
