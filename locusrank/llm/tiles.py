"""Pairwise comparison within arbitrarily large groups, using tiles of bounded size.

Both sides of a comparison are split into blocks, and a tile pairs one block from each side. Tiles are distributed
across tasks, which compare members in memory and emit a few values per member rather than the pairs themselves.
"""

import math
from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from locusrank.llm.workers import BatchTransform, map_batches
from locusrank.plans.joins import broadcast_if_small, lookup
from locusrank.plans.scratch import materialize_with_count, materialize_with_metrics

# A member's side in a comparison. HOME rows are compared with GUEST rows, and PEER rows with each other.
HOME, PEER, GUEST = -1, 0, 1

_RESULTS_PER_BATCH = 256
_TILES_PER_TASK = 4
_MAX_SHRINK_FACTOR = 32
_GRID_BYTES = 96


def replicate_to_tiles(
    members: DataFrame, member: str, weight: Column, max_block_size: int
) -> DataFrame:
    """Replicate each ``host``, ``side`` row once per ``tile``, so every pair within a host is in exactly one tile.

    A block's total ``weight`` is capped at roughly ``max_block_size``. Blocks shrink if tasks would otherwise be idle.
    ``members`` is scanned twice, so it should be narrow or materialized.
    """
    side = col("side")
    is_peer = col("side") == PEER
    members = members.withColumn("peers", is_peer)
    row_weight, column_weight = (
        F.sum(when(side != excluded, weight)) for excluded in (GUEST, HOME)
    )
    grids = members.groupBy("host", "peers").agg(
        row_weight.alias("rows"), column_weight.alias("columns")
    )
    min_block_size = max_block_size / _MAX_SHRINK_FACTOR
    grids, metrics = materialize_with_metrics(
        grids.filter(greatest("rows", "columns") > min_block_size),
        grids=count("*"),
        area=coalesce(F.sum(col("rows").cast("double") * col("columns")), lit(0)),
    )
    block_size = min(
        max_block_size,
        max(
            min_block_size,
            math.sqrt(
                metrics["area"] / (_TILES_PER_TASK * _tasks(members.sparkSession))
            ),
        ),
    )

    def count_blocks(total_weight: Column) -> Column:
        return coalesce(ceil(total_weight / block_size), lit(1)).cast("int")

    is_home = side == HOME
    partner_block = col("partner")
    own_block = pmod(
        xxhash64(member),
        count_blocks(when(is_home, col("rows")).otherwise(col("columns"))),
    ).cast("int")
    num_partner_blocks = count_blocks(
        when(is_home, col("columns")).otherwise(col("rows"))
    )
    joined = lookup(
        members,
        broadcast_if_small(grids, _GRID_BYTES * metrics["grids"]),
        ["host", "peers"],
        "left",
    )
    joined = joined.withColumn(
        "partner", explode(sequence(lit(0), num_partner_blocks - 1))
    )
    # Compare peers from different blocks only once, with the lower block on the HOME side.
    new_side = when(is_peer, signum(own_block - partner_block).cast("int")).otherwise(
        side
    )
    row, column = (
        when(new_side == HOME, a).otherwise(b)
        for a, b in ((own_block, partner_block), (partner_block, own_block))
    )
    tile = struct(
        xxhash64("host", "peers").alias("grid"),
        row.alias("row"),
        column.alias("column"),
    )
    return joined.withColumns({"tile": tile, "side": new_side}).drop(
        "host", "peers", "rows", "columns", "partner"
    )


def assign_blocks(df: DataFrame, member: str, max_block_size: int) -> DataFrame:
    """Assign each row one ``tile`` by ``host``, hash-partitioning hosts with more than ``max_block_size`` rows."""
    oversized_hosts = (
        df.groupBy("host")
        .agg(ceil(count("*") / max_block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    oversized_hosts, num_oversized = materialize_with_count(oversized_hosts)
    block = pmod(xxhash64(member), coalesce("blocks", lit(1)))
    joined = lookup(
        df,
        broadcast_if_small(oversized_hosts, _GRID_BYTES * num_oversized),
        "host",
        "left",
    )
    return joined.withColumn("tile", struct(xxhash64("host"), block)).drop(
        "host", "blocks"
    )


def map_tiles(
    members: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    """Apply ``compare``, which may return None, to each ``tile`` (a struct of integers) with at least two rows.

    Most tiles are tiny, so many are sent to the worker in one batch; ``applyInArrow`` would send each separately.
    """

    def process_partition(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = filter(None, (compare(tile) for tile in groups if len(tile) > 1))
        while chunk := list(islice(results, _RESULTS_PER_BATCH)):
            yield pa.concat_batches(chunk)

    return map_groups(members, "tile", process_partition, schema)


def map_groups(
    df: DataFrame, key: str, transform: BatchTransform, schema: str
) -> DataFrame:
    """Pass ``transform`` one batch per group. ``key`` is an integer or integer struct; groups must be bounded."""
    # Fix the partition count, because coalescing by byte size would ignore each group's compute cost.
    sorted_df = df.repartition(_tasks(df.sparkSession), key).sortWithinPartitions(
        xxhash64(key), key
    )
    return map_batches(
        sorted_df, lambda batches: transform(_rebatch_by_group(batches, key)), schema
    )


def get_tile_pairs(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two sides and a boolean matrix that selects each pair once."""
    sides = tile["side"].to_numpy()
    left = np.flatnonzero(sides != GUEST)
    right = np.flatnonzero(sides != HOME)
    return left, right, (left[:, None] < right) | (sides[0] != PEER)


def _tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffered, current_key = [], None
    for batch in batches:
        fields = (
            batch[key].flatten()
            if pa.types.is_struct(batch[key].type)
            else [batch[key]]
        )
        keys = np.column_stack([field.to_numpy() for field in fields])
        group_starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *group_starts, len(batch)]):
            if buffered and keys[start].tolist() != current_key:
                yield pa.concat_batches(buffered)
                buffered.clear()
            buffered.append(batch[start:stop])
            current_key = keys[start].tolist()
    if buffered:
        yield pa.concat_batches(buffered)
