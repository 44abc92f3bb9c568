"""Many-to-many joins that distribute the output of a single key across tasks."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from locusrank.plans.groups import max_group_rows
from locusrank.plans.joins import lookup
from locusrank.plans.scratch import materialize_with_metrics

_TILES_PER_TASK = 20


def multiply_out(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two materialized tables in tiles that each produce at most about ``maxGroupRows`` rows.

    Adaptive query execution sizes tasks by their input, so it misses keys with few input rows but a high fan-out.
    For these keys, both sides are split into blocks and each pair of left and right blocks is joined as one tile.
    """
    limit = max_group_rows(left.sparkSession)

    def count_blocks(count_col: str, other_count_col: str) -> Column:
        return ceil(
            col(count_col)
            / greatest(lit(math.sqrt(limit)), limit / col(other_count_col))
        ).alias(count_col)

    key_counts = lookup(
        left.groupBy(key).count().toDF(key, "_rows"),
        right.groupBy(key).count().toDF(key, "_columns"),
        key,
    )
    product = col("_rows") * col("_columns")
    tile_grids = key_counts.filter(product > limit).select(
        key, count_blocks("_rows", "_columns"), count_blocks("_columns", "_rows")
    )
    tile_grids, metrics = materialize_with_metrics(tile_grids, tiles=F.sum(product))
    if not metrics["tiles"]:
        return lookup(left, right, key)

    tile_keys = ["_key", "_row", "_column"]

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        replicated = lookup(df, tile_grids, key).select(
            *df.columns,
            struct(key).alias("_key"),
            pmod(xxhash64(*df.columns), f"{hash_axis}s").alias(hash_axis),
            explode(sequence(lit(0), col(f"{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
        )
        return replicated.repartition(
            metrics["tiles"] // _TILES_PER_TASK + 2, *tile_keys
        )

    tiled = (
        assign_tiles(left, "_row", "_column")
        .join(assign_tiles(right, "_column", "_row").drop(key), tile_keys)
        .drop(*tile_keys)
    )
    return lookup(lookup(left, tile_grids, key, "anti"), right, key).unionByName(tiled)
