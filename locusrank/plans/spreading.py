"""Joins and aggregations for very large tables, partitioned so that rows per task do not grow with table size.

Hot keys are detected by sampling. The sample only affects partitioning, so results are always exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from locusrank.plans.groups import max_group_rows
from locusrank.plans.joins import join_group_columns, lookup
from locusrank.plans.scratch import materialize_with_count
from locusrank.plans.tasks import task_count

_SAMPLED_PER_SHARD = 50


class SaltedJoinLayout:
    """Partitioning for salted joins, derived from ``keys``: a single column of each row's join key, scanned twice.

    A hot key's rows are salted into shards of about ``maxGroupRows``. The salt includes the input partition ID, so
    duplicate rows read by different tasks can go to different shards.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._hot, _ = _find_hot_keys(keys.toDF("key"))
        self._tasks = task_count(keys.sparkSession, keys.count())

    def lookup(
        self, rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to ``table`` with null-safe equality, replicating the table's hot-key rows to every shard."""
        hot_keys = self._hot.toDF(key, "_shards")
        num_shards = coalesce("_shards", lit(1))

        def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
            sharded = join_group_columns(df, hot_keys, key).withColumn("_shard", salt)
            salted = sharded.withColumn("_place", struct("_shard", key)).drop(
                key, "_shard", "_shards"
            )
            return salted.repartition(self._tasks, "_place")

        row_salt = pmod(xxhash64(*rows.columns, spark_partition_id()), num_shards)
        all_salts = explode(sequence(lit(0), num_shards - 1))
        joined = salt_and_repartition(rows, row_salt).join(
            salt_and_repartition(table, all_salts), "_place", how
        )
        return joined.withColumn(key, col("_place")[key]).drop("_place")


def aggregate_small_groups(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``groupBy(keys).agg(aggregates)`` for nearly unique keys. The input is scanned more than once.

    Map-side partial aggregation would hold almost all of a task's input in memory, so it is used only for hot keys.
    The remaining rows are repartitioned before they are aggregated.
    """
    num_partitions = task_count(rows.sparkSession, rows.count())
    hot_keys, num_hot_keys = _find_hot_keys(rows.select(*keys))
    regular_rows = lookup(rows, hot_keys, keys, "anti") if num_hot_keys else rows
    aggregated = (
        regular_rows.repartition(num_partitions, *keys).groupBy(*keys).agg(*aggregates)
    )
    return (
        aggregated.union(
            lookup(rows, hot_keys, keys, "semi").groupBy(*keys).agg(*aggregates)
        )
        if num_hot_keys
        else aggregated
    )


def _find_hot_keys(keys: DataFrame) -> tuple[DataFrame, int]:
    """Return the keys estimated to exceed ``maxGroupRows`` rows, with the ``_shards`` each needs, and the key count."""
    limit = max_group_rows(keys.sparkSession)
    fraction = min(_SAMPLED_PER_SHARD / limit, 1.0)
    num_shards = ceil(count("*") / (fraction * limit)).alias("_shards")
    return materialize_with_count(
        keys.sample(fraction, seed=0)
        .groupBy(*keys.columns)
        .agg(num_shards)
        .filter("_shards > 1")
    )
