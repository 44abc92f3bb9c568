"""Join and union helpers. Joins are null-safe and let Spark split hot keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from locusrank.functions.values import coalesce_false, or_zero

MAX_BROADCAST_BYTES = "spark.locusrank.maxBroadcastBytes"


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within ``spark.locusrank.maxBroadcastBytes`` (default 32 MiB)."""
    return size_bytes <= int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 << 20)))


def broadcast_if_small(table: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the table's measured size is within the limit. Larger tables use a shuffle join."""
    return broadcast(table) if fits_broadcast(table.sparkSession, size_bytes) else table


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``table`` using null-safe equality.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle. A
    plain join on an aggregate's grouping key reuses that aggregate's partitioning, so a hot key stays in one
    task. A null-safe join partitions on derived expressions, so each side gets its own shuffle and the hot key
    is split across as many tasks as needed. ``table`` is broadcast only if Spark considers it small enough.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_{key}_looked_up" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def join_group_columns(
    rows: DataFrame, per_group: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Add the columns of ``per_group``, a table with one row for every group.

    Uses a left join even though every row matches. With an inner join Spark may choose to broadcast ``rows``,
    and all downstream work on a hot group would then run in the single task that holds the group's row.
    If there are only a few groups, pass a materialized table so that its size is known before ``rows`` is shuffled.
    """
    return lookup(rows, per_group, keys, "left")


def flag_members(rows: DataFrame, members: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether the row's key is in ``members``, a table of distinct keys."""
    flagged_members = members.withColumn(flag_col, lit(True))
    return lookup(rows, flagged_members, members.columns, "left").withColumn(
        flag_col, coalesce_false(flag_col)
    )


def lookup_counts(rows: DataFrame, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join the non-key columns of ``counts``, defaulting to 0 for unmatched keys."""
    joined = lookup(rows, counts, keys, "left")
    return joined.withColumns(
        {name: or_zero(name) for name in counts.columns if name not in keys}
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates of each row's group. Unlike a window, this never sends a whole group to one task."""
    per_group = rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return join_group_columns(rows, per_group, keys)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more tables by column name, filling missing columns with null."""
    tables = list(tables)
    if len(tables) <= 1:
        return tables[0]
    middle = len(tables) // 2
    return union_all(tables[:middle]).unionByName(
        union_all(tables[middle:]), allowMissingColumns=True
    )
