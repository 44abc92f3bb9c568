"""Order-dependent group operations: running aggregates, quantiles and list concatenation.

Regular-sized groups use a single-shuffle plan, either a window or a collect aggregate. Groups larger than
``spark.locusrank.maxGroupRows`` are range-partitioned into slices, which are processed in parallel and then merged
using one summary row per slice. These functions scan their input more than once, so pass a materialized table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from locusrank.functions.lists import SEPARATOR
from locusrank.plans.joins import join_group_columns, lookup
from locusrank.plans.scratch import (
    known_row_count,
    materialize,
    materialize_with_count,
    release,
)

MAX_GROUP_ROWS = "spark.locusrank.maxGroupRows"
# Spark's maximum row size, minus headroom for the other columns.
MAX_TEXT_BYTES = 2**31 - 2**20

Plan = Callable[[DataFrame], DataFrame]

SLICE = "_slice"
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda offset, partial: coalesce(offset + partial, offset, partial)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


class TextTooLongError(ValueError):
    """Raised when a group's concatenated items exceed the maximum size of a single value."""


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "50000"))


def dispatch_by_group_size(
    rows: DataFrame, keys: Sequence[str], regular_plan: Plan, skew_plan: Plan
) -> DataFrame:
    """Count rows per group, then apply the regular plan to groups that fit a task and the equivalent skew plan to the rest."""
    limit = max_group_rows(rows.sparkSession)
    hot_keys = rows.groupBy(*keys).count().filter(col("count") > limit)
    if known_row_count(rows) <= limit or hot_keys.isEmpty():
        return regular_plan(rows)
    hot_keys = materialize(hot_keys.select(*keys))
    return regular_plan(lookup(rows, hot_keys, keys, "anti")).unionByName(
        skew_plan(lookup(rows, hot_keys, keys, "semi"))
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_name: str = "sum",
    **values: Column,
) -> DataFrame:
    """Add the running ``sum``, ``min`` or ``max`` of each value, up to and including the current row.

    ``order`` must be unique within a group, so aggregate ties first. If ``keys`` is empty, all rows form one group.
    """
    if not keys:
        return with_running_aggregates_in_slices(
            rows.withColumn("_all", lit(0)), ["_all"], order, agg_name, **values
        ).drop("_all")
    aggregate, _ = _RUNNING_AGGREGATES[agg_name]

    def aggregate_over_window(df: DataFrame) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {name: aggregate(value).over(window) for name, value in values.items()}
        )

    def aggregate_in_slices(df: DataFrame) -> DataFrame:
        return with_running_aggregates_in_slices(df, keys, order, agg_name, **values)

    return dispatch_by_group_size(
        rows, keys, aggregate_over_window, aggregate_in_slices
    )


def concat_sorted(item: str, order: Sequence[str] = ()) -> Column:
    """Concatenate the non-null items of a bounded-size group into one string, sorted by ``order`` or else by value."""
    if order:
        sorted_items = sort_array(
            collect_list(when(col(item).isNotNull(), struct(struct(*order), item)))
        )[item]
    else:
        sorted_items = sort_array(collect_list(item))
    return when(count(item) > 0, array_join(sorted_items, SEPARATOR)).alias(item)


def concat_group_items(
    rows: DataFrame,
    keys: Sequence[str],
    items: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Concatenate each ``items`` column into one sorted string per group, and add the group's row count as ``rows``."""

    def concat_directly(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(concat_sorted(item, order) for item in items), count("*").alias("rows")
        )

    return dispatch_by_group_size(
        rows,
        keys,
        concat_directly,
        lambda df: concat_group_items_in_slices(df, keys, items, order),
    )


def concat_group_items_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    items: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Variant of :func:`concat_group_items` for oversized groups. The final step merges only a few partial strings.

    Before concatenating, raises :class:`TextTooLongError` naming a group whose string would exceed ``MAX_TEXT_BYTES``.
    """
    size_bytes = sum(
        coalesce(F.sum(octet_length(item) + len(SEPARATOR)), lit(0)) for item in items
    )
    oversized_group = (
        rows.groupBy(*keys)
        .agg(size_bytes.alias("bytes"))
        .filter(col("bytes") > MAX_TEXT_BYTES)
        .first()
    )
    if oversized_group:
        raise TextTooLongError(
            f"the list of {oversized_group.asDict()} exceeds the {MAX_TEXT_BYTES} bytes of one value"
        )

    repeat_count = col("rows").cast("int")
    repeated_items = {
        item: concat(item, repeat(concat(lit(SEPARATOR), item), repeat_count - 1))
        for item in items
    }
    runs = rows.groupBy(*keys, *order, *items).agg(count("*").alias("rows"))
    runs = runs.withColumn("_order", struct(*order or items)).withColumns(
        repeated_items
    )

    def concat_by(df: DataFrame, group_cols: Sequence[str], order_by: str) -> DataFrame:
        concat_exprs = [concat_sorted(item, [order_by]) for item in items]
        return df.groupBy(*group_cols).agg(*concat_exprs, F.sum("rows").alias("rows"))

    return concat_by(
        concat_by(in_slices(runs, keys, ["_order"]), [*keys, SLICE], "_order"),
        keys,
        SLICE,
    )


def collect_items(rows: DataFrame, keys: Sequence[str], item: str) -> DataFrame:
    """Collect each group's items, which must already be distinct, into a sorted array column named ``items``."""

    def collect_sorted(df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.groupBy(*keys, *extra_keys).agg(
            sort_array(collect_list(item)).alias("items")
        )

    def collect_in_slices(df: DataFrame) -> DataFrame:
        partial_arrays = collect_sorted(in_slices(df, keys, [item]), SLICE)
        sorted_slices = sort_array(collect_list(struct(SLICE, "items")))
        return partial_arrays.groupBy(*keys).agg(
            flatten(sorted_slices["items"]).alias("items")
        )

    return dispatch_by_group_size(rows, keys, collect_sorted, collect_in_slices)


def compute_weighted_quantiles(
    counts: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group from each distinct ``value`` and its count in ``rows``."""
    cumulative = with_running_aggregates(counts, keys, ["value"], upto=col("rows"))
    cumulative = join_group_columns(
        cumulative,
        materialize(counts.groupBy(*keys).agg(F.sum("rows").alias("total"))),
        keys,
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("upto") > position, col("value").cast("double")))

    def quantile(probability: float) -> Column:
        position = (col("total") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative.groupBy(*keys).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def in_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows into ordered slices that each fit one task, and add the slice ID.

    Range boundaries are sampled, so slices target half of ``maxGroupRows`` and are materialized to keep them stable.
    """
    materialized, row_count = materialize_with_count(rows)
    num_slices = 2 * row_count // max_group_rows(rows.sparkSession) + 1
    sliced = materialize(
        materialized.repartitionByRange(num_slices, *keys, *order).withColumn(
            SLICE, spark_partition_id()
        )
    )
    release(materialized)
    return sliced


def with_running_aggregates_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_name: str = "sum",
    **values: Column,
) -> DataFrame:
    """Variant of :func:`with_running_aggregates` that uses range partitioning to handle groups of any size."""
    aggregate, combine = _RUNNING_AGGREGATES[agg_name]
    sliced = in_slices(rows, keys, order)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        sliced.groupBy(*keys, SLICE)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            SLICE,
            *(
                aggregate(name).over(preceding_slices).alias(f"_{name}_before")
                for name in values
            ),
        )
    )
    slice_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partials = sliced.withColumns(
        {name: aggregate(value).over(slice_window) for name, value in values.items()}
    )
    return (
        join_group_columns(partials, slice_offsets, [*keys, SLICE])
        .withColumns(
            {name: combine(col(f"_{name}_before"), col(name)) for name in values}
        )
        .drop(SLICE, *(f"_{name}_before" for name in values))
    )
