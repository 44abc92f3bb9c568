"""Balanced graph partitioning: split genes into blocks of similar size while keeping many edges within blocks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    shiftleft,
    when,
    xxhash64,
)

from locusrank.graph.messages import Graph
from locusrank.plans.groups import max_group_rows
from locusrank.plans.joins import join_group_columns, lookup
from locusrank.plans.scratch import materialize, temporary_tables
from locusrank.plans.tasks import task_count

_LABEL_PROPAGATION_ROUNDS = 2
_MERGE_ROUNDS = 2
_POINTER_JUMPS = 2
# Genes above this multiple of the mean degree are excluded from grouping, as they would merge unrelated groups.
_HUB_FACTOR = 4
_MIN_GROUPS_PER_BLOCK = 8


def partition_genes(graph: Graph, num_blocks: int) -> DataFrame:
    """Return a materialized table of gene ``id`` and zero-based ``block``. Call inside the graph's ``with`` block.

    Label propagation forms small groups, each group merges with the one it has the most edges to, and the groups
    are hash-partitioned. Hubs and genes in groups large enough to skew the blocks are hashed individually.
    """
    spark = graph.nodes.sparkSession
    tasks = task_count(spark, graph.edge_count)
    is_hub = col("degree") > min(
        _HUB_FACTOR * graph.edge_count / max(graph.node_count, 1), max_group_rows(spark)
    )

    with temporary_tables() as keep:
        hubs = materialize(graph.nodes.filter(is_hub).select("id"))
        groups = graph.nodes.filter(~is_hub).select("id", col("id").alias("group"))
        for regroup in [_propagate_labels] * _LABEL_PROPAGATION_ROUNDS + [
            _merge_groups
        ] * _MERGE_ROUNDS:
            groups = materialize(
                regroup(groups, lookup(graph.send(groups), hubs, "id", "anti"), tasks)
            )

        genes = graph.nodes.select("id", "degree").join(groups, "id", "left")
        group_fraction = greatest(
            count("*") / max(graph.node_count, 1),
            F.sum("degree") / max(graph.edge_count, 1),
        )
        size_flags = genes.groupBy("group").agg(
            (group_fraction * num_blocks * _MIN_GROUPS_PER_BLOCK > 1).alias("too_large")
        )
        genes = lookup(
            genes, materialize(size_flags.filter("too_large")), "group", "left"
        )
        partition_key = when(col("too_large") | isnull("group"), col("id")).otherwise(
            col("group")
        )
        return keep(
            materialize(
                genes.select(
                    "id", pmod(xxhash64(partition_key), lit(num_blocks)).alias("block")
                )
            )
        )


def _propagate_labels(groups: DataFrame, heard: DataFrame, tasks: int) -> DataFrame:
    """Assign each gene the most frequent group label among itself and its neighbours."""
    return _get_mode_per_key(
        groups.unionByName(heard).repartition(tasks, "id"), "id", "group"
    )


def _merge_groups(groups: DataFrame, heard: DataFrame, tasks: int) -> DataFrame:
    """Merge each group into the group it has the most edges to.

    A chain of merge targets usually ends in two groups that point to each other; the smaller id becomes the label.
    """
    edges = (
        heard.withColumnRenamed("group", "pick")
        .repartition(tasks, "id")
        .join(groups, "id")
    )
    targets = materialize(
        _get_mode_per_key(edges.filter(col("group") != col("pick")), "group", "pick")
    )
    targets = targets.withColumn("merged", least("group", "pick"))
    for _ in range(_POINTER_JUMPS):
        next_targets = targets.withColumnRenamed("group", "via")
        targets = join_group_columns(
            targets.select("group", col("pick").alias("via")), next_targets, "via"
        ).drop("via")
    merged = lookup(groups, targets.select("group", "merged"), "group", "left")
    return merged.select("id", coalesce("merged", "group").alias("group"))


def _get_mode_per_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the most frequent value per key. All keys use the same tie-breaker so that neighbours converge."""
    counts = df.groupBy(key_col, value_col).count()
    return counts.groupBy(key_col).agg(
        max_by(value_col, shiftleft("count", 32) + F.hash(value_col)).alias(value_col)
    )
