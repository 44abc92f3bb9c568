"""Triangle counting and k-core decomposition. Both expect a materialized network without self-links."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    desc_nulls_first,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from locusrank.functions.values import or_zero
from locusrank.graph.messages import Graph
from locusrank.operators.network import compute_degrees
from locusrank.plans.groups import max_group_rows
from locusrank.plans.joins import join_group_columns, lookup, union_all
from locusrank.plans.scratch import (
    materialize,
    materialize_with_count,
    release,
    temporary_tables,
)

_INCREMENTAL_UPDATE_THRESHOLD = 0.15


def count_triangles(network: DataFrame) -> DataFrame:
    """Return each gene's ``degree``, number of ``triangles`` and local ``clustering`` coefficient.

    Each edge is oriented towards its higher-degree endpoint, which bounds the out-degree by ``sqrt(2 * edges)`` and
    leaves hubs with almost no outgoing edges. Each triangle is found once, by intersecting two short adjacency lists.
    """
    nodes = materialize(
        compute_degrees(network).withColumn("id", monotonically_increasing_id())
    )
    ranks = nodes.select("gene", struct("degree", "id"))
    pairs = join_group_columns(
        network.filter(col("gene") < col("neighbour")), ranks.toDF("gene", "a"), "gene"
    )
    pairs = join_group_columns(pairs, ranks.toDF("neighbour", "b"), "neighbour")
    adjacency = pairs.groupBy(least("a", "b")["id"].alias("low"))
    adjacency = materialize(
        adjacency.agg(collect_list(greatest("a", "b")["id"]).alias("above_low"))
    )

    edges = adjacency.filter(size("above_low") > 1).withColumn(
        "middle", explode("above_low")
    )
    common_neighbours = lookup(
        edges, adjacency.toDF("middle", "above_middle"), "middle"
    ).select(
        "low", "middle", array_intersect("above_low", "above_middle").alias("tops")
    )
    triangle_nodes = common_neighbours.select(
        size("tops").alias("found"), posexplode(concat(array("low", "middle"), "tops"))
    )
    triangle_counts = (
        triangle_nodes.filter(col("found") > 0)
        .groupBy(col("col").alias("id"))
        .agg(F.sum(when(col("pos") < 2, col("found")).otherwise(1)).alias("triangles"))
    )
    node_stats = nodes.join(triangle_counts, "id", "left").select(
        "gene", "degree", or_zero("triangles")
    )
    max_triangles = col("degree") * (col("degree") - 1.0) / 2
    return node_stats.withColumn("clustering", try_divide("triangles", max_triangles))


def find_core_numbers(network: DataFrame) -> DataFrame:
    """Return each gene's ``core_number``: the largest k for which it belongs to a subgraph of minimum degree k.

    Each estimate starts at the gene's degree and is lowered to the h-index of its neighbours' estimates until
    convergence (Montresor, De Pellegrini and Miorandi 2013). Neighbour estimates are counted before sorting, so a
    hub's task processes a few distinct values rather than one row per neighbour.
    """
    with Graph(network) as graph:
        state = graph.nodes.select("id", col("degree").alias("core"))
        changed_count = graph.node_count
        # Finding the affected genes adds stages, which only pay off if many edges can be skipped.
        is_large = graph.edge_count > 100 * max_group_rows(network.sparkSession)
        while changed_count:
            update_cores = (
                _update_affected_cores
                if is_large
                and changed_count < _INCREMENTAL_UPDATE_THRESHOLD * graph.node_count
                else _update_all_cores
            )
            previous_state = state
            with temporary_tables() as keep:
                state, changed_count = materialize_with_count(
                    update_cores(graph, previous_state), col("core") < col("before")
                )
                keep(state)
            release(previous_state)
    return graph.nodes.join(state, "id").select(
        "gene", "degree", col("core").cast("int").alias("core_number")
    )


def _update_all_cores(graph: Graph, state: DataFrame) -> DataFrame:
    return _lower(state, graph.send(state.select("id", "core")))


def _update_affected_cores(graph: Graph, state: DataFrame) -> DataFrame:
    """Recompute a gene's core estimate only if a neighbour's estimate has just dropped below it.

    The small message tables are materialized before joining the full gene table, so Spark knows their size and can
    avoid shuffling that table.
    """
    cores = state.select("id", "core")
    decreases = materialize(
        graph.send(
            state.filter("core < before").select(
                "id", col("core").alias("after"), "before"
            )
        )
    )
    invalidated = lookup(decreases, cores, "id").filter(
        "after < core AND core <= before"
    )
    affected = materialize(invalidated.select("id", "core").distinct())
    neighbour_cores = lookup(
        materialize(graph.send(affected.select("id", col("id").alias("asker")))),
        cores,
        "id",
    )
    updated = _lower(affected, neighbour_cores.select(col("asker").alias("id"), "core"))
    return updated.unionByName(
        cores.join(affected, "id", "anti").withColumn("before", col("core"))
    )


def _lower(own: DataFrame, of_neighbours: DataFrame) -> DataFrame:
    estimates = union_all(
        [
            of_neighbours.withColumn("votes", lit(1)),
            own.select("id", col("core").alias("before")),
        ]
    )
    histogram = estimates.groupBy("id", "core").agg(
        F.sum("votes").alias("votes"), F.max("before").alias("before")
    )
    cumulative_count = F.sum("votes").over(
        Window.partitionBy("id").orderBy(desc_nulls_first("core"))
    )
    h_index = F.max(least("core", "reaching"))
    by_gene = histogram.withColumn("reaching", cumulative_count).groupBy("id")
    return by_gene.agg(h_index.alias("core"), F.max("before").alias("before"))
