"""Shortest paths from the known genes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    rint,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from locusrank.functions.values import or_zero
from locusrank.graph.connectivity import label_components
from locusrank.graph.messages import Graph
from locusrank.graph.searches import MultiSourceBFS
from locusrank.plans.groups import with_running_aggregates
from locusrank.plans.joins import join_group_columns, flag_members, lookup, union_all
from locusrank.plans.scratch import (
    materialize,
    materialize_with_count,
    release,
    temporary_tables,
)
from locusrank.plans.tasks import task_count


def find_nearest_known_genes(network: DataFrame, known: DataFrame) -> DataFrame:
    """Find each gene's nearest known gene (first in sort order on ties) and its ``hops``; null if unreachable."""
    with Graph(network, known) as graph:
        sources = graph.nodes.filter("known").select("id", col("id").alias("nearest"))
        levels = _breadth_first_search(
            graph, sources, F.min("nearest").alias("nearest")
        )
    reached = union_all(levels)
    nearest = join_group_columns(
        reached,
        graph.nodes.filter("known")
        .select("id", "gene")
        .toDF("nearest", "nearest_known"),
        "nearest",
    )
    return graph.nodes.join(nearest, "id", "left").select(
        "gene", "hops", "nearest_known"
    )


def estimate_betweenness(
    network: DataFrame,
    known: DataFrame,
    tolerance: float = 0.0075,
    batch: int = 192,
    seed: int = 0,
) -> DataFrame:
    """Estimate each gene's ``betweenness``: its fraction of shortest paths, summed over pairs of other known genes.

    Shortest paths are computed from a random sample of known genes to all the others (Brandes 2001). Each component
    with at least two known genes samples ``batch`` sources per pass, and all components share the same passes.
    A component converges when its total ``standard_error`` is at most ``tolerance`` times its total betweenness.
    Once all its known genes are sampled, its result is exact and the error is 0. ``sources`` is the sample size, and
    ``path_share`` is the betweenness normalized by the number of pairs of known genes.

    Each search credits only the part of a path far from its source, since the search from the other end covers the
    near part (Geisberger, Sanders and Schultes 2008). All sources therefore contribute to the estimates around every
    known gene, and genes near a sampled source are not overestimated.
    """
    if batch < 2:
        raise ValueError(
            "an error can only be estimated from two or more sources a pass"
        )
    with Graph(network, known) as graph:
        nodes = materialize(
            graph.nodes.join(label_components(graph.nodes, network, known), "gene")
        )
        targets = materialize(
            nodes.filter("known AND known_genes > 1").select("id", "gene", "component")
        )
        queue = materialize(
            with_running_aggregates(
                targets, ["component"], [xxhash64("gene", lit(seed)), "id"], turn=lit(1)
            )
        )
        totals = nodes.withColumns(
            {"sources": lit(0), "total": lit(0.0), "squares": lit(0.0)}
        )
        unconverged, num_unconverged = materialize_with_count(
            targets.select("component").distinct()
        )
        num_sampled, mean_distances = 0, None
        while num_unconverged:
            previous_totals = totals
            with temporary_tables() as keep:
                sources = lookup(
                    queue.filter(
                        col("turn").between(num_sampled + 1, num_sampled + batch)
                    ),
                    unconverged,
                    "component",
                )
                source_index = (
                    (col("turn") - num_sampled - 1).cast("int").alias("source")
                )
                sources = materialize(sources.select("id", "component", source_index))
                bfs = MultiSourceBFS(graph, sources, batch)
                # Searches from both ends must split a path at the same point, so reuse the first pass's distances.
                mean_distances = mean_distances or keep(
                    materialize(_compute_mean_source_distance(bfs, targets))
                )
                num_sampled += batch
                dependencies = _accumulate_dependencies(bfs, sources, mean_distances)
                totals = keep(
                    materialize(
                        _accumulate_pass(
                            previous_totals, dependencies, unconverged, num_sampled
                        )
                    )
                )
            release(previous_totals, unconverged)
            excess_error = totals.groupBy("component").agg(
                F.sum(_standard_error() - tolerance * _estimate()).alias("excess")
            )
            unconverged, num_unconverged = materialize_with_count(
                excess_error.filter("excess > 0").select("component")
            )

    known_count = nodes.filter("known").count()
    return totals.select(
        *("gene", "known", "degree"),
        _estimate().alias("betweenness"),
        (_estimate() / max(known_count * (known_count - 1) / 2, 1.0)).alias(
            "path_share"
        ),
        _standard_error().alias("standard_error"),
        col("sources").cast("long"),
    )


def _estimate() -> Column:
    return when(
        col("sources") > 0, col("total") * (col("known_genes") / col("sources"))
    ).otherwise(0.0)


def _standard_error() -> Column:
    """Return the standard error of a total estimated by sampling without replacement."""
    n = col("sources")
    population = col("known_genes")
    variance = greatest(col("squares") - col("total") ** 2 / n, lit(0.0)) / (n - 1)
    return when(
        (n > 1) & (n < population), sqrt(variance * population * (population - n) / n)
    ).otherwise(0.0)


def _accumulate_pass(
    totals: DataFrame, dependencies: DataFrame, components: DataFrame, num_sampled: int
) -> DataFrame:
    """Add one pass's dependencies and their squares to the totals, and update the sample size of ``components``."""
    updates = {
        "sources": when(
            col("searched"), least("known_genes", lit(num_sampled))
        ).otherwise(col("sources")),
        "total": col("total") + or_zero("gain"),
        "squares": col("squares") + or_zero("square"),
    }
    joined = flag_members(
        totals.join(dependencies, "id", "left"), components, "searched"
    )
    return joined.withColumns(updates).select(*totals.columns)


def _compute_mean_source_distance(bfs: MultiSourceBFS, targets: DataFrame) -> DataFrame:
    """Compute ``far``, each target's mean distance from the sources in its ``component``, rounded to whole hops."""
    reached = union_all(
        level.withColumn("hops", lit(hops)) for hops, level in enumerate(bfs.levels)
    )
    mean_distance = rint(F.sum(col("hops") * bfs.count()) / F.sum(bfs.count()))
    return (
        reached.join(targets, "id")
        .groupBy("id", "component")
        .agg(mean_distance.alias("far"))
    )


def _accumulate_dependencies(
    bfs: MultiSourceBFS, sources: DataFrame, mean_distances: DataFrame
) -> DataFrame:
    """Sum each gene's per-source dependencies as ``gain``, and their squares as ``square``.

    Only the part of a path beyond its split point (``border``) counts. This is the midpoint, shifted away from the
    end with the greater mean distance from the sources. A chain leading to a known gene is then credited by all
    searches that end there, not by the one that starts there. In the forward pass, ``value`` is a gene's number of
    shortest paths. In the backward pass, it is the contribution per path from the targets with that ``border``.
    """

    def make_entry(source: Column, value: Column, **extra_fields: Column) -> Column:
        return struct(
            *(
                field.alias(name)
                for name, field in {
                    "source": source,
                    "value": value,
                    **extra_fields,
                }.items()
            )
        )

    steps = bfs.steps_towards(mean_distances)
    path_counts = [
        sources.select(
            "id", array(make_entry(col("source"), lit(1.0))).alias("entries")
        )
    ]
    for step in steps:
        path_counts.append(bfs.carry(step, path_counts[-1]))

    distance_by_source = sort_array(collect_list(struct("source", "far")))["far"].alias(
        "source_far"
    )
    source_distances = materialize(
        sources.join(mean_distances.drop("component"), "id")
        .groupBy("component")
        .agg(distance_by_source)
    )

    def get_target_entries(hops: int) -> DataFrame:
        def to_backward_entry(entry: Column) -> Column:
            split_point = (hops + col("source_far")[entry["source"]] - col("far")) / 2
            return make_entry(entry["source"], 1 / entry["value"], border=split_point)

        reached = lookup(path_counts[hops], mean_distances.select("id"), "id", "semi")
        reached = join_group_columns(
            join_group_columns(reached, mean_distances, "id"),
            source_distances,
            "component",
        )
        return reached.select(
            "id", transform("entries", to_backward_entry).alias("entries")
        )

    backward_levels: list[DataFrame] = []
    for hops in range(len(steps) - 1, 0, -1):
        successors = union_all(
            [
                get_target_entries(hops + 1),
                *(level.drop("hops") for level in backward_levels[-1:]),
            ]
        )
        backward_level = bfs.carry(
            steps[hops].backwards(), successors, col("border") <= hops
        )
        backward_levels.append(backward_level.withColumn("hops", lit(hops)))

    def halve_at_split_point(entry: Column) -> Column:
        return make_entry(
            entry["source"],
            when(entry["border"] == col("hops"), 0.5).otherwise(1.0) * entry["value"],
        )

    forward = [level.withColumn("back", lit(False)) for level in path_counts[:-1]]
    backward = [
        level.select("id", transform("entries", halve_at_split_point), lit(True))
        for level in backward_levels
    ]
    combined = union_all(
        df.toDF("id", "entries", "back") for df in [*forward, *backward]
    )
    combined = combined.repartition(
        task_count(sources.sparkSession, sum(step.uses for step in steps)), "id"
    )
    forward_sum, backward_sum = (
        F.sum(when(col("back") == is_backward, col("value")))
        for is_backward in (False, True)
    )
    dependencies = combined.select("id", "back", inline("entries")).groupBy(
        "id", "source"
    )
    dependencies = dependencies.agg((forward_sum * backward_sum).alias("share"))
    return dependencies.groupBy("id").agg(
        F.sum("share").alias("gain"), F.sum(col("share") ** 2).alias("square")
    )


def _breadth_first_search(
    graph: Graph, sources: DataFrame, agg_expr: Column
) -> list[DataFrame]:
    """Return one DataFrame per BFS level, holding the genes first reached after 0, 1, 2, ... ``hops``.

    An undirected edge leads back at most one level, so only the last two levels are checked for visited nodes.
    """
    levels = [sources]
    while True:
        visited = [level.select("id", lit(True).alias("seen")) for level in levels[-2:]]
        candidates = (
            union_all([graph.send(levels[-1]), *visited])
            .groupBy("id")
            .agg(agg_expr, F.max("seen").alias("seen"))
        )
        frontier, frontier_size = materialize_with_count(
            candidates.filter(col("seen").isNull()).drop("seen")
        )
        if not frontier_size:
            return [
                level.withColumn("hops", lit(hops)) for hops, level in enumerate(levels)
            ]
        levels.append(frontier)
