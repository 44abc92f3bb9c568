"""Community detection on the gene network using a parallel Louvain method (Blondel et al. 2008)."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from locusrank.functions.chance import hypergeometric_tail
from locusrank.functions.values import or_zero
from locusrank.graph.connectivity import label_components
from locusrank.graph.messages import Graph
from locusrank.operators.network import compute_degrees, drop_self_links
from locusrank.plans.groups import max_group_rows
from locusrank.plans.joins import (
    join_group_columns,
    flag_members,
    lookup,
    with_group_aggregates,
)
from locusrank.plans.scratch import materialize, materialize_with_metrics, release
from locusrank.plans.tasks import task_count

# Early levels use a higher resolution so that a hub's module does not absorb its neighbours before they form their
# own modules. These levels only provide an initial assignment, so their convergence threshold is ten times looser.
_WARM_UP_RESOLUTIONS = (4.0, 2.0)

# Only a random fraction of nodes may move per iteration. Otherwise neighbours would keep swapping modules.
_MOVE_FRACTION = 0.8
_SHARD_KEYS = ["id", "shard"]


class _Level:
    """The weighted edges of one Louvain level, partitioned by node and cached for the duration of a ``with`` block.

    High-volume nodes are split across several shards to limit skew. Each node has a zero-weight self-loop, so its
    current module is evaluated in the same way as its neighbours' modules.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame) -> None:
        limit = max_group_rows(nodes.sparkSession)
        shards = ceil(col("volume") / limit).alias("shards")
        self._large = materialize(
            nodes.filter(col("volume") > limit).select("id", shards)
        )
        edges = edges.unionByName(
            nodes.select("id", col("id").alias("to"), lit(0).alias("weight"))
        )
        self._tasks = task_count(nodes.sparkSession, edges.count())
        edges = join_group_columns(
            join_group_columns(edges, self._large, "id"),
            self._large.toDF("to", "to_shards"),
            "to",
        )
        edges = edges.select(
            "id", _shard_by("to", "shards"), "to", "to_shards", "weight"
        )
        self._edges = self._dealt(edges).sortWithinPartitions(*_SHARD_KEYS)

    def __enter__(self) -> "_Level":
        self._edges.persist()
        return self

    def __exit__(self, *_) -> None:
        self._edges.unpersist()

    def spread(self, nodes: DataFrame) -> DataFrame:
        """Replicate each node's row once per shard, co-partitioned with that shard's edges."""
        shard_ids = explode(sequence(lit(0), coalesce("shards", lit(1)) - 1))
        replicated = (
            join_group_columns(nodes, self._large, "id")
            .withColumn("shard", shard_ids)
            .drop("shards")
        )
        return self._dealt(replicated).sortWithinPartitions(*_SHARD_KEYS)

    def links_to_modules(self, sharded_nodes: DataFrame) -> DataFrame:
        """Sum each node's edge ``weight`` per adjacent ``module``, keeping the module columns of ``sharded_nodes``."""
        module_cols = [
            name for name in sharded_nodes.columns if name not in _SHARD_KEYS
        ]
        messages = self._edges.join(sharded_nodes.hint("merge"), _SHARD_KEYS)
        messages = messages.select(
            col("to").alias("id"),
            _shard_by("module", "to_shards"),
            *module_cols,
            "weight"
        )
        return (
            self._dealt(messages)
            .groupBy(*_SHARD_KEYS, *module_cols)
            .agg(F.sum("weight").alias("weight"))
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._tasks, *_SHARD_KEYS)


def find_modules(
    network: DataFrame, min_gain: float = 1e-3, seed: int = 0
) -> DataFrame:
    """Assign each gene of a materialized network to a ``module``, labelled by the module's first gene symbol.

    At each level, nodes move to the neighbouring module with the largest modularity gain until no iteration could
    gain ``min_gain``. The modules then become the nodes of the next level, until a level gains less than that.
    A final refinement pass moves individual genes, and disconnected modules are split into their connected
    components. The result is deterministic.
    """
    # Ids follow the order of the random tags and each module is labelled by its highest id, so ids can break ties.
    tag = xxhash64("gene", lit(seed))
    graph = Graph(drop_self_links(network), order=tag)
    gene_edges = materialize(graph.edges.withColumn("weight", lit(1).cast("long")))
    genes = graph.nodes.select("id", col("degree").alias("volume"), tag.alias("tag"))
    membership = genes.withColumn("module", col("id"))

    nodes, edges, modularity = genes, gene_edges, -1.0
    for level in count() if graph.edge_count else ():
        is_warm_up = level < len(_WARM_UP_RESOLUTIONS)
        resolution, level_min_gain = (
            (_WARM_UP_RESOLUTIONS[level], 10 * min_gain)
            if is_warm_up
            else (1.0, min_gain)
        )
        assignment = _run_local_moves(
            nodes.withColumn("module", col("id")),
            edges,
            graph,
            resolution,
            level_min_gain,
        )
        assignment = with_group_aggregates(assignment, ["module"], top=F.max("id"))
        assignment = materialize(
            assignment.select("id", "volume", "tag", col("top").alias("module"))
        )
        merged = assignment.select("id", "module").toDF("module", "merged")
        membership = (
            join_group_columns(membership, merged, "module")
            .withColumn("module", col("merged"))
            .drop("merged")
        )
        nodes, edges, new_modularity = _coarsen_graph(
            assignment, edges, graph.edge_count
        )
        gain = new_modularity - modularity
        modularity = new_modularity
        if gain < min_gain and not is_warm_up:
            membership = _run_local_moves(
                materialize(membership), gene_edges, graph, 1.0, min_gain
            )
            break

    return _split_disconnected_modules(
        graph.nodes.join(membership, "id").select("gene", "module"), network
    )


def describe_modules(
    modules: DataFrame, network: DataFrame, known: DataFrame, winners: DataFrame
) -> DataFrame:
    """Annotate each gene with its module's size and counts of links, known genes and winners.

    ``known_p_value`` is the probability that a random gene set of the same size has at least as many known genes.
    """
    modules = materialize(modules)
    edges = join_group_columns(drop_self_links(network), modules, "gene")
    edges = join_group_columns(
        edges, modules.toDF("neighbour", "other_module"), "neighbour"
    )
    is_internal = col("module") == col("other_module")
    link_counts = edges.groupBy("module").agg(
        count_if(is_internal & (col("gene") < col("neighbour"))).alias(
            "internal_links"
        ),
        count_if(~is_internal).alias("external_links"),
    )

    genes = flag_members(
        flag_members(modules, known, "known"),
        winners.select("gene").distinct(),
        "winner",
    )
    genes, totals = materialize_with_metrics(
        genes, genes=F.count("*"), known=count_if("known")
    )
    summary = genes.groupBy("module").agg(
        F.count("*").alias("module_size"),
        count_if("known").alias("known_genes"),
        count_if("winner").alias("winners"),
    )
    total_known = lit(totals["known"])
    total_genes = lit(totals["genes"])
    p_value = hypergeometric_tail(
        col("known_genes"), col("module_size"), total_known, total_genes
    )
    summary = summary.join(link_counts, "module", "left").select(
        *summary.columns,
        or_zero("internal_links"),
        or_zero("external_links"),
        p_value.alias("known_p_value")
    )
    return join_group_columns(genes, summary, "module")


def _split_disconnected_modules(modules: DataFrame, network: DataFrame) -> DataFrame:
    edges = join_group_columns(
        join_group_columns(network, modules, "gene"),
        modules.toDF("neighbour", "other_module"),
        "neighbour",
    )
    internal_edges = materialize(
        edges.filter("module = other_module").select("gene", "neighbour")
    )
    genes = compute_degrees(network).select("gene")
    return label_components(genes, internal_edges, genes.limit(0)).select(
        "gene", col("component").alias("module")
    )


def _run_local_moves(
    assignment: DataFrame,
    edges: DataFrame,
    graph: Graph,
    resolution: float,
    min_gain: float,
) -> DataFrame:
    """Run local moves until the expected gain falls below ``min_gain``, and return the best assignment found.

    Each iteration scores the assignment it starts from. If the previous iteration's moves conflicted and gained
    less than ``min_gain``, the fraction of nodes allowed to move is halved.
    """
    best_assignment = assignment
    best_quality = -math.inf
    move_fraction = _MOVE_FRACTION
    has_moved = False
    # The level's edges are derived from the initial assignment, so it must not be released.
    initial_assignment = assignment
    with _Level(initial_assignment, edges) as level:
        for iteration in count():
            may_move = (
                pmod(xxhash64("tag", lit(iteration)), 2**32) < move_fraction * 2**32
            )
            nodes = level.spread(_with_module_totals(assignment)).persist()
            try:
                next_assignment, metrics = materialize_with_metrics(
                    _move_nodes(nodes, level, resolution / graph.edge_count, may_move),
                    quality=F.sum("home_worth") / graph.edge_count,
                    possible=F.sum("gain") / graph.edge_count,
                    moves=count_if("moves"),
                )
            finally:
                nodes.unpersist()
            if has_moved and metrics["quality"] - best_quality < min_gain:
                move_fraction /= 2
            tables = {best_assignment, assignment}
            if metrics["quality"] > best_quality:
                best_assignment, best_quality = assignment, metrics["quality"]
            release(*tables - {best_assignment, initial_assignment})
            if move_fraction * metrics["possible"] < min_gain:
                release(next_assignment)
                return best_assignment
            assignment, has_moved = next_assignment, metrics["moves"] > 0


def _with_module_totals(assignment: DataFrame) -> DataFrame:
    """Add each node's module volume and singleton flag (``lone``), and relabel each module by its highest id."""
    totals = {"module_volume": F.sum("volume"), "lone": F.count("*") == 1}
    nodes = with_group_aggregates(assignment, ["module"], top=F.max("id"), **totals)
    return nodes.select("id", "volume", "tag", col("top").alias("module"), *totals)


def _move_nodes(
    nodes: DataFrame, level: _Level, penalty: float, may_move: Column
) -> DataFrame:
    """Run one iteration, scoring each module by its edge weight to the node minus that expected from their volumes."""
    candidates = level.links_to_modules(nodes.drop("volume", "tag"))
    assignment = nodes.select(
        *_SHARD_KEYS, "volume", "tag", col("module").alias("home")
    )

    is_current = col("module") == col("home")
    other_volume = col("module_volume") - when(is_current, col("volume")).otherwise(0)
    score = col("weight") - penalty * col("volume") * other_volume
    best = F.max(struct(score.alias("worth"), is_current, "module", "lone"))
    current_module = F.max("home")
    current_score = F.max(when(is_current, score))
    # When two singletons select each other's module, only one may move, or they would just swap modules.
    must_wait = (
        bool_or(is_current & col("lone")) & best["lone"] & (best["module"] < col("id"))
    )
    should_move = may_move & ~must_wait & (best["module"] != current_module)
    return (
        candidates.join(assignment.hint("merge"), _SHARD_KEYS)
        .groupBy("id", "volume", "tag")
        .agg(
            when(should_move, best["module"]).otherwise(current_module).alias("module"),
            should_move.alias("moves"),
            current_score.alias("home_worth"),
            (2 * (best["worth"] - current_score)).alias("gain"),
        )
    )


def _shard_by(column: str, shards: str) -> Column:
    return pmod(xxhash64(column), coalesce(shards, lit(1))).alias("shard")


def _coarsen_graph(
    assignment: DataFrame, edges: DataFrame, total: int
) -> tuple[DataFrame, DataFrame, float]:
    """Collapse each module into a node, and return the new nodes, the new edges and the assignment's modularity."""
    nodes, node_metrics = materialize_with_metrics(
        assignment.groupBy(col("module").alias("id")).agg(
            F.sum("volume").alias("volume"), F.max("tag").alias("tag")
        ),
        by_chance=F.sum(F.pow(col("volume") / total, 2)),
    )
    modules = assignment.select("id", "module")
    external_edges = lookup(
        lookup(edges, modules, "id"), modules.toDF("to", "to_module"), "to"
    ).filter("module != to_module")
    edges, edge_metrics = materialize_with_metrics(
        external_edges.groupBy("module", "to_module")
        .agg(F.sum("weight"))
        .toDF("id", "to", "weight"),
        between=coalesce(F.sum("weight"), lit(0)),
    )
    return nodes, edges, 1 - edge_metrics["between"] / total - node_metrics["by_chance"]
