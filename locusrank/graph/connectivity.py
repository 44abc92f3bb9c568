"""Connected components and widest paths, computed by graph contraction (Boruvka's algorithm).

Each phase merges every node with a neighbour along its strongest edge. This at least halves the node count, so
the number of iterations is logarithmic in the network's size rather than proportional to its diameter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from locusrank.operators.network import drop_self_links
from locusrank.plans.joins import flag_members, lookup, with_group_aggregates
from locusrank.plans.scratch import materialize, materialize_with_count, release

# Supernode representing all known genes. The empty string cannot collide with a gene symbol.
_KNOWN_SUPERNODE = ""
_JUMPS_PER_STEP = 3


def label_components(
    genes: DataFrame, network: DataFrame, known_genes: DataFrame
) -> DataFrame:
    """Label each gene with its connected ``component`` (the smallest symbol), its size and ``known_genes`` count."""
    edges = (
        drop_self_links(network)
        .select("gene", "neighbour", lit(0))
        .toDF("node", "other", "strength")
    )
    roots = _contract(edges).select(col("node").alias("gene"), "root")
    members = (
        genes.select("gene")
        .join(roots, "gene", "left")
        .withColumn("root", coalesce("root", "gene"))
    )
    return with_group_aggregates(
        materialize(flag_members(members, known_genes, "known")),
        ["root"],
        component=F.min("gene"),
        component_size=count("*"),
        known_genes=count_if("known"),
    ).drop("root", "known")


def find_strongest_paths(network: DataFrame, known_genes: DataFrame) -> DataFrame:
    """Find the highest strength threshold at which each gene outside ``known_genes`` can reach a known gene.

    ``path_strength`` considers paths of any length, while ``direct_strength`` considers only direct links.
    """
    outgoing = flag_members(
        lookup(network, known_genes, "gene", "anti"),
        known_genes.toDF("neighbour"),
        "to_known",
    )
    target = when(col("to_known"), _KNOWN_SUPERNODE).otherwise(col("neighbour"))
    edges = materialize(
        outgoing.select("gene", target, "strength").toDF("node", "other", "strength")
    )

    direct = edges.groupBy("node").agg(
        F.max(when(col("other") == _KNOWN_SUPERNODE, col("strength"))).alias("direct")
    )
    connected = _contract(edges.filter("node != other")).filter(
        col("root") == _KNOWN_SUPERNODE
    )
    strengths = direct.join(connected, "node", "left").select(
        "node", "strength", "direct"
    )
    return strengths.toDF("gene", "path_strength", "direct_strength")


def _contract(edges: DataFrame) -> DataFrame:
    """Contract the graph, returning each ``node``, its final ``root`` and the minimum ``strength`` of its merges.

    Edges must appear in both directions, except those into a node that must remain a root. No path from a node is
    stronger than the edge it merges along, so the minimum is the bottleneck of its widest path to such a root.
    """
    merges = _merge_along_strongest_edges(edges)
    source_roots = merges.select("node", col("root").alias("node_root"))
    target_roots = merges.select("node", "root").toDF("other", "other_root")
    contracted_edges, edge_count = materialize_with_count(
        lookup(lookup(edges, source_roots, "node"), target_roots, "other", "left")
        .select(
            col("node_root").alias("node"),
            coalesce("other_root", "other").alias("other"),
            "strength",
        )
        .filter((col("node") != col("other")) & (col("node") != _KNOWN_SUPERNODE))
        .groupBy("node", "other")
        .agg(F.max("strength").alias("strength"))
    )
    if not edge_count:
        return merges
    final_roots = _contract(contracted_edges).toDF(
        "root", "final_root", "later_strength"
    )
    release(contracted_edges)
    return lookup(merges, final_roots, "root", "left").select(
        "node",
        coalesce("final_root", "root").alias("root"),
        least("strength", "later_strength").alias("strength"),
    )


def _merge_along_strongest_edges(edges: DataFrame) -> DataFrame:
    """Point each node along its strongest edge, then resolve its ``root`` by pointer jumping.

    Ties are broken by a fixed ordering of the neighbours, so all cycles have length two, and the smaller node
    becomes the root. Ordering by hash keeps the trees shallow on a chain of sorted symbols.
    """
    best_edge = F.max(struct("strength", xxhash64("other"), "other"))
    pointers = edges.groupBy("node").agg(
        best_edge["other"].alias("root"), best_edge["strength"].alias("strength")
    )
    pointers, unresolved_count = materialize_with_count(
        pointers.withColumn("settled", lit(False))
    )
    while unresolved_count:
        previous_pointers = pointers
        pointers, unresolved_count = materialize_with_count(
            _jump_pointers(previous_pointers), ~col("settled")
        )
        release(previous_pointers)
    return pointers.drop("settled")


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Run one round of pointer jumping, multiplying the distance covered by each unresolved pointer."""
    next_hops = pointers.select("node", "root", "settled").toDF(
        "root", "next", "next_settled"
    )
    unresolved = pointers.filter(~col("settled")).withColumn("previous", col("node"))
    for _ in range(_JUMPS_PER_STEP):
        unresolved = (
            lookup(unresolved, next_hops, "root", "left")
            .withColumns(_advance())
            .drop("next", "next_settled")
        )
    return unresolved.drop("previous").unionByName(pointers.filter("settled"))


def _advance() -> dict[str, Column]:
    at_root = col("settled") | col("next").isNull()
    is_cycle = ~col("next_settled") & (col("next") == col("previous"))
    return {
        "root": when(at_root, col("root"))
        .when(is_cycle, least("root", "next"))
        .otherwise(col("next")),
        "settled": at_root | is_cycle | col("next_settled"),
        "previous": col("root"),
    }
