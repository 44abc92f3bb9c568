"""The subnetwork that connects the selected genes to the known genes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from locusrank.functions.values import or_zero
from locusrank.operators.network import drop_self_links
from locusrank.plans.joins import lookup, union_all


def select_subnetwork_nodes(
    network: DataFrame, locus_winners: DataFrame, known: DataFrame
) -> DataFrame:
    """Return every winner, known gene and bridge, with its ``role`` and ``loci_won`` count.

    A bridge is any other gene adjacent to both a winner and a different known gene. This is equivalent to having at
    least two labelled neighbours that include a winner and a known gene, which avoids enumerating neighbour pairs.
    """
    gene_loci = (
        locus_winners.filter(col("gene").isNotNull()).select("gene", "loci").distinct()
    )
    labels = union_all(
        [gene_loci.withColumn("wins", lit(True)), known.withColumn("wins", lit(False))]
    )
    labelled = labels.groupBy("gene").agg(
        count_if("wins").alias("loci_won"), bool_or(~col("wins")).alias("known")
    )
    is_winner = col("loci_won") > 0
    is_known = col("known")

    adjacent = lookup(
        drop_self_links(network),
        labelled.withColumnRenamed("gene", "neighbour"),
        "neighbour",
    )
    adjacent = adjacent.groupBy("gene").agg(
        (bool_or(is_winner) & bool_or(is_known) & (count("*") > 1)).alias("bridges")
    )
    role = (
        when(is_winner & is_known, "known_winner")
        .when(is_winner, "winner")
        .when(is_known, "known")
        .otherwise("bridge")
    )
    return labelled.join(adjacent.filter("bridges"), "gene", "full").select(
        "gene", role.alias("role"), or_zero("loci_won")
    )


def get_induced_edges(network: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges of the subgraph induced by ``nodes``, in both directions and without self-loops."""
    genes = nodes.select("gene").distinct()
    outgoing_edges = lookup(drop_self_links(network), genes, "gene", "semi")
    return lookup(outgoing_edges, genes.toDF("neighbour"), "neighbour", "semi")
