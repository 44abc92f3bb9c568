"""Job that exports the subnetwork around the selected genes for graph visualisation."""

from pyspark.sql import DataFrame, SparkSession

from locusrank.graph.subnetwork import get_induced_edges, select_subnetwork_nodes
from locusrank.operators.mapping import map_identifiers, filter_links_by_species
from locusrank.operators.network import build_network, materialize_mapping
from locusrank.operators.proximity import count_neighbours, known_genes
from locusrank.operators.selection import (
    LOCUS_GENE_KEY,
    distinct_candidates,
    select_genes,
    winners,
)
from locusrank.plans.joins import join_group_columns, union_all
from locusrank.plans.scratch import materialize, temporary_tables
from locusrank.rules import INTENDED, Rules
from locusrank.sources import readers, writers


def export_network(
    spark: SparkSession,
    gene_list: str,
    aliases: str,
    links: str,
    scored: str,
    output: str,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Export the subnetwork connecting winners to known genes as ``nodes`` and ``edges`` CSV files.

    Nodes are the winners, known genes and bridge genes between them, including those with no protein or link.
    Each undirected edge is written once. Returns one row per node and edge, with a null neighbour for isolated nodes.
    """
    rules.require_whole_symbols()
    genes_df = readers.read_gene_list(spark, gene_list)
    aliases_df = readers.read_aliases(spark, aliases)
    links_df = readers.read_links(spark, links, rules.channels)
    scored_df = readers.read_candidates(spark, scored, rules)
    with temporary_tables() as keep:
        mapping, _ = materialize_mapping(map_identifiers(genes_df, aliases_df, rules))
        network = materialize(
            build_network(filter_links_by_species(links_df, rules), mapping, rules)
        )
        candidates = distinct_candidates(scored_df).select(*LOCUS_GENE_KEY, "rf_score")
        known = known_genes(scored_df, rules)
        nodes = select_subnetwork_nodes(
            network,
            winners(select_genes(candidates, count_neighbours(network, known), rules)),
            known,
        )
        nodes = keep(
            materialize(
                nodes.join(mapping, "gene", "left").select(
                    "gene", "role", "protein_id", "loci_won"
                )
            )
        )
        edges = keep(materialize(get_induced_edges(network, nodes)))

    writers.write_csv(nodes, f"{output}/nodes")
    writers.write_csv(edges.filter("gene < neighbour"), f"{output}/edges")
    return union_all(
        [
            nodes.join(edges.select("gene").distinct(), "gene", "anti"),
            join_group_columns(edges, nodes, "gene"),
        ]
    )
