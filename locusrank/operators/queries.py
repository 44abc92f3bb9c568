"""Queries that run each step of the selection pipeline against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from locusrank.operators import (
    network,
    proximity,
    report,
    selection,
    statistics,
    text_lists,
)
from locusrank.plans.joins import lookup_counts
from locusrank.plans.scratch import materialize
from locusrank.sources.schemas import SCORED_GENES
from locusrank.workspace import Workspace


def map_gene_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each gene of interest to its protein ID, with the number of proteins that match its symbol."""
    return Workspace(spark, data_dir).mapping


def gene_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links between listed genes, mapped to gene symbols and labelled by evidence strength."""
    workspace = Workspace(spark, data_dir)
    return network.map_links_to_genes(
        workspace.links, materialize(workspace.mapping.select("gene", "protein_id"))
    )


def links_of_listed_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed gene's incoming and outgoing links, with a row of nulls where a gene has none."""
    workspace = Workspace(spark, data_dir)
    return network.links_by_gene(
        workspace.links, materialize(workspace.mapping.select("gene", "protein_id"))
    )


def network_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each scored gene's neighbours, known neighbours and neighbours shared with a known gene."""
    workspace = Workspace(spark, data_dir)
    return lookup_counts(
        proximity.label_known_genes(workspace.scored), workspace.listed_counts, ["gene"]
    )


def network_counts_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy direct and secondary counts, inflated by substring matches, null matches and duplicates."""
    workspace = Workspace(spark, data_dir)
    return text_lists.count_in_text(workspace.scored, workspace.lists)


def bridging_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each scored gene's counts by neighbour, with the number of known genes adjacent to each."""
    workspace = Workspace(spark, data_dir)
    return proximity.explain_counts(
        proximity.label_known_genes(workspace.scored),
        workspace.listed_network,
        workspace.known,
    )


def locus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, score statistics and member genes of each locus."""
    return statistics.describe_loci(
        materialize(Workspace(spark, data_dir).candidates())
    )


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's selection features: input columns, score gap, counts and locus statistics."""
    workspace = Workspace(spark, data_dir)
    candidates = materialize(workspace.candidates(*SCORED_GENES))
    features = proximity.with_counts(
        statistics.with_gap_to_top(candidates), workspace.listed_counts
    )
    return statistics.with_locus_statistics(features, candidates)


def locus_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning candidates of each locus, with the tier and counts used to select them."""
    return selection.winners(Workspace(spark, data_dir).listed_decisions()).select(
        *selection.WINNER_COLUMNS
    )


def direct_stage_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier 3 candidates left after the direct count, to show how often the secondary count is needed."""
    return report.get_direct_survivors(Workspace(spark, data_dir).listed_decisions())


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one audit row with the number of genes and loci resolved at each selection stage."""
    return report.count_stages(Workspace(spark, data_dir).listed_decisions())


def candidate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's rank within its locus and the stage at which it was selected or eliminated."""
    workspace = Workspace(spark, data_dir)
    return report.explain_candidates(
        materialize(workspace.candidates()), workspace.listed_counts
    )
