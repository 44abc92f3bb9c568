"""Audit queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from locusrank.audits import coverage, inputs
from locusrank.operators.list_files import compare_networks
from locusrank.operators.proximity import label_known_genes
from locusrank.plans.scratch import materialize
from locusrank.workspace import Workspace

_PROFILED_TABLES = (
    "gene_list",
    "protein_aliases",
    "protein_links",
    "scored_genes",
    "interactor_lists",
)


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape of the five raw input tables and each column's null and distinct counts."""
    workspace = Workspace(spark, data_dir)
    return inputs.profile_tables(
        {name: spark.read.parquet(workspace.path(name)) for name in _PROFILED_TABLES}
    )


def scored_gene_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scored rows with missing values, duplicates or conflicts, by locus, gene and problem."""
    return inputs.audit_scored_genes(Workspace(spark, data_dir).scored)


def link_pair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report protein pairs whose link rows are one-way, duplicated, conflicting or incomplete."""
    return inputs.audit_link_pairs(Workspace(spark, data_dir).links)


def evidence_channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 14 link scores, including the number of links each would add if enabled."""
    return inputs.profile_channels(Workspace(spark, data_dir).links)


def approx_hub_proteins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent proteins in the raw links, with their estimated endpoint counts."""
    return inputs.find_hub_proteins(Workspace(spark, data_dir).links)


def identifier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmapped genes, ambiguous genes and proteins assigned to multiple genes."""
    workspace = Workspace(spark, data_dir)
    return coverage.find_identifier_conflicts(workspace.genes, workspace.aliases)


def candidate_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scored gene is in the network and, if not, why its counts are always 0."""
    workspace = Workspace(spark, data_dir)
    return coverage.audit_gene_coverage(
        label_known_genes(workspace.scored),
        workspace.genes,
        materialize(workspace.mapping),
        workspace.links,
    )


def link_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links, pairs and proteins remaining after each stage of the network build."""
    workspace = Workspace(spark, data_dir)
    return coverage.count_link_stages(workspace.links, workspace.mapping)


def interactor_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each gene's supplied interactor list and its neighbours in the current network."""
    workspace = Workspace(spark, data_dir)
    drift = compare_networks(workspace.listed_network, workspace.network)
    return drift.withColumn(
        "overlap", col("kept") / (col("kept") + col("gained") + col("lost"))
    )
