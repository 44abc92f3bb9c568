"""Queries that compute graph metrics from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from locusrank.graph import (
    cohesion,
    connectivity,
    modules,
    neighbourhoods,
    paths,
    propagation,
)
from locusrank.operators.network import drop_self_links
from locusrank.operators.selection import winners
from locusrank.workspace import Workspace


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the degree distributions of known and other genes, to show the bias towards well-studied genes."""
    workspace = Workspace(spark, folder)
    return neighbourhoods.compute_degree_distribution(
        workspace.mapping, workspace.network, workspace.known
    )


def strongest_interactors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each gene's top ten neighbours by interaction strength."""
    return neighbourhoods.get_strongest_neighbours(Workspace(spark, folder).network)


def known_neighbour_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Test each gene for more known neighbours than expected for its degree, since raw counts favour hubs."""
    workspace = Workspace(spark, folder)
    return neighbourhoods.score_enrichment(workspace.network, workspace.known)


def approx_two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of genes and of known genes within two hops of each gene."""
    workspace = Workspace(spark, folder)
    return neighbourhoods.estimate_two_hop_reach(workspace.network, workspace.known)


def similar_neighbourhood_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find gene pairs with similar neighbour sets, which are hard to distinguish by neighbour counts."""
    return neighbourhoods.find_similar_pairs(Workspace(spark, folder).network)


def gene_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each gene's triangles and clustering, to find complexes where the two neighbour counts are redundant."""
    return cohesion.count_triangles(drop_self_links(Workspace(spark, folder).network))


def gene_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each gene's core number, which distinguishes membership of a dense region from high degree alone."""
    return cohesion.find_core_numbers(drop_self_links(Workspace(spark, folder).network))


def hops_to_known_gene(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of hops from each gene to its nearest known gene, with no depth limit."""
    workspace = Workspace(spark, folder)
    return paths.find_nearest_known_genes(workspace.network, workspace.known)


def gene_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each gene's betweenness centrality over the shortest paths between known genes.

    Returns one row per gene in the network, with ``known``, ``degree``, ``betweenness``, ``path_share``, the
    ``standard_error`` of the betweenness and the number of sampled ``sources``. High betweenness with low degree
    indicates a bottleneck that the neighbour counts miss.
    """
    workspace = Workspace(spark, folder)
    return paths.estimate_betweenness(workspace.network, workspace.known)


def strongest_path_to_known(spark: SparkSession, folder: str) -> DataFrame:
    """Find the highest confidence threshold at which each gene outside the known set still connects to that set."""
    workspace = Workspace(spark, folder)
    return connectivity.find_strongest_paths(workspace.network, workspace.known)


def network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Label each mapped gene with its connected component and whether that component contains a known gene."""
    workspace = Workspace(spark, folder)
    return connectivity.label_components(
        workspace.mapping, workspace.network, workspace.known
    )


def known_gene_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Score each gene's proximity to the known genes over all paths, using a random walk with restart."""
    workspace = Workspace(spark, folder)
    return propagation.propagate_known_genes(workspace.network, workspace.known)


def network_modules(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each gene to a densely connected module, and count each module's known genes and winners.

    Returns one row per gene in the network: its ``module``, its ``known`` and ``winner`` flags, and the module's
    ``module_size``, ``known_genes``, ``winners``, ``internal_links``, ``external_links`` and ``known_p_value``.
    """
    workspace = Workspace(spark, folder)
    membership = modules.find_modules(workspace.network)
    return modules.describe_modules(
        membership, workspace.network, workspace.known, winners(workspace.decisions())
    )
