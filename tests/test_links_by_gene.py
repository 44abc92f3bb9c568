"""Tests that a hub's links are distributed across partitions to avoid skew."""

from pyspark.sql.functions import spark_partition_id

from locusrank.operators.network import links_by_gene
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, make_df, settings


def test_distributes_hub_links_across_partitions_without_dropping_rows(spark):
    neighbours = [f"P{i}" for i in range(400)] + ["P0"]
    links = make_df(
        spark, "protein_links", [("hub", protein) for protein in neighbours]
    )
    mapping = make_df(
        spark, "gene string, protein_id string", [("A", "hub"), ("B", "hub")]
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        gene_links = links_by_gene(links, mapping)
        partition_sizes = gene_links.groupBy(spark_partition_id()).count().collect()
        expected = [(gene, 1, protein) for gene in "AB" for protein in neighbours] + [
            ("A", 2, None),
            ("B", 2, None),
        ]
        assert_same_rows(gene_links.select("gene", "side", "other_protein"), expected)
    assert max(size for _, size in partition_sizes) < 600
