"""Build the gene interaction network from protein links.

The network is an edge list of ``gene``, ``neighbour`` pairs, one row per direction. All downstream steps use this
edge list; a hub gene's neighbours are aggregated into a single value only when an adjacency list file is requested.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    inline,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    substr,
    trim,
    when,
)

from locusrank.functions.evidence import (
    has_evidence,
    qualifies,
    strength,
    unordered_pair,
)
from locusrank.functions.lists import SEPARATOR, is_symbol
from locusrank.plans.groups import concat_group_items
from locusrank.plans.joins import broadcast_if_small, fits_broadcast, lookup, union_all
from locusrank.plans.scratch import materialize_with_size
from locusrank.plans.sieve import BloomFilter
from locusrank.plans.spreading import SaltedJoinLayout
from locusrank.rules import INTENDED, Rules

PAIR_KEY = ("gene", "neighbour")
STRETCH_CHARACTERS = 1000


def map_links_to_genes(
    links: DataFrame, mapping: DataFrame, rules: Rules = INTENDED
) -> DataFrame:
    """Return links with both endpoints mapped, adding genes, strength and evidence flags without deduplicating."""
    mapped_links = _map_endpoint_to_gene(
        _map_endpoint_to_gene(links, mapping, "protein1", "gene1"),
        mapping,
        "protein2",
        "gene2",
    )
    return mapped_links.select(
        "protein1",
        "gene1",
        "protein2",
        "gene2",
        *rules.channels,
        has_evidence(rules.channels).alias("has_evidence"),
        strength(rules.channels).alias("strength"),
        qualifies(rules).alias("confident"),
    )


def links_by_gene(
    links: DataFrame, mapping: DataFrame, rules: Rules = INTENDED
) -> DataFrame:
    """Return each mapped gene's links on ``side`` 1 and 2, whether or not the other endpoint is mapped.

    The join is salted to handle skew from hub genes. A side with no links gets one null-padded row. These rows come
    from an anti join, since an outer join would emit one for every empty salt bucket of a hub.
    """

    def endpoint_struct(side: int) -> Column:
        return struct(
            col(f"protein{side}").alias("protein_id"),
            lit(side).alias("side"),
            col(f"protein{3 - side}").alias("other_protein"),
        )

    genes = mapping.select("gene", "protein_id")
    endpoints = links.select(
        inline(array(endpoint_struct(1), endpoint_struct(2))), *rules.channels
    )
    gene_sides = genes.withColumn("side", explode(array(lit(1), lit(2))))
    unmatched_sides = lookup(
        gene_sides,
        endpoints.select("protein_id", "side").distinct(),
        ["protein_id", "side"],
        "anti",
    )
    gene_links = union_all(
        [
            SaltedJoinLayout(endpoints.select("protein_id")).lookup(
                endpoints, genes, "protein_id"
            ),
            unmatched_sides,
        ]
    )
    return gene_links.select(
        "gene", "protein_id", "side", "other_protein", *rules.channels
    )


def build_network(
    links: DataFrame, mapping: DataFrame, rules: Rules = INTENDED
) -> DataFrame:
    """Return the distinct ``gene``, ``neighbour`` pairs from qualifying links, with their maximum ``strength``."""
    return gene_pairs(
        links.filter(qualifies(rules)),
        mapping,
        strength=F.max(strength(rules.channels)),
    )


def gene_pairs(links: DataFrame, mapping: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the distinct ``gene``, ``neighbour`` pairs, with ``aggregates`` computed over each pair's links.

    Each gene maps to one protein, so distinct protein pairs yield distinct gene pairs without a second aggregation.
    """
    mapped_pairs = aggregate_and_map_protein_pairs(links, mapping, **aggregates)
    forward = struct(col("gene_a").alias("gene"), col("gene_b").alias("neighbour"))
    backward = struct(col("gene_b").alias("gene"), col("gene_a").alias("neighbour"))
    # The joins already produce both directions between the genes of a self-linked protein.
    is_self_link = col("protein_a") == col("protein_b")
    directed_edges = when(is_self_link, array(forward)).otherwise(
        array(forward, backward)
    )
    return mapped_pairs.select(inline(directed_edges), *aggregates)


def aggregate_and_map_protein_pairs(
    links: DataFrame, mapping: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Aggregate reversed and duplicate links by unordered protein pair before joining to the gene mapping.

    ``by`` specifies additional grouping columns.
    """
    mapping, mapping_size = materialize_mapping(mapping)
    protein_pairs = drop_unmapped_links(links, mapping).groupBy(*by, *unordered_pair())
    protein_pairs = protein_pairs.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    mapping = broadcast_if_small(mapping, mapping_size)
    return _map_endpoint_to_gene(
        _map_endpoint_to_gene(protein_pairs, mapping, "protein_a", "gene_a"),
        mapping,
        "protein_b",
        "gene_b",
    )


def drop_unmapped_links(links: DataFrame, mapping: DataFrame) -> DataFrame:
    """Drop links with an unmapped endpoint, which removes most links before any shuffle.

    If the mapping is too large to broadcast, fall back to a Bloom filter of its protein IDs. False positives then
    leave some unmapped links in the result.
    """
    mapping, mapping_size = materialize_mapping(mapping)
    if not fits_broadcast(links.sparkSession, mapping_size):
        bloom_filter = BloomFilter(mapping.select("protein_id"))
        return bloom_filter.passed(bloom_filter.passed(links, "protein1"), "protein2")
    for endpoint_col in ("protein1", "protein2"):
        links = lookup(
            links,
            broadcast(mapping).select(col("protein_id").alias(endpoint_col)),
            endpoint_col,
            "semi",
        )
    return links


def materialize_mapping(mapping: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the ``gene`` and ``protein_id`` columns and return the result with its size.

    Call this first if the mapping will be reused.
    """
    columns = ["gene", "protein_id"]
    return materialize_with_size(
        mapping if mapping.columns == columns else mapping.select(*columns)
    )


def drop_self_links(network: DataFrame) -> DataFrame:
    return network.filter(col("gene") != col("neighbour"))


def compute_degrees(network: DataFrame) -> DataFrame:
    """Count the neighbours of each gene. Genes with no neighbours are omitted."""
    return network.groupBy("gene").agg(count("*").alias("degree"))


def to_adjacency_lists(network: DataFrame) -> DataFrame:
    """Return one row per gene, with ``interactors`` as a sorted, delimited string and their ``interactor_count``.

    Expects a materialized network.
    """
    return concat_group_items(network, ["gene"], ["neighbour"]).toDF(
        "gene", "interactors", "interactor_count"
    )


def split_lists_into_chunks(lists: DataFrame, no_split_after: str = "") -> DataFrame:
    """Split adjacency lists at separators into chunks of bounded length and rebalance them across partitions.

    A hub's list is read as a single value, so the task that reads it only does the splitting. Chunks after the
    ``first`` have their leading separator removed, so together the chunks contain exactly the list's items. Lists
    are never split directly after a character in ``no_split_after``. An empty list produces no chunks.
    """
    lookbehind = f"(?<![{re.escape(no_split_after)}])" if no_split_after else ""
    chunk_pattern = (
        rf"(?s).{{1,{STRETCH_CHARACTERS}}}.*?(?:{lookbehind}(?={SEPARATOR})|\z)"
    )
    interactors = col("interactors")
    chunk_array = when(
        octet_length(interactors) > STRETCH_CHARACTERS,
        regexp_extract_all(interactors, lit(chunk_pattern), 0),
    )
    chunks = lists.filter(interactors != "").select(
        "gene", posexplode(chunk_array.otherwise(array(interactors)))
    )
    is_first = col("pos") == 0
    chunk_text = when(is_first, col("col")).otherwise(
        substr("col", lit(len(SEPARATOR) + 1))
    )
    return chunks.select(
        "gene", chunk_text.alias("interactors"), is_first.alias("first")
    ).hint("rebalance")


def mentions(lists: DataFrame) -> DataFrame:
    """Return one ``gene``, ``neighbour`` row per symbol occurrence. Items joined by a bare comma are also split."""
    return explode_symbols(split_lists_into_chunks(lists))


def explode_symbols(chunks: DataFrame) -> DataFrame:
    items = chunks.select("gene", explode(split("interactors", ",")).alias("item"))
    return items.select("gene", trim("item").alias("neighbour")).filter(
        is_symbol(col("neighbour"))
    )


def from_adjacency_lists(lists: DataFrame) -> DataFrame:
    """Parse adjacency lists into distinct ``gene``, ``neighbour`` pairs. Reverse edges are not added."""
    return mentions(lists.filter(col("gene").isNotNull())).distinct()


def _map_endpoint_to_gene(
    links: DataFrame, mapping: DataFrame, protein: str, gene: str
) -> DataFrame:
    return lookup(
        links,
        mapping.select(col("protein_id").alias(protein), col("gene").alias(gene)),
        protein,
    )
