"""Map gene symbols to protein ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, upper

from locusrank.functions.lists import is_symbol
from locusrank.functions.values import or_zero
from locusrank.rules import INTENDED, Rules


def get_distinct_genes(gene_list: DataFrame) -> DataFrame:
    """Return the distinct valid gene symbols, preserving their original spelling."""
    return gene_list.filter(is_symbol(col("gene"))).select("gene").distinct()


def matches_species(protein_col: str, rules: Rules = INTENDED) -> Column:
    return col(protein_col).startswith(f"{rules.species}.")


def filter_links_by_species(links: DataFrame, rules: Rules = INTENDED) -> DataFrame:
    """Keep links with both proteins in the configured species. The filter runs at the scan, before any shuffle."""
    return links.filter(
        matches_species("protein1", rules) & matches_species("protein2", rules)
    )


def get_protein_aliases(aliases: DataFrame, rules: Rules = INTENDED) -> DataFrame:
    """Return the configured species' aliases as an upper-case ``name`` and its ``protein_id``."""
    valid_aliases = aliases.filter(
        matches_species("protein_id", rules) & col("alias").isNotNull()
    )
    return valid_aliases.select(upper("alias").alias("name"), "protein_id")


def map_identifiers(
    gene_list: DataFrame,
    aliases: DataFrame,
    rules: Rules = INTENDED,
    keep_unmapped: bool = False,
) -> DataFrame:
    """Map each listed ``gene`` to a ``protein_id`` with a case-insensitive join on alias.

    If there are several ``matching_proteins``, the smallest id is used. Several genes may map to the same protein.
    With ``keep_unmapped``, unmatched genes are kept with a null id and zero matching proteins.
    """
    best_match = (
        get_protein_aliases(aliases, rules)
        .groupBy("name")
        .agg(
            F.min("protein_id").alias("protein_id"),
            count_distinct("protein_id").alias("matching_proteins"),
        )
    )
    join_type = "left" if keep_unmapped else "inner"
    mapped = get_distinct_genes(gene_list).join(
        best_match, upper("gene") == col("name"), join_type
    )
    return mapped.select("gene", "protein_id", or_zero("matching_proteins"))
