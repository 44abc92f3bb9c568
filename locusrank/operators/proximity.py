"""Network proximity features between each gene and the known disease genes.

A gene's direct count is the number of its neighbours that are known genes. Its secondary count is the number of
its neighbours that are adjacent to a known gene.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from locusrank.functions.values import coalesce_false, or_zero
from locusrank.plans.joins import lookup, lookup_counts, union_all
from locusrank.plans.products import multiply_out
from locusrank.rules import INTENDED, Rules

DIRECT, SECONDARY = COUNTS = ("direct_ppi_count", "secondary_ppi_count")


def is_known(rules: Rules = INTENDED) -> Column:
    """Return whether a scored row labels its gene as known. The result is never null."""
    return col("training_score").eqNullSafe(rules.known_label)


def known_genes(
    scored: DataFrame, rules: Rules = INTENDED, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct genes labelled as known by at least one scored row, per ``by`` group."""
    return (
        scored.filter(is_known(rules) & col("gene").isNotNull())
        .select(*by, "gene")
        .distinct()
    )


def label_known_genes(scored: DataFrame, rules: Rules = INTENDED) -> DataFrame:
    """Return each distinct non-null scored ``gene`` with a ``known`` flag."""
    return (
        scored.filter(col("gene").isNotNull())
        .groupBy("gene")
        .agg(bool_or(is_known(rules)).alias("known"))
    )


def compute_neighbour_features(network: DataFrame, known: DataFrame) -> DataFrame:
    """Compute each neighbour's ``neighbour_known`` flag and number of adjacent known genes (``known_sharers``).

    Pre-aggregating to one row per neighbour lets the secondary count avoid a network self-join, whose size would
    be quadratic in a hub's degree. Any extra columns in ``known`` are grouping keys for independent gene sets.
    """
    by = [name for name in known.columns if name != "gene"]
    known_rows = known.select(
        *by, col("gene").alias("neighbour"), lit(True).alias("itself")
    )
    join_fn = multiply_out if by else lookup
    neighbours_of_known = join_fn(network, known, "gene").select(
        *by, "neighbour", lit(False).alias("itself")
    )
    return (
        union_all([known_rows, neighbours_of_known])
        .groupBy(*by, "neighbour")
        .agg(
            bool_or("itself").alias("neighbour_known"),
            count_if(~col("itself")).alias("known_sharers"),
        )
    )


def aggregate_neighbour_features(
    pairs: DataFrame, features: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of :func:`compute_neighbour_features` over each gene's neighbours."""
    return (
        lookup(pairs, features, [*by, "neighbour"], "left")
        .groupBy(*by, "gene")
        .agg(
            count("*").alias("neighbour_count"),
            count(when(col("neighbour_known"), col("neighbour"))).alias(DIRECT),
            count_if(col("known_sharers") > 0).alias(SECONDARY),
        )
    )


def count_neighbours(network: DataFrame, known: DataFrame) -> DataFrame:
    """Compute ``neighbour_count`` and the direct and secondary counts for each gene that has neighbours."""
    return aggregate_neighbour_features(
        network, compute_neighbour_features(network, known)
    )


def with_counts(df: DataFrame, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the gene's direct and secondary counts to each row, defaulting to 0 for genes without neighbours."""
    return lookup_counts(df, counts.select(*by, "gene", *COUNTS), [*by, "gene"])


def explain_counts(genes: DataFrame, network: DataFrame, known: DataFrame) -> DataFrame:
    """Break down each gene's counts by neighbour. An isolated gene gets one row with a null neighbour."""
    genes = genes.select("gene")
    pairs = lookup(network.select("gene", "neighbour"), genes, "gene", "semi")
    enriched_pairs = lookup(
        pairs, compute_neighbour_features(network, known), "neighbour", "left"
    )
    isolated_genes = genes.join(network.select("gene").distinct(), "gene", "anti")
    return (
        union_all([enriched_pairs, isolated_genes])
        .select(
            "gene",
            "neighbour",
            coalesce_false("neighbour_known"),
            or_zero("known_sharers"),
        )
        .withColumn("shared", col("known_sharers") > 0)
    )
