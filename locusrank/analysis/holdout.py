"""Gene selection with each locus's own known genes held out, so a known gene is never evidence for itself."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, when

from locusrank.analysis.variants import select_winners_per_variant
from locusrank.operators.places import join_common_loci
from locusrank.operators.proximity import (
    COUNTS,
    DIRECT,
    SECONDARY,
    count_neighbours,
    with_counts,
)
from locusrank.operators.selection import LOCUS_GENE_KEY
from locusrank.plans.joins import flag_members, lookup, lookup_counts, union_all
from locusrank.plans.scratch import materialize


def leave_locus_out(
    contenders: DataFrame, scored: DataFrame, network: DataFrame, known_genes: DataFrame
) -> DataFrame:
    """Return the winning locus-gene pairs when each locus is evaluated without its own known genes.

    The held-out genes' contribution is subtracted from the full counts, which avoids recomputing them per locus.
    """
    contenders = with_counts(contenders, count_neighbours(network, known_genes))
    held_out_counts = _compute_held_out_counts(
        materialize(scored.select(*LOCUS_GENE_KEY).distinct()), network, known_genes
    )
    variants = {
        "normal": (col(DIRECT), col(SECONDARY)),
        "blind": (
            col(DIRECT) - col("direct_lost"),
            col(SECONDARY) - col("secondary_lost"),
        ),
    }
    is_blind = col("variant") == "blind"
    blind_counts = [F.max(when(is_blind, col(name))).alias(name) for name in COUNTS]
    blind_winners = (
        select_winners_per_variant(
            lookup_counts(contenders, held_out_counts, LOCUS_GENE_KEY), variants
        )
        .groupBy(*LOCUS_GENE_KEY, "tier")
        .agg(*blind_counts, bool_or(~is_blind).alias("wins_normally"))
        .filter(col(DIRECT).isNotNull())
    )
    return flag_members(blind_winners, known_genes, "known").select(
        *LOCUS_GENE_KEY, "tier", *COUNTS, "known", "wins_normally"
    )


def _compute_held_out_counts(
    locus_genes: DataFrame, network: DataFrame, known_genes: DataFrame
) -> DataFrame:
    """Compute the part of each locus-gene pair's counts that depends only on known genes at the same locus.

    Each contribution to a count has an anchor gene (``voucher``) and can only be lost if that gene is held out. For the
    direct count, the anchor is the neighbour itself. For the secondary count, it is the known gene adjacent to the
    neighbour that has the fewest loci. Any other known genes adjacent to the neighbour are checked only at loci that
    contain both the gene and the anchor.
    """
    known_edges = lookup(network, known_genes, "gene", "semi").select(
        "gene", "neighbour"
    )
    secondary_anchors = (
        lookup(known_edges, locus_genes.groupBy("gene").count(), "gene")
        .groupBy("neighbour")
        .agg(
            F.min(struct("count", "gene"))["gene"].alias("voucher"),
            count("*").alias("sharers"),
        )
    )
    anchors = union_all(
        [
            secondary_anchors,
            known_genes.select("gene", "gene").toDF("neighbour", "voucher"),
        ]
    )
    contributions = (
        lookup(network, anchors, "neighbour")
        .groupBy(
            "gene",
            "voucher",
            when(col("sharers") > 1, col("neighbour")).alias("neighbour"),
        )
        .agg(
            count_if(col("sharers").isNull()).alias("direct_lost"),
            count("sharers").alias("secondary_lost"),
        )
    )
    same_locus_contributions = materialize(
        join_common_loci(contributions, locus_genes, "gene", "voucher")
    )

    shared_neighbours = (
        same_locus_contributions.filter(col("neighbour").isNotNull())
        .select("loci", "neighbour")
        .distinct()
    )
    externally_supported = (
        lookup(
            lookup(known_edges, shared_neighbours, "neighbour"),
            locus_genes,
            LOCUS_GENE_KEY,
            "anti",
        )
        .drop("gene")
        .distinct()
    )
    held_out = lookup(
        same_locus_contributions, externally_supported, ["loci", "neighbour"], "anti"
    )
    return held_out.groupBy(*LOCUS_GENE_KEY).agg(
        *(F.sum(name).alias(name) for name in ("direct_lost", "secondary_lost"))
    )
