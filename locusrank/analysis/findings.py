"""Summaries of gene selection results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    rank,
    struct,
    when,
)

from locusrank.functions.values import stable_mean
from locusrank.operators.proximity import COUNTS
from locusrank.operators.selection import LOCUS_GENE_KEY, winners
from locusrank.plans.joins import flag_members, lookup, union_all
from locusrank.rules import INTENDED, Rules

# Aggregation levels, indexed by the grouping id of a cube over trait and source.
_LEVELS = ("trait_source", "trait", "source", "all")


def summarise_winners_by_trait(
    reported_winners: DataFrame, known_genes: DataFrame
) -> DataFrame:
    """Aggregate the reported winners by trait and study, with subtotals for each and a grand total."""
    summary = (
        flag_members(reported_winners, known_genes, "known")
        .cube("mintrait", "source")
        .agg(
            get(lit(list(_LEVELS)), grouping_id().cast("int")).alias("level"),
            count("*").alias("report_rows"),
            (count_distinct("loci") + F.max(col("loci").isNull().cast("int"))).alias(
                "locus_count"
            ),
            count_distinct("gene").alias("gene_count"),
            count_distinct(when(col("known"), col("gene"))).alias("known_genes"),
            stable_mean("rf_score").alias("mean_score"),
            F.min("min_pvalue").alias("best_pvalue"),
        )
    )
    return summary.select("level", *summary.drop("level").columns)


def shortlist_novel_genes(
    reported_winners: DataFrame, known_genes: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each trait's ``top_n`` winners that are not known genes, ranked by score then counts, including ties."""
    novel_winners = lookup(
        reported_winners.dropna(subset=["gene", "rf_score"]),
        known_genes,
        "gene",
        "anti",
    )
    gene_stats = novel_winners.groupBy("mintrait", "gene", *COUNTS).agg(
        F.max("rf_score").alias("best_score"),
        count_distinct(struct("loci")).alias("loci_won"),
    )
    # Spark applies the rank limit in each task before the shuffle, so a large trait does not skew one partition.
    rank_window = Window.partitionBy("mintrait").orderBy(
        *map(desc, ("best_score", *COUNTS))
    )
    shortlist = gene_stats.withColumn("trait_rank", rank().over(rank_window)).filter(
        col("trait_rank") <= top_n
    )
    return shortlist.select(
        "mintrait", "gene", "trait_rank", "best_score", "loci_won", *COUNTS
    )


def compute_known_gene_recovery(
    candidates: DataFrame, decisions: DataFrame, known_genes: DataFrame
) -> DataFrame:
    """Count, per tier, how often a known gene is recovered by the selection, by top score and by chance.

    Only loci with both known genes and other candidates are evaluated.
    """
    combined = union_all(
        [
            candidates.select(*LOCUS_GENE_KEY, "rf_score"),
            winners(decisions).select(*LOCUS_GENE_KEY, "tier"),
        ]
    )
    locus_genes = (
        combined.filter(col("loci").isNotNull())
        .groupBy(*LOCUS_GENE_KEY)
        .agg(F.max("rf_score").alias("rf_score"), F.max("tier").alias("tier"))
    )
    is_known = col("known")
    is_winner = col("tier").isNotNull()
    locus_stats = (
        flag_members(locus_genes, known_genes, "known")
        .groupBy("loci")
        .agg(
            F.max("tier").alias("tier"),
            count("gene").alias("genes"),
            count_if(is_known).alias("known_genes"),
            count_if(is_winner & is_known).alias("known_winners"),
            count_if(is_winner & ~is_known).alias("other_winners"),
            (F.max(when(is_known, col("rf_score"))) == F.max("rf_score")).alias(
                "known_on_top"
            ),
        )
    )
    test_loci = locus_stats.filter(
        "tier IS NOT NULL AND known_genes > 0 AND genes > known_genes"
    )
    return test_loci.groupBy("tier").agg(
        count("*").alias("test_loci"),
        count_if(col("known_winners") > 0).alias("known_selected"),
        count_if(col("other_winners") == 0).alias("only_known_selected"),
        count_if("known_on_top").alias("known_top_scored"),
        F.sum(col("known_genes") / col("genes")).alias("chance_hits"),
    )


def join_known_gene_evidence(
    decisions: DataFrame,
    scored: DataFrame,
    evidence: DataFrame,
    known_genes: DataFrame,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Join each winning locus-gene pair to its known-gene neighbours, or to one row of nulls if it has none.

    ``evidence`` is the network with each channel's maximum score per gene pair.
    """
    winner_rows = (
        winners(decisions)
        .filter(col("gene").isNotNull())
        .select(*LOCUS_GENE_KEY, *COUNTS)
        .distinct()
    )
    known_edges = lookup(
        evidence.withColumnRenamed("neighbour", "known_gene"),
        known_genes.toDF("known_gene"),
        "known_gene",
    )
    known_locus_genes = lookup(
        scored.select(*LOCUS_GENE_KEY).distinct(), known_genes, "gene", "semi"
    ).toDF("loci", "known_gene")
    matched = flag_members(
        lookup(winner_rows, known_edges, "gene"), known_locus_genes, "same_locus"
    )

    max_score = array_max(array(*rules.channels))
    best_channel = coalesce(
        *(when(col(channel) == max_score, channel) for channel in rules.channels)
    )
    combined = union_all([matched, winner_rows.filter("direct_ppi_count = 0")])
    return combined.select(
        *LOCUS_GENE_KEY,
        "known_gene",
        *rules.channels,
        best_channel.alias("best_channel"),
        "same_locus"
    )
