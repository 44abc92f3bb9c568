"""Selection reports: the winners table, its score histogram and the audit counts."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit, size, when

from locusrank.functions.values import or_zero
from locusrank.operators.proximity import COUNTS, with_counts
from locusrank.operators.selection import (
    LOCUS_GENE_KEY,
    with_selection_flags,
    winners,
    with_best_tier,
)
from locusrank.operators.statistics import with_gap_to_top
from locusrank.operators.thresholds import DECIMALS, to_fixed_point
from locusrank.plans.groups import with_running_aggregates
from locusrank.plans.joins import join_group_columns, with_group_aggregates
from locusrank.plans.scratch import materialize, materialize_with_metrics
from locusrank.rules import INTENDED, Rules
from locusrank.sources.schemas import ANNOTATIONS, REPORT

REPORT_COLUMNS = tuple(REPORT)


def get_report_winners(decisions: DataFrame) -> DataFrame:
    """Return the report rows without locus statistics, deduplicating winners on the reported columns."""
    return (
        winners(decisions)
        .select(*LOCUS_GENE_KEY, "rf_score", "training_score", *COUNTS, *ANNOTATIONS)
        .distinct()
    )


def format_report(decisions: DataFrame, locus_stats: DataFrame) -> DataFrame:
    """Build the 25-column report. Member lists can be large, so they are joined last and only to the winners."""
    return join_group_columns(
        get_report_winners(decisions), locus_stats, "loci"
    ).select(*REPORT_COLUMNS)


def get_tied_winners(decisions: DataFrame) -> DataFrame:
    """Return the winners of loci with more than one winner, with the count per locus as ``winner_rows``."""
    return with_group_aggregates(
        winners(decisions), ["loci"], winner_rows=count("*")
    ).filter("winner_rows > 1")


def get_direct_survivors(decisions: DataFrame) -> DataFrame:
    """Return the tier 3 candidates left after the direct count, and whether that ``resolved`` their locus."""
    remaining = decisions.filter((col("tier") == 3) & col("most_direct")).select(
        *LOCUS_GENE_KEY, "rf_score", *COUNTS
    )
    return with_group_aggregates(remaining, ["loci"], survivors=count("*")).withColumn(
        "resolved", col("survivors") == 1
    )


def count_stages(decisions: DataFrame) -> DataFrame:
    """Return one row with the number of genes and loci resolved at each selection stage."""
    locus_counts = decisions.groupBy("loci", "tier").agg(
        count_if("wins").alias("winners"), count_if("most_direct").alias("survivors")
    )
    is_tier3 = col("tier") == 3
    tier_gene_counts = [
        coalesce(F.sum(when(col("tier") == tier, col("winners"))), lit(0)).alias(
            f"tier{tier}_genes"
        )
        for tier in (1, 2)
    ]
    return locus_counts.agg(
        count_if(col("winners") > 1).alias("multi_gene_loci"),
        *tier_gene_counts,
        count_if(is_tier3).alias("tier3_loci"),
        count_if(is_tier3 & (col("survivors") > 1)).alias("loci_tied_after_direct"),
        count_if(is_tier3 & (col("survivors") == 1)).alias("loci_resolved_by_direct"),
    )


def explain_candidates(
    candidates: DataFrame, counts: DataFrame, rules: Rules = INTENDED
) -> DataFrame:
    """Return each materialized candidate's score rank and ``outcome``: selected, or why it was eliminated."""
    decisions = with_selection_flags(
        with_counts(with_best_tier(candidates, [rules.sd_multiplier]), counts)
    )
    outcome = (
        when(col("wins"), "selected")
        .when(col("rf_score").isNull(), "no_score")
        .when(col("most_direct"), "fewer_secondary")
        .when(col("in_pool"), "fewer_direct")
        .otherwise("low_score")
    )
    ranked = join_group_columns(
        decisions, _rank_scores(candidates), ["loci", "rf_score"]
    )
    return ranked.select(
        *LOCUS_GENE_KEY,
        "rf_score",
        "tier",
        "gap_to_top",
        "score_rank",
        outcome.alias("outcome"),
    )


def score_histogram(
    df: DataFrame, score_col: str = "rf_score", bins: int = 30
) -> DataFrame:
    """Count the scores in each of ``bins`` equal-width bins, including empty bins.

    Bins are right-closed and centred on multiples of the bin width. Edges are computed as exact fractions from
    the minimum and maximum score, so a score on an edge always falls in the lower bin.
    """
    if bins < 2:
        raise ValueError(f"a histogram needs at least two bins, got {bins}")
    scores = df.filter(col(score_col).isNotNull()).select(
        to_fixed_point(score_col).alias("score")
    )
    scores, score_range = materialize_with_metrics(
        scores, lowest=F.min("score"), highest=F.max("score")
    )
    bin_edges = _compute_bin_edges(score_range["lowest"], score_range["highest"], bins)

    inner_edges = lit([math.floor(edge) for edge in bin_edges[1:-1]]).cast(
        "array<long>"
    )
    bin_index = size(F.filter(inner_edges, lambda edge: edge < col("score")))
    counts = scores.groupBy(bin_index.alias("bin")).agg(count("*").alias("gene_count"))
    score_edges = [float(edge / 10**DECIMALS) for edge in bin_edges]
    lower, upper = (
        lit(edges).cast("array<double>")
        for edges in (score_edges[:-1], score_edges[1:])
    )
    all_bins = (
        df.sparkSession.tvf.posexplode(lower)
        .toDF("bin", "bin_lower")
        .join(counts, "bin", "left")
    )
    return all_bins.select(
        "bin", "bin_lower", get(upper, "bin").alias("bin_upper"), or_zero("gene_count")
    )


def _compute_bin_edges(
    min_score: int | None, max_score: int | None, bins: int
) -> list[Fraction]:
    if min_score is None:
        return []
    min_score = Fraction(min_score)
    max_score = Fraction(max_score)
    if min_score == max_score:
        return [min_score, max_score]
    width = (max_score - min_score) / (bins - 1)
    origin = min_score - (min_score - width / 2) % width
    return [origin + i * width for i in range(bins + 1)]


def _rank_scores(candidates: DataFrame) -> DataFrame:
    """Rank each distinct score within its locus and add ``gap_to_top``, which is null if the locus has a null score."""
    score = col("rf_score")
    score_counts = materialize(
        with_gap_to_top(
            candidates.groupBy("loci", "rf_score").agg(count("*").alias("holders"))
        )
    )
    ranked = with_running_aggregates(
        score_counts, ["loci"], [score.desc_nulls_last()], at_least=col("holders")
    )
    return ranked.select(
        "loci",
        "rf_score",
        "gap_to_top",
        when(score.isNotNull(), col("at_least") - col("holders") + 1).alias(
            "score_rank"
        ),
    )
