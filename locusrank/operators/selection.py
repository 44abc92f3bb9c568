"""Three-tier selection of the winning candidates in each locus.

The first matching rule determines a locus's tier and candidate pool:

1. a single candidate, or any scores above the locus mean plus a standard deviation;
2. exactly one score above the mean;
3. otherwise, the scores at or above the mean.

Within the pool, the highest direct count wins. The secondary count breaks ties, and any remaining ties are kept.

Eligibility depends only on scores, and counts only rank the eligible candidates (contenders). The steps are separate
so that an analysis can rerun the second with different counts. Both aggregate per locus and join back instead of
using a window, so they scale to loci of any size. ``by`` lists grouping columns for independent selections, such as
one per study.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, get, struct, when

from locusrank.functions.values import finite_or_null
from locusrank.operators.proximity import COUNTS, DIRECT, SECONDARY, with_counts
from locusrank.operators.thresholds import to_fixed_point, score_thresholds
from locusrank.plans.joins import join_group_columns
from locusrank.plans.scratch import materialize
from locusrank.rules import INTENDED, Rules
from locusrank.sources.schemas import quoted

LOCUS_GENE_KEY = ("loci", "gene")
WINNER_COLUMNS = (*LOCUS_GENE_KEY, "rf_score", "tier", *COUNTS)


def nullify_non_finite(scored: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    float_cols = [
        name for name, data_type in scored.dtypes if data_type in ("double", "float")
    ]
    return scored.withColumns(
        {name: finite_or_null(col(quoted(name))) for name in float_cols}
    )


def distinct_candidates(scored: DataFrame) -> DataFrame:
    """Deduplicate on all columns. Rows that differ in any column, even an unreported one, are separate candidates."""
    return nullify_non_finite(scored).distinct()


def with_best_tier(
    candidates: DataFrame,
    multipliers: Sequence[float],
    score_col: str = "rf_score",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per candidate and ``sd_multiplier``, with the first tier it qualifies for, or null if none."""
    keys = [*by, "loci"]
    scaled_score = col("_units")
    above_mean = scaled_score > col("mean_floor")
    is_tier1 = (col("group_size") == 1) | (
        above_mean & (scaled_score > col("outlier_floor"))
    )
    best_tier = (
        when(is_tier1, 1)
        .when(above_mean, 2)
        .when(scaled_score >= col("mean_ceiling"), 3)
    )
    joined = join_group_columns(
        candidates, score_thresholds(candidates, keys, score_col, multipliers), keys
    )
    joined = joined.withColumn("_units", to_fixed_point(score_col))
    return joined.select(
        *map(quoted, candidates.columns), "sd_multiplier", best_tier.alias("best_tier")
    )


def find_contenders(
    candidates: DataFrame,
    rules: Rules = INTENDED,
    score_col: str = "rf_score",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the candidates that qualify for at least one tier, with their ``best_tier``."""
    tiered = with_best_tier(candidates, [rules.sd_multiplier], score_col, by)
    return tiered.filter(col("best_tier").isNotNull()).drop("sd_multiplier")


def compute_locus_outcomes(contenders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each locus's ``tier`` and the ``winning`` counts in that tier's pool."""
    min_tier = F.min("best_tier")
    tier = (
        when(min_tier == 1, 1)
        .when(count_if(col("best_tier") == 2) == 1, 2)
        .when(min_tier <= 3, 3)
    )
    max_counts_per_pool = [
        F.max(when(col("best_tier") <= pool_tier, struct(*COUNTS)))
        for pool_tier in (1, 2, 3)
    ]
    return contenders.groupBy(*by, "loci").agg(
        tier.alias("tier"), get(array(*max_counts_per_pool), tier - 1).alias("winning")
    )


def with_selection_flags(contenders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the locus ``tier`` and the ``in_pool``, ``most_direct`` and ``wins`` flags to contenders with counts."""
    contenders = materialize(contenders)
    in_pool = col("best_tier") <= col("tier")
    has_max_direct = in_pool & (col(DIRECT) == col("winning")[DIRECT])
    is_winner = has_max_direct & (col(SECONDARY) == col("winning")[SECONDARY])
    joined = join_group_columns(
        contenders, compute_locus_outcomes(contenders, by), [*by, "loci"]
    )
    return joined.withColumns(
        {"in_pool": in_pool, "most_direct": has_max_direct, "wins": is_winner}
    ).drop("winning")


def select_genes(
    candidates: DataFrame, counts: DataFrame, rules: Rules = INTENDED
) -> DataFrame:
    """Run the full selection using the per-gene counts, and return every contender with its selection flags."""
    return with_selection_flags(with_counts(find_contenders(candidates, rules), counts))


def winners(decisions: DataFrame) -> DataFrame:
    """Return one row per winning candidate."""
    return decisions.filter("wins").drop("best_tier", "in_pool", "most_direct", "wins")


def winning_places(decisions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the winners by locus and gene, keeping the highest score."""
    deduplicated = (
        winners(decisions)
        .groupBy(*by, *LOCUS_GENE_KEY, "tier", *COUNTS)
        .agg(F.max("rf_score").alias("rf_score"))
    )
    return deduplicated.select(*by, *WINNER_COLUMNS)
