"""Compare the scoring methods with each other and evaluate them against known genes."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    col,
    count,
    count_if,
    covar_pop,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from locusrank.functions.values import finite_or_null
from locusrank.operators.proximity import is_known
from locusrank.plans.groups import with_running_aggregates
from locusrank.plans.joins import join_group_columns, union_all
from locusrank.plans.scratch import materialize
from locusrank.rules import INTENDED, Rules
from locusrank.sources.schemas import SCORERS

PERCENTS = (5, 25, 50, 75, 95, 99)


def best_scores(scored: DataFrame, rules: Rules = INTENDED) -> DataFrame:
    """Return one row per scored ``gene`` with its ``known`` flag and maximum finite score from each scorer."""
    max_scores = [
        F.max(finite_or_null(col(scorer))).alias(scorer) for scorer in SCORERS
    ]
    by_gene = scored.filter(col("gene").isNotNull()).groupBy("gene")
    return by_gene.agg(bool_or(is_known(rules)).alias("known"), *max_scores)


def correlate_scorers(candidates: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations per scorer pair, over materialized candidates with both scores."""
    scorer_pairs = list(combinations(sorted(SCORERS), 2))
    pair_structs = [
        struct(lit(index).alias("pair"), col(a).alias("x"), col(b).alias("y"))
        for index, (a, b) in enumerate(scorer_pairs)
    ]
    points = candidates.select(inline(array(*pair_structs))).dropna()

    value_counts = points.select(
        "pair", posexplode(array("x", "y")).alias("axis", "value")
    )
    value_counts = materialize(value_counts.groupBy("pair", "axis", "value").count())
    ranks = with_running_aggregates(
        value_counts, ["pair", "axis"], ["value"], upto=col("count")
    )
    mean_rank = col("upto") - (col("count") - 1) / 2
    for index, axis in enumerate("xy"):
        axis_ranks = ranks.filter(col("axis") == index).select(
            "pair", "value", mean_rank
        )
        points = join_group_columns(
            points, axis_ranks.toDF("pair", axis, f"{axis}_rank"), ["pair", axis]
        )

    all_pairs = candidates.sparkSession.tvf.explode(
        lit(list(range(len(scorer_pairs))))
    ).toDF("pair")
    scorer_names = [get(lit(list(side)), "pair") for side in zip(*scorer_pairs)]
    return (
        union_all([points, all_pairs])
        .groupBy("pair")
        .agg(
            count("x").alias("candidates"),
            _correlation("x", "y").alias("value_correlation"),
            _correlation("x_rank", "y_rank").alias("rank_correlation"),
        )
        .select(
            scorer_names[0].alias("scorer_a"), scorer_names[1].alias("scorer_b"), "*"
        )
        .drop("pair")
    )


def compute_roc_auc(df: DataFrame, label_col: str, scorers: Sequence[str]) -> DataFrame:
    """Compute the exact ROC ``auc`` per ``scorer``, with counts of non-null ``positives`` and ``negatives``.

    AUC is the fraction of correctly ordered positive-negative pairs, with ties counted as half. It is derived from
    cumulative counts over the distinct scores, which avoids a cross join.
    """
    value_counts = df.select(label_col, *(col(name).cast("double") for name in scorers))
    value_counts = materialize(
        value_counts.unpivot(label_col, list(scorers), "scorer", "value")
        .filter(col("value").isNotNull())
        .groupBy("scorer", "value")
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
    )
    cumulative_counts = with_running_aggregates(
        value_counts, ["scorer"], ["value"], negatives_upto=col("negatives")
    )
    all_scorers = df.sparkSession.tvf.explode(lit(list(scorers))).toDF("scorer")
    all_scorers = all_scorers.withColumns({"positives": lit(0), "negatives": lit(0)})

    concordant_pairs = F.sum(
        col("positives") * (col("negatives_upto") - col("negatives") / 2)
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    auc = try_divide(concordant_pairs, positives.cast("double") * negatives)
    by_scorer = union_all([cumulative_counts, all_scorers]).groupBy("scorer")
    return by_scorer.agg(
        positives.alias("positives"), negatives.alias("negatives"), auc.alias("auc")
    )


def estimate_quantiles(
    candidates: DataFrame, percents: Sequence[int] = PERCENTS, accuracy: int = 2000
) -> DataFrame:
    """Estimate score percentiles per trait and scorer, with a relative rank error of at most ``1 / accuracy``."""
    scores = candidates.unpivot("mintrait", list(SCORERS), "scorer", "value").filter(
        col("value").isNotNull()
    )
    sketches = scores.groupBy("mintrait", "scorer").agg(
        count("*").alias("value_count"),
        percentile_approx(
            "value", [percent / 100 for percent in percents], accuracy
        ).alias("estimate"),
    )
    quantiles = inline(arrays_zip(lit(list(percents)).alias("percent"), "estimate"))
    exploded = sketches.select("mintrait", "scorer", "value_count", quantiles)
    return exploded.select("mintrait", "scorer", "percent", "value_count", "estimate")


def _correlation(x: str, y: str) -> Column:
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
