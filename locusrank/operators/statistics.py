"""Score statistics and member genes of each locus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    lit,
    percentile,
    sqrt,
    var_samp,
    when,
)

from locusrank.functions.lists import MISSING
from locusrank.functions.values import stable_mean
from locusrank.plans.groups import (
    dispatch_by_group_size,
    concat_group_items_in_slices,
    concat_sorted,
    compute_weighted_quantiles,
)
from locusrank.plans.joins import join_group_columns, lookup, with_group_aggregates
from locusrank.plans.scratch import materialize
from locusrank.rules import INTENDED, Rules


def describe_loci(
    candidates: DataFrame, rules: Rules = INTENDED, with_genes: bool = True
) -> DataFrame:
    """Summarise materialized candidates into one row per locus. ``locus_genes`` is null unless ``with_genes`` is set.

    The mean, variance and quartiles ignore null scores, but the mean gap to the top score is null if any score
    is null. Identical scores give exactly 0, with no floating-point error from summing doubles.
    """
    gene = coalesce("gene", lit(MISSING)) if with_genes else lit(None).cast("string")
    member_cols = "loci", gene.alias("gene"), "rf_score"
    summary = dispatch_by_group_size(
        candidates,
        ["loci"],
        lambda regular_df: _summarise_in_one_pass(regular_df.select(*member_cols)),
        lambda skewed_df: _summarise_in_slices(
            skewed_df.select(*member_cols), with_genes
        ),
    )

    size = col("candidates")
    num_scored = col("scored")
    mean = col("mean")
    variance = when(
        num_scored > 1,
        when(col("lowest") == col("highest"), 0.0).otherwise(col("variance")),
    )
    mean_gap = when(
        (size > 1) & (num_scored == size), (col("highest") - mean) * size / (size - 1)
    )
    return summary.select(
        "loci",
        "candidates",
        "scored",
        mean.alias("avgscore_per_locus"),
        variance.alias("variance_per_locus"),
        sqrt(variance).alias("sd_per_locus"),
        (mean + rules.sd_multiplier * sqrt(variance)).alias("upper_sd_threshold"),
        (col("third_quartile") - col("first_quartile")).alias("iqr_per_locus"),
        mean_gap.alias("avg_topgene_diff_per_locus"),
        "locus_genes",
    )


def with_locus_statistics(
    df: DataFrame, candidates: DataFrame, rules: Rules = INTENDED
) -> DataFrame:
    """Add numeric locus statistics to each row. The member list is omitted to avoid quadratic output size."""
    locus_stats = describe_loci(candidates, rules, with_genes=False)
    return join_group_columns(
        df, locus_stats.drop("candidates", "scored", "locus_genes"), "loci"
    )


def with_gap_to_top(candidates: DataFrame) -> DataFrame:
    """Add ``gap_to_top``: the locus maximum minus the row's score, or null if any score in the locus is null."""
    max_score = when(bool_and(col("rf_score").isNotNull()), F.max("rf_score"))
    with_max_score = with_group_aggregates(candidates, ["loci"], gap_to_top=max_score)
    return with_max_score.withColumn("gap_to_top", col("gap_to_top") - col("rf_score"))


def _mergeable_aggregates() -> list[Column]:
    return [
        count("*").alias("candidates"),
        count("rf_score").alias("scored"),
        F.min("rf_score").alias("lowest"),
        F.max("rf_score").alias("highest"),
        stable_mean("rf_score").alias("mean"),
        var_samp("rf_score").alias("variance"),
    ]


def _summarise_in_one_pass(members: DataFrame) -> DataFrame:
    quartiles = percentile("rf_score", [0.25, 0.75])
    return members.groupBy("loci").agg(
        *_mergeable_aggregates(),
        quartiles[0].alias("first_quartile"),
        quartiles[1].alias("third_quartile"),
        concat_sorted("gene").alias("locus_genes"),
    )


def _summarise_in_slices(members: DataFrame, with_genes: bool) -> DataFrame:
    scores = members.filter(col("rf_score").isNotNull()).groupBy(
        "loci", col("rf_score").alias("value")
    )
    scores = materialize(scores.agg(count("*").alias("rows")))
    quartiles = compute_weighted_quantiles(
        scores, ["loci"], first_quartile=0.25, third_quartile=0.75
    )
    summary = lookup(
        members.groupBy("loci").agg(*_mergeable_aggregates()), quartiles, "loci", "left"
    )
    if not with_genes:
        return summary.withColumn("locus_genes", lit(None).cast("string"))
    genes = concat_group_items_in_slices(members, ["loci"], ["gene"]).select(
        "loci", col("gene").alias("locus_genes")
    )
    return lookup(summary, genes, "loci")
