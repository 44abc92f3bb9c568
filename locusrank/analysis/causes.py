"""Attribute changes in the winning genes to the revision feed that caused them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from locusrank.analysis.variants import select_winners_per_counts
from locusrank.operators.proximity import with_counts
from locusrank.operators.selection import (
    LOCUS_GENE_KEY,
    distinct_candidates,
    find_contenders,
)
from locusrank.plans.joins import join_group_columns, union_all
from locusrank.plans.scratch import materialize
from locusrank.rules import INTENDED, Rules


def attribute_changes(
    old_scored: DataFrame,
    new_scored: DataFrame,
    old_counts: DataFrame,
    new_counts: DataFrame,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Return locus-gene pairs that win before or after the revisions, with ``change``, both tiers and the new counts.

    ``cause`` names the feed that would produce the same change on its own: ``links``, ``scores``, ``either``, or
    ``together`` if both are required. All four combinations of old and new inputs are evaluated in one pass.
    """
    candidates = union_all(
        distinct_candidates(scored).select(
            *LOCUS_GENE_KEY, "rf_score", lit(version).alias("scores")
        )
        for version, scored in (("old", old_scored), ("new", new_scored))
    )
    contenders = find_contenders(materialize(candidates), rules, by=["scores"])
    winner_rows = materialize(
        select_winners_per_counts(
            contenders, {"old": old_counts, "new": new_counts}, ["scores"]
        )
    )

    wins_before, wins_new_links, wins_new_scores, wins_after = (
        bool_or((col("scores") == score_version) & (col("variant") == link_version))
        for score_version in ("old", "new")
        for link_version in ("old", "new")
    )
    change = (
        when(wins_before & wins_after, "kept")
        .when(wins_after, "gained")
        .when(wins_before, "lost")
    )
    cause = when(
        wins_new_links == wins_after,
        when(wins_new_scores == wins_after, "either").otherwise("links"),
    )
    cause = when(
        wins_before != wins_after,
        cause.when(wins_new_scores == wins_after, "scores").otherwise("together"),
    )
    changes = (
        winner_rows.groupBy(*LOCUS_GENE_KEY)
        .agg(change.alias("change"), cause.alias("cause"))
        .dropna(subset="change")
    )
    tier_aggs = (
        F.max(when(col("scores") == version, col("tier"))).alias(f"{version}_tier")
        for version in ("old", "new")
    )
    return with_counts(
        join_group_columns(
            changes, winner_rows.groupBy("loci").agg(*tier_aggs), "loci"
        ),
        new_counts,
    )
