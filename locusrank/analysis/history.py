"""Successive selections: winner history across score revisions, and iterative expansion of the known genes."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_set,
    date_from_unix_date,
    get,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
)

from locusrank.functions.values import finite_or_null, utc_date
from locusrank.operators.proximity import (
    COUNTS,
    aggregate_neighbour_features,
    count_neighbours,
    compute_neighbour_features,
    with_counts,
)
from locusrank.operators.revisions import latest_revision, has_locus_and_gene
from locusrank.operators.selection import (
    LOCUS_GENE_KEY,
    with_selection_flags,
    distinct_candidates,
    find_contenders,
    winners,
)
from locusrank.plans.joins import lookup, union_all, with_group_aggregates
from locusrank.plans.scratch import materialize, materialize_with_count
from locusrank.rules import INTENDED, Rules

# Months are stored as days since the Unix epoch. These sentinels sort before and after any date.
_BEFORE, _FOREVER = -(2**31), 2**31 - 1


def compute_winner_history(
    scored: DataFrame, revisions: DataFrame, counts: DataFrame, rules: Rules = INTENDED
) -> DataFrame:
    """Return the months in which each locus-gene pair ``gained`` or ``lost`` winner status through score revisions.

    A single selection evaluates each locus before its first revision and again for every month in which it is revised.
    Each winner is emitted for its own month and the locus's next revised month, so consecutive snapshots can be compared.
    """
    monthly_scores = materialize(_build_monthly_score_history(revisions))
    months = array_prepend(sort_array(collect_set("since")), _BEFORE)
    snapshots = (
        monthly_scores.groupBy("loci")
        .agg(months.alias("months"))
        .select("loci", "months", posexplode("months").alias("index", "month"))
        .select("loci", "month", get("months", col("index") + 1).alias("next_month"))
    )
    candidates = lookup(
        _get_candidate_validity_ranges(scored, monthly_scores), snapshots, "loci"
    ).filter("since <= month AND month < until")
    contenders = find_contenders(
        materialize(candidates.drop("since", "until")), rules, by=["month"]
    )
    monthly_winners = winners(
        with_selection_flags(with_counts(contenders, counts), ["month"])
    )

    exploded = monthly_winners.select(
        *LOCUS_GENE_KEY,
        posexplode(array("month", "next_month")).alias("months_back", "month")
    )
    return (
        exploded.filter(col("month") > _BEFORE)
        .groupBy(date_from_unix_date("month").alias("month_start"), *LOCUS_GENE_KEY)
        .agg(
            (F.min("months_back") == 0).alias("wins"),
            (F.max("months_back") == 1).alias("won_before"),
        )
        .filter(col("wins") != col("won_before"))
        .select(
            "month_start",
            *LOCUS_GENE_KEY,
            when(col("wins"), "gained").otherwise("lost").alias("change")
        )
    )


def expand_known_genes(
    contenders: DataFrame, network: DataFrame, known_genes: DataFrame
) -> DataFrame:
    """Add each locus's unique winner to the known genes and rerun the selection until no more genes are added.

    Return each gene with its ``added_round`` (0 for the initial known genes) and the smallest locus id it had won by
    then. Pools never change, so rounds after the first only evaluate loci with more than one gene in the pool.
    """
    decisions = with_selection_flags(
        with_counts(contenders, count_neighbours(network, known_genes))
    )
    pools = (
        decisions.filter(col("in_pool") & col("loci").isNotNull())
        .select(*LOCUS_GENE_KEY, *COUNTS)
        .distinct()
    )
    multi_gene_pools = with_group_aggregates(
        pools.select(*LOCUS_GENE_KEY), ["loci"], rivals=F.count("*")
    ).filter("rivals > 1")
    multi_gene_pools = materialize(multi_gene_pools.select(*LOCUS_GENE_KEY))
    edges = materialize(
        lookup(network, multi_gene_pools.select("gene").distinct(), "gene", "semi")
    )

    known_by_round = [
        materialize(
            known_genes.withColumns(
                {"added_round": lit(0), "won_locus": lit(None).cast("long")}
            )
        )
    ]
    for round_number in count(1):
        new_genes = _get_unique_winners(pools).join(
            union_all(known_by_round), "gene", "anti"
        )
        new_genes, added_count = materialize_with_count(
            new_genes.select(
                "gene", lit(round_number).alias("added_round"), "won_locus"
            )
        )
        if not added_count:
            return union_all(known_by_round)
        known_by_round.append(new_genes)
        features = compute_neighbour_features(
            network, union_all(known_by_round).select("gene")
        )
        pools = with_counts(
            multi_gene_pools, aggregate_neighbour_features(edges, features)
        )


def _get_unique_winners(pools: DataFrame) -> DataFrame:
    """Return each gene that is the unique winner of a locus, with the smallest such locus id.

    A winner is unique if the minimum and maximum gene among those with the best counts are equal.
    """
    min_gene = F.min(struct(*(-col(name) for name in COUNTS), "gene"))["gene"]
    max_gene = F.max(struct(*COUNTS, "gene"))["gene"]
    locus_winners = pools.groupBy("loci").agg(
        when(min_gene == max_gene, min_gene).alias("gene")
    )
    return locus_winners.dropna().groupBy("gene").agg(F.min("loci").alias("won_locus"))


def _build_monthly_score_history(revisions: DataFrame) -> DataFrame:
    """Return the month-end scores of each revised locus-gene pair, valid from ``since`` to ``until`` (exclusive)."""
    month = unix_date(trunc(utc_date(col("issued_at")), "month"))
    latest_scores = (
        revisions.filter(has_locus_and_gene())
        .groupBy(*LOCUS_GENE_KEY, month.alias("since"))
        .agg(finite_or_null(latest_revision("rf_score")["rf_score"]).alias("rf_score"))
    )
    history_window = Window.partitionBy(*LOCUS_GENE_KEY).orderBy("since")
    return latest_scores.withColumn(
        "until", lead("since", default=_FOREVER).over(history_window)
    )


def _get_candidate_validity_ranges(
    scored: DataFrame, monthly_scores: DataFrame
) -> DataFrame:
    """Return every version of each candidate with the range of months in which it is valid."""
    first_revisions = monthly_scores.groupBy(*LOCUS_GENE_KEY).agg(
        F.min("since").alias("until")
    )
    baseline = lookup(
        distinct_candidates(scored).select(*LOCUS_GENE_KEY, "rf_score"),
        first_revisions,
        LOCUS_GENE_KEY,
        "left",
    )
    baseline = baseline.withColumns(
        {"since": lit(_BEFORE), "until": coalesce("until", lit(_FOREVER))}
    )

    # Rows of a locus-gene pair that differ only by score are deduplicated once the pair is revised.
    rescored = distinct_candidates(scored.drop("rf_score")).select(*LOCUS_GENE_KEY)
    inserted = first_revisions.select(*LOCUS_GENE_KEY).join(
        scored.select(*LOCUS_GENE_KEY).distinct(), list(LOCUS_GENE_KEY), "anti"
    )
    return union_all(
        [baseline, lookup(rescored.union(inserted), monthly_scores, LOCUS_GENE_KEY)]
    )
