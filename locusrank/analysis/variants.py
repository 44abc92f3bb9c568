"""Evaluate multiple selection variants in one query, using ``variant`` as an extra grouping key instead of a loop."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
)

from locusrank.functions.evidence import qualifies
from locusrank.operators.network import gene_pairs
from locusrank.operators.proximity import COUNTS, DIRECT, SECONDARY, with_counts
from locusrank.operators.selection import (
    LOCUS_GENE_KEY,
    with_selection_flags,
    find_contenders,
    winners,
)
from locusrank.plans.joins import lookup, lookup_counts, union_all
from locusrank.plans.scratch import materialize
from locusrank.rules import Rules

BASELINE = "baseline"


def select_winners_per_variant(
    contenders: DataFrame,
    count_exprs: Mapping[int | str, tuple[Column, Column]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Select the winners for each ``variant``, given its direct and secondary count expressions over ``contenders``."""
    variant_structs = [
        struct(
            lit(name).alias("variant"), direct.alias(DIRECT), secondary.alias(SECONDARY)
        )
        for name, (direct, secondary) in count_exprs.items()
    ]
    other_cols = [
        name
        for name in contenders.columns
        if name not in (*COUNTS, "counts_by_variant")
    ]
    return winners(
        with_selection_flags(
            contenders.select(*other_cols, inline(array(*variant_structs))),
            [*group_cols, "variant"],
        )
    )


def select_winners_per_counts(
    contenders: DataFrame,
    counts: Mapping[str, DataFrame],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Select the winners for each ``variant`` from its counts table. Each row includes the counts of all variants."""
    count_cols = {name: (f"direct_{name}", f"secondary_{name}") for name in counts}
    renamed_dfs = [
        df.select("gene", *COUNTS).toDF("gene", *count_cols[name])
        for name, df in counts.items()
    ]
    agg_exprs = [
        F.max(column).alias(column) for pair in count_cols.values() for column in pair
    ]
    wide_counts = union_all(renamed_dfs).groupBy("gene").agg(*agg_exprs)
    count_exprs = {
        name: (col(direct), col(secondary))
        for name, (direct, secondary) in count_cols.items()
    }
    return select_winners_per_variant(
        lookup_counts(contenders, wide_counts, ["gene"]), count_exprs, group_cols
    )


def select_winners_per_score(
    scores: DataFrame, counts: DataFrame, rules: Rules
) -> DataFrame:
    """Select the winners for each ``variant``, given one ``score`` row per variant and candidate."""
    contenders = find_contenders(scores, rules, "score", ["variant"])
    return winners(with_selection_flags(with_counts(contenders, counts), ["variant"]))


def select_winners_per_network(
    contenders: DataFrame,
    links: DataFrame,
    mapping: DataFrame,
    known_df: DataFrame,
    variants: Mapping[int | str, Rules],
) -> DataFrame:
    """Select the winners using the network of each ``variant``.

    All networks share one edge list with a variant bitmask per edge, so adding variants shuffles no extra link copies.
    """
    variant_mask = sum(
        qualifies(rules).cast("long") * (1 << bit)
        for bit, rules in enumerate(variants.values())
    )
    network = materialize(
        gene_pairs(
            links.filter(variant_mask != 0), mapping, linked_in=bit_or(variant_mask)
        )
    )
    known_masks = known_df.select(
        col("gene").alias("neighbour"), lit(-1).cast("long").alias("known_in")
    )
    neighbour_masks = lookup(network, known_df, "gene", "semi").select(
        "neighbour", col("linked_in").alias("shared_in")
    )
    masks = (
        union_all([known_masks, neighbour_masks])
        .groupBy("neighbour")
        .agg(
            bit_or("known_in").alias("known_in"), bit_or("shared_in").alias("shared_in")
        )
    )

    def count_matches(mask_col: str, bit: int) -> Column:
        return F.sum(bit_get(col("linked_in").bitwiseAND(col(mask_col)), lit(bit)))

    bits = range(len(variants))
    variant_counts = array(
        *(
            array(count_matches("known_in", bit), count_matches("shared_in", bit))
            for bit in bits
        )
    )
    counts = (
        lookup(network, masks, "neighbour")
        .groupBy("gene")
        .agg(variant_counts.alias("counts_by_variant"))
    )
    count_exprs = {
        name: tuple(
            coalesce(col("counts_by_variant")[bit][index], lit(0)) for index in (0, 1)
        )
        for bit, name in enumerate(variants)
    }
    return select_winners_per_variant(
        lookup(contenders, counts, "gene", "left"), count_exprs
    )


def diff_against_baseline(winners_df: DataFrame, variants: Sequence[str]) -> DataFrame:
    """Return the winners each variant ``gained`` or ``lost`` relative to ``BASELINE``, with their winning tier."""
    tiers = map_from_entries(collect_set(struct("variant", "tier")))
    locus_genes = (
        winners_df.groupBy(*LOCUS_GENE_KEY)
        .agg(tiers.alias("tiers"))
        .withColumn("variant", explode(lit(list(variants))))
    )
    variant_tier = col("tiers")[col("variant")]
    baseline_tier = col("tiers")[BASELINE]
    change_type = when(baseline_tier.isNull(), "gained").otherwise("lost")
    changed = locus_genes.filter(variant_tier.isNull() != baseline_tier.isNull())
    return changed.select(
        "variant",
        *LOCUS_GENE_KEY,
        change_type.alias("change"),
        coalesce(variant_tier, baseline_tier).alias("tier"),
    )
