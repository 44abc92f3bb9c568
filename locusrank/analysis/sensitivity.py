"""Sensitivity analyses that rerun the selection under different assumptions and report which winners change."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    conv,
    count,
    count_if,
    explode,
    get,
    inline,
    left,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from locusrank.analysis.variants import (
    BASELINE,
    diff_against_baseline,
    select_winners_per_counts,
    select_winners_per_network,
    select_winners_per_score,
)
from locusrank.operators.network import build_network, materialize_mapping
from locusrank.operators.proximity import (
    COUNTS,
    count_neighbours,
    known_genes,
    with_counts,
)
from locusrank.operators.selection import (
    LOCUS_GENE_KEY,
    with_selection_flags,
    winners,
    with_best_tier,
)
from locusrank.operators.text_lists import count_in_pairs, glued_items
from locusrank.plans.joins import lookup
from locusrank.plans.scratch import materialize
from locusrank.rules import INTENDED, Rules
from locusrank.sources.schemas import SCORERS

CUTOFFS = (1, 150, 400, 700, 900)
SD_MULTIPLIERS = (0.0, 0.5, 1.0, 1.5, 2.0)


def sweep_cutoffs(
    contenders: DataFrame,
    links: DataFrame,
    mapping: DataFrame,
    known_df: DataFrame,
    cutoffs: Sequence[int] = CUTOFFS,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Return the winners at each confidence ``cutoff``, flagging those that also win at ``rules.min_strength``."""
    baseline_cutoff = rules.min_strength
    if baseline_cutoff not in cutoffs:
        raise ValueError(
            f"the cut-offs must include {baseline_cutoff}, which the others are compared with"
        )
    variants = {cutoff: replace(rules, min_strength=cutoff) for cutoff in cutoffs}
    winners_df = select_winners_per_network(
        contenders, links, mapping, known_df, variants
    )
    run_struct = struct(col("variant").alias("cutoff"), *COUNTS)
    locus_genes = winners_df.groupBy(*LOCUS_GENE_KEY, "tier").agg(
        collect_set(run_struct).alias("runs")
    )
    wins_at_baseline = array_contains("runs.cutoff", baseline_cutoff).alias(
        f"wins_at_{baseline_cutoff}"
    )
    return locus_genes.select("*", inline("runs")).select(
        "cutoff", *LOCUS_GENE_KEY, "tier", *COUNTS, wins_at_baseline
    )


def ablate_channels(
    contenders: DataFrame,
    links: DataFrame,
    mapping: DataFrame,
    known_df: DataFrame,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Return the winners ``gained`` or ``lost`` when each evidence channel (``left_out``) is excluded in turn."""
    ablations = {
        excluded: replace(
            rules,
            channels=tuple(
                channel for channel in rules.channels if channel != excluded
            ),
        )
        for excluded in rules.channels
    }
    winners_df = select_winners_per_network(
        contenders, links, mapping, known_df, {**ablations, BASELINE: rules}
    )
    return diff_against_baseline(winners_df, list(ablations)).withColumnRenamed(
        "variant", "left_out"
    )


def sweep_sd_multipliers(
    candidates: DataFrame,
    counts: DataFrame,
    multipliers: Sequence[float] = SD_MULTIPLIERS,
    baseline: float = 1.0,
) -> DataFrame:
    """Count loci, winners, ties and loci whose winners differ from the baseline, per outlier threshold and tier."""
    if baseline not in multipliers:
        raise ValueError(
            f"the multipliers must include {baseline}, which the others are compared with"
        )
    contenders = with_best_tier(candidates, multipliers).filter(
        col("best_tier").isNotNull()
    )
    winners_df = winners(
        with_selection_flags(with_counts(contenders, counts), ["sd_multiplier"])
    )

    run_filters = [col("sd_multiplier") == k for k in multipliers]
    locus_genes = winners_df.groupBy(*LOCUS_GENE_KEY).agg(
        array(*(count_if(in_run) for in_run in run_filters)).alias("rows_by_run"),
        array(*(F.max(when(in_run, col("tier"))) for in_run in run_filters)).alias(
            "tiers"
        ),
        bool_or(col("sd_multiplier") == baseline).alias("wins_usually"),
    )
    loci = (
        locus_genes.select("*", posexplode("rows_by_run").alias("run", "rows"))
        .groupBy("run", "loci")
        .agg(
            F.max(get("tiers", "run")).alias("tier"),
            F.sum("rows").alias("rows"),
            bool_or((col("rows") > 0) != col("wins_usually")).alias("changed"),
        )
    )
    return loci.groupBy(
        get(lit([float(k) for k in multipliers]), "run").alias("sd_multiplier"), "tier"
    ).agg(
        count("*").alias("locus_count"),
        F.sum("rows").alias("winner_rows"),
        count_if(col("rows") > 1).alias("tied_loci"),
        count_if("changed").alias("changed_loci"),
    )


def compare_counting_methods(
    contenders: DataFrame, counts_by_method: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the locus-gene pairs that win under exactly one counting method, with their counts from every method."""
    winners_df = select_winners_per_counts(contenders, counts_by_method)
    count_cols = [
        f"{kind}_{method}"
        for method in counts_by_method
        for kind in ("direct", "secondary")
    ]
    locus_genes = winners_df.groupBy(*LOCUS_GENE_KEY, "tier", *count_cols).agg(
        collect_set("variant").alias("won_in")
    )
    exclusive_winners = locus_genes.filter(size("won_in") == 1)
    return exclusive_winners.select(
        *LOCUS_GENE_KEY, get("won_in", 0).alias("wins_under"), "tier", *count_cols
    )


def compute_changes_per_flaw(
    contenders: DataFrame, scored: DataFrame, links: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Return the winners ``gained`` or ``lost`` when each legacy ``flaw`` is reproduced in isolation."""
    mapping, _ = materialize_mapping(mapping)
    known_df = materialize(known_genes(scored))
    network = materialize(build_network(links, mapping))
    baseline_counts = materialize(count_neighbours(network, known_df))
    glued_rules = Rules(glued_lists=True)
    counts_by_flaw = {
        "no_cutoff": count_neighbours(
            materialize(build_network(links, mapping, Rules(min_strength=None))),
            known_df,
        ),
        "glued_lists": count_in_pairs(
            scored, materialize(glued_items(links, mapping, glued_rules)), glued_rules
        ),
        "substring_matches": count_in_pairs(
            scored, network, Rules(substring_matches=True), plain_counts=baseline_counts
        ),
        "null_matches": count_in_pairs(
            scored, network, Rules(null_matches=True), plain_counts=baseline_counts
        ),
        "count_repeats": count_in_pairs(
            scored, network, Rules(count_repeats=True), plain_counts=baseline_counts
        ),
    }
    winners_df = select_winners_per_counts(
        contenders, {**counts_by_flaw, BASELINE: baseline_counts}
    )
    return diff_against_baseline(winners_df, list(counts_by_flaw)).withColumnRenamed(
        "variant", "flaw"
    )


def compare_scorers(
    candidates: DataFrame, counts: DataFrame, rules: Rules = INTENDED
) -> DataFrame:
    """Return the winners under any of the four scorers, with a flag per scorer and the total ``votes``."""
    winners_df = select_winners_per_score(
        candidates.unpivot(list(LOCUS_GENE_KEY), list(SCORERS), "variant", "score"),
        counts,
        rules,
    )
    flags = {
        f"wins_{scorer.split('_')[0]}": bool_or(col("variant") == scorer)
        for scorer in SCORERS
    }
    votes = sum(flag.cast("int") for flag in flags.values())
    return winners_df.groupBy(*LOCUS_GENE_KEY).agg(
        *(flag.alias(name) for name, flag in flags.items()), votes.alias("votes")
    )


def compute_imputation_changes(
    candidates: DataFrame,
    counts: DataFrame,
    imputed_scores: DataFrame,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Return the winners ``gained`` or ``lost`` when missing scores are filled by gene from ``imputed_scores``."""
    scores = lookup(
        candidates.select(*LOCUS_GENE_KEY, "rf_score"),
        imputed_scores.toDF("gene", "stand_in"),
        "gene",
        "left",
    )
    scores = scores.withColumns(
        {BASELINE: col("rf_score"), "filled": coalesce("rf_score", "stand_in")}
    )
    winners_df = select_winners_per_score(
        scores.unpivot(list(LOCUS_GENE_KEY), [BASELINE, "filled"], "variant", "score"),
        counts,
        rules,
    )
    return diff_against_baseline(winners_df, ["filled"]).drop("variant")


def perturb_scores(
    candidates: DataFrame,
    counts: DataFrame,
    noise: float = 0.05,
    num_trials: int = 20,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Perturb all scores by up to ``noise`` and return the ``win_share`` of each locus-gene pair that ever wins.

    The noise is uniform and derived from a hash of the trial number and gene, so results are deterministic.
    """
    trial = col("variant")
    uniform = (
        conv(left(md5(concat_ws("|", trial, "gene")), lit(8)), 16, 10).cast("long")
        / 2**32
    )
    perturbation = when(trial > 0, noise * (2 * uniform - 1)).otherwise(0.0)
    replicated = candidates.withColumn(
        "variant", explode(sequence(lit(0), lit(num_trials)))
    )
    winners_df = select_winners_per_score(
        replicated.select(
            *LOCUS_GENE_KEY, trial, (col("rf_score") + perturbation).alias("score")
        ),
        counts,
        rules,
    )
    return winners_df.groupBy(*LOCUS_GENE_KEY).agg(
        bool_or(trial == 0).alias("wins_normally"),
        (size(collect_set(when(trial > 0, trial))) / num_trials).alias("win_share"),
    )
