"""Query entry points that run each analysis on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusrank.analysis import (
    findings,
    history,
    holdout,
    loci,
    permutation,
    scorers,
    sensitivity,
)
from locusrank.functions.evidence import qualifies
from locusrank.operators.network import gene_pairs
from locusrank.operators.proximity import COUNTS, count_neighbours, with_counts
from locusrank.operators.report import get_report_winners
from locusrank.operators.selection import select_genes
from locusrank.operators.text_lists import count_in_pairs, glued_items
from locusrank.plans.scratch import materialize
from locusrank.rules import CHANNELS
from locusrank.sources.schemas import ANNOTATIONS, SCORERS
from locusrank.rules import AS_WRITTEN
from locusrank.workspace import Workspace


def cutoff_sweep_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winners at five confidence cut-offs, to show which depend on low-confidence links."""
    workspace = Workspace(spark, data_dir)
    return sensitivity.sweep_cutoffs(
        workspace.contenders(),
        workspace.species_links,
        workspace.mapping,
        workspace.known,
    )


def channel_ablation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winners gained or lost when one of the three evidence channels is excluded."""
    workspace = Workspace(spark, data_dir)
    return sensitivity.ablate_channels(
        workspace.contenders(),
        workspace.species_links,
        workspace.mapping,
        workspace.known,
    )


def sd_multiplier_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how varying the outlier threshold changes locus tiers and winners."""
    workspace = Workspace(spark, data_dir)
    return sensitivity.sweep_sd_multipliers(
        workspace.candidates(), workspace.listed_counts
    )


def as_written_winner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winners that differ between the intended rules and the flawed legacy rules."""
    workspace = Workspace(spark, data_dir)
    items = materialize(glued_items(workspace.species_links, workspace.mapping))
    as_written_counts = count_in_pairs(
        workspace.scored, items, AS_WRITTEN, order="position"
    )
    return sensitivity.compare_counting_methods(
        workspace.contenders(),
        {"intended": workspace.counts, "as_written": as_written_counts},
    )


def flaw_winner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner changes caused by each legacy flaw in isolation, to show which flaws affected results."""
    workspace = Workspace(spark, data_dir)
    return sensitivity.compute_changes_per_flaw(
        workspace.contenders(),
        workspace.scored,
        workspace.species_links,
        workspace.mapping,
    )


def winner_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each gene wins under small score perturbations, to show which winners are robust."""
    workspace = Workspace(spark, data_dir)
    return sensitivity.perturb_scores(workspace.candidates(), workspace.listed_counts)


def leave_locus_out_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winners with each locus's own known genes held out to prevent label leakage."""
    workspace = Workspace(spark, data_dir)
    return holdout.leave_locus_out(
        workspace.contenders(),
        workspace.scored,
        materialize(workspace.listed_network),
        workspace.known,
    )


def scorer_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winners under each of the four scoring methods, and how many methods agree on each."""
    workspace = Workspace(spark, data_dir)
    return sensitivity.compare_scorers(
        workspace.candidates(*SCORERS), workspace.listed_counts
    )


def scorer_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise value and rank correlations between the scoring methods."""
    return scorers.correlate_scorers(
        materialize(Workspace(spark, data_dir).candidates(*SCORERS).select(*SCORERS))
    )


def scorer_known_gene_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each score and count for separating known genes from other genes."""
    workspace = Workspace(spark, data_dir)
    genes = with_counts(scorers.best_scores(workspace.scored), workspace.listed_counts)
    auc_scores = scorers.compute_roc_auc(genes, "known", [*SCORERS, *COUNTS])
    return auc_scores.toDF("scorer", "known_genes", "other_genes", "auc")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each scoring method by trait, to compare their scales."""
    return scorers.estimate_quantiles(
        Workspace(spark, data_dir).candidates("mintrait", *SCORERS)
    )


def known_gene_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the selection recovers a locus's known gene, against top-score and random baselines."""
    workspace = Workspace(spark, data_dir)
    candidates = materialize(workspace.candidates())
    return findings.compute_known_gene_recovery(
        candidates, select_genes(candidates, workspace.listed_counts), workspace.known
    )


def trait_selection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the selected genes by trait and reporting study, with subtotals."""
    workspace = Workspace(spark, data_dir)
    return findings.summarise_winners_by_trait(
        _get_reported_winners(workspace), workspace.known
    )


def top_novel_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a follow-up shortlist of each trait's top 20 winners that are not yet known disease genes."""
    workspace = Workspace(spark, data_dir)
    return findings.shortlist_novel_genes(
        _get_reported_winners(workspace), workspace.known
    )


def winner_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known genes that each winner interacts with, and the evidence for each interaction."""
    workspace = Workspace(spark, data_dir)
    max_scores = {channel: F.max(channel) for channel in CHANNELS}
    evidence = materialize(
        gene_pairs(
            workspace.species_links.filter(qualifies()), workspace.mapping, **max_scores
        )
    )
    decisions = select_genes(
        workspace.candidates(), count_neighbours(evidence, workspace.known)
    )
    return findings.join_known_gene_evidence(
        decisions, workspace.scored, evidence, workspace.known
    )


def linked_loci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of loci whose candidates interact, and whether their winners do."""
    workspace = Workspace(spark, data_dir)
    return loci.aggregate_locus_links(
        materialize(loci.flag_winners(workspace.scored, workspace.decisions())),
        workspace.network,
    )


def locus_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group loci into genomic regions to find possible duplicate reports of the same signal."""
    return loci.merge_nearby_loci(Workspace(spark, data_dir).scored)


def winner_connectivity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a permutation test of whether winners interact with each other more than random genes from their loci."""
    workspace = Workspace(spark, data_dir)
    return permutation.run_permutation_test(
        materialize(loci.flag_winners(workspace.scored, workspace.decisions())),
        workspace.network,
    )


def winner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a gene gained or lost winner status at its locus through score revisions."""
    workspace = Workspace(spark, data_dir)
    return history.compute_winner_history(
        workspace.scored, workspace.score_revisions, workspace.listed_counts
    )


def growing_known_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known genes after iteratively adding unique winners until convergence."""
    workspace = Workspace(spark, data_dir)
    return history.expand_known_genes(
        workspace.contenders(), materialize(workspace.listed_network), workspace.known
    )


def _get_reported_winners(workspace: Workspace) -> DataFrame:
    return get_report_winners(
        workspace.listed_decisions("training_score", *ANNOTATIONS)
    )
