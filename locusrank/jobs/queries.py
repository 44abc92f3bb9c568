"""Wrappers that run each job on a data folder, write its full outputs to scratch storage and return the result."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from locusrank.jobs import (
    deliveries,
    end_to_end,
    lists,
    reconciliation,
    revisions,
    selection,
    studies,
    symbols,
    update,
)
from locusrank.jobs.network_export import export_network
from locusrank.jobs.new_study import select_jointly
from locusrank.jobs.replay import replay_deliveries
from locusrank.operators.revisions import get_current_scores
from locusrank.operators.selection import LOCUS_GENE_KEY, WINNER_COLUMNS
from locusrank.plans.scratch import scratch_path, temporary_tables
from locusrank.rules import AS_WRITTEN
from locusrank.sources.folder import DataFolder

_NETWORK_INPUTS = ("gene_list", "protein_aliases", "protein_links")
_SELECTION_INPUTS = ("scored_genes", "interactor_lists")


def _resolve_job_paths(
    spark: SparkSession, folder: str, *table_names: str
) -> list[str]:
    """Return the input table paths followed by a new scratch output path."""
    return [
        *DataFolder(spark, folder).paths(*table_names),
        scratch_path(spark, "output"),
    ]


def build_interactor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Build a sorted list of high-confidence neighbours for each gene of interest."""
    return lists.build_lists(
        spark, *_resolve_job_paths(spark, folder, *_NETWORK_INPUTS)
    )


def build_interactor_lists_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Build legacy lists: no confidence threshold, concatenation artefacts, and symbols ending in NA truncated."""
    return lists.build_lists(
        spark, *_resolve_job_paths(spark, folder, *_NETWORK_INPUTS), rules=AS_WRITTEN
    )


def selection_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 25-column report of top-ranked genes per locus from the scored genes and interactor lists."""
    paths = _resolve_job_paths(spark, folder, *_SELECTION_INPUTS)
    return selection.select_and_report(spark, *paths, outputs=["report"]).report


def selection_report_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Build the legacy report, which ranks each candidate pool by inflated neighbour counts."""
    paths = _resolve_job_paths(spark, folder, *_SELECTION_INPUTS)
    return selection.select_and_report(
        spark, *paths, rules=AS_WRITTEN, outputs=["report"]
    ).report


def selected_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a 30-bin histogram of the reported genes' model scores."""
    paths = _resolve_job_paths(spark, folder, *_SELECTION_INPUTS)
    return selection.select_and_report(spark, *paths, outputs=["histogram"]).histogram


def tied_loci_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return the winners of loci with unresolved ties, for manual curation."""
    paths = _resolve_job_paths(spark, folder, *_SELECTION_INPUTS)
    tied_winners = selection.select_and_report(
        spark, *paths, outputs=["tied_loci"]
    ).tied_loci
    return tied_winners.select(*WINNER_COLUMNS, "winner_rows")


def links_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report end to end from raw protein links and scored genes."""
    return end_to_end.run_both_stages(
        spark, *_resolve_job_paths(spark, folder, *_NETWORK_INPUTS, "scored_genes")
    ).report


def delivered_files_to_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Select each locus's winners from raw link and score files, excluding invalid lines."""
    paths = _resolve_job_paths(
        spark, folder, "gene_list", "protein_aliases", "link_lines", "scored_lines"
    )
    return deliveries.select_from_deliveries(spark, *paths)


def per_study_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Select winners per study, using each study's own candidates and known genes."""
    return studies.select_per_study(
        spark, *_resolve_job_paths(spark, folder, *_SELECTION_INPUTS)
    )


def ingest_link_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line of the raw link files with its parsed link or rejection reason."""
    return deliveries.ingest_links(
        spark, *_resolve_job_paths(spark, folder, "link_lines")
    ).drop("rejected_text")


def ingest_scored_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line of the raw score files with its parsed candidate or rejection reason."""
    parsed = deliveries.ingest_scores(
        spark, *_resolve_job_paths(spark, folder, "scored_lines")
    )
    return parsed.select(
        "file_id", "line_no", "status", *LOCUS_GENE_KEY, "training_score", "rf_score"
    )


def ingest_interactor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the interactor list file to (gene, neighbour) pairs, flagging reciprocal pairs."""
    return lists.ingest_lists(
        spark, *_resolve_job_paths(spark, folder, "interactor_lists")
    )


def repair_interactor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned interactor lists with defect counts for each list."""
    return lists.repair_lists(
        spark, *_resolve_job_paths(spark, folder, "interactor_lists")
    )


def merge_link_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the link table after all corrections and withdrawals, with the revision applied to each changed row."""
    return revisions.merge_links(
        spark, *_resolve_job_paths(spark, folder, "protein_links", "link_revisions")
    )


def merge_score_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scored table after all revisions, with each row's original and current score."""
    merged = revisions.merge_scores(
        spark, *_resolve_job_paths(spark, folder, "scored_genes", "score_revisions")
    )
    return merged.select(
        *LOCUS_GENE_KEY,
        "training_score",
        "rf_score",
        "previous_score",
        "revision_id",
        "change",
    )


def refresh_interactor_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the interactor lists added, changed or removed by the link revisions."""
    return revisions.refresh_lists(
        spark, *_resolve_job_paths(spark, folder, *_NETWORK_INPUTS, "link_revisions")
    )


def revisions_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare winners before and after both revision feeds, attributing each change to the feed that caused it."""
    table_names = (
        *_NETWORK_INPUTS,
        "scored_genes",
        "link_revisions",
        "score_revisions",
    )
    return update.update_report(spark, *_resolve_job_paths(spark, folder, *table_names))


def reconcile_archived_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the winners in a legacy report with those in a current report built from revised scores."""
    data_folder = DataFolder(spark, folder)
    archive_dir = scratch_path(spark, "archive")
    current_dir = scratch_path(spark, "output")
    with temporary_tables():
        archive_rules = replace(AS_WRITTEN, archive_headings=True)
        selection.select_and_report(
            spark,
            *data_folder.paths(*_SELECTION_INPUTS),
            archive_dir,
            archive_rules,
            ["report"],
        )
        scored = get_current_scores(
            revisions.merge_scores(
                spark,
                *data_folder.paths("scored_genes", "score_revisions"),
                current_dir,
            )
        )
        selection.write_selection(
            scored,
            selection.count_neighbours_from_lists(scored, data_folder.lists),
            current_dir,
            names=["report"],
        )
    return reconciliation.reconcile_reports(
        spark, f"{archive_dir}/report", f"{current_dir}/report", current_dir
    )


def harmonise_gene_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Map each gene symbol in the gene list or scored table to its canonical symbol."""
    return symbols.harmonise_symbols(
        spark,
        *_resolve_job_paths(
            spark, folder, "gene_list", "protein_aliases", "scored_genes"
        ),
    )


def joint_gene_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Select one gene per locus, favouring genes that interact, without using known genes."""
    return select_jointly(
        spark, *_resolve_job_paths(spark, folder, *_NETWORK_INPUTS, "scored_genes")
    )


def winner_network_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subgraph induced by the winners, known genes and bridge genes between them."""
    return export_network(
        spark, *_resolve_job_paths(spark, folder, *_NETWORK_INPUTS, "scored_genes")
    )


def replay_link_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the legacy interactor lists for each raw link file and report whether they depend on line order."""
    return replay_deliveries(
        spark,
        *_resolve_job_paths(
            spark, folder, "gene_list", "protein_aliases", "link_lines"
        ),
    )
