"""Job that applies link and score revisions and publishes a new interactor list file and report."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from locusrank.analysis.causes import attribute_changes
from locusrank.jobs.revisions import merge_links, merge_scores
from locusrank.jobs.selection import write_selection
from locusrank.operators.mapping import map_identifiers, filter_links_by_species
from locusrank.operators.network import (
    build_network,
    materialize_mapping,
    to_adjacency_lists,
)
from locusrank.operators.proximity import count_neighbours, known_genes
from locusrank.operators.revisions import get_current_scores
from locusrank.plans.scratch import materialize, temporary_tables
from locusrank.rules import INTENDED, Rules
from locusrank.sources import files, readers, writers

_FINISHED = "_FINISHED"


def update_report(
    spark: SparkSession,
    gene_list: str,
    aliases: str,
    links: str,
    scored: str,
    link_revisions: str,
    score_revisions: str,
    output: str,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Merge both revision feeds, publish a new list file and report, and attribute each winner change to its feed.

    Writes ``interactors``, ``report`` and ``winner_changes`` to a new directory under ``releases``. It is visible to
    :func:`find_latest_release` only once complete, so an interrupted run leaves the previous release intact. The run
    is skipped if the latest release was built from the same inputs and rules. The merged tables and ``unusable_revisions``
    are stored directly under ``output``; later runs with different base links or scores are rejected.
    """
    rules.require_revisable_links()
    inputs = [gene_list, aliases, links, scored, link_revisions, score_revisions]
    fingerprint_marker = f"_MADE_FROM_{files.fingerprint(spark, inputs, rules)}"
    latest_dir = find_latest_release(spark, output)
    if latest_dir and files.exists(spark, f"{latest_dir}/{fingerprint_marker}"):
        return spark.read.parquet(f"{latest_dir}/winner_changes")

    old_links = readers.read_links(spark, links)
    old_scored = readers.read_candidates(spark, scored, rules)
    mapping = map_identifiers(
        readers.read_gene_list(spark, gene_list),
        readers.read_aliases(spark, aliases),
        rules,
    )
    new_links = merge_links(spark, links, link_revisions, output)
    new_scored = get_current_scores(
        merge_scores(spark, scored, score_revisions, output, rules)
    )

    release_number = (
        int(latest_dir.rpartition("/")[2].partition("-")[0]) + 1 if latest_dir else 1
    )
    release_dir = f"{output}/releases/{release_number:06d}-{uuid4().hex[:8]}"
    with temporary_tables():
        (mapping, _), known = materialize_mapping(mapping), materialize(
            known_genes(old_scored, rules)
        )
        networks = (
            build_network(filter_links_by_species(links_df, rules), mapping, rules)
            for links_df in (old_links, new_links)
        )
        old_network, new_network = map(materialize, networks)
        old_counts = count_neighbours(old_network, known)
        new_counts = materialize(count_neighbours(new_network, known))
        writers.write_interactor_lists(
            to_adjacency_lists(new_network), f"{release_dir}/interactors"
        )
        write_selection(new_scored, new_counts, release_dir, rules, ["report"])
        changes = attribute_changes(
            old_scored, new_scored, old_counts, new_counts, rules
        )
        changes = writers.write_table(changes, f"{release_dir}/winner_changes")
    for marker in (fingerprint_marker, _FINISHED):
        files.touch(spark, f"{release_dir}/{marker}")
    return changes


def find_latest_release(spark: SparkSession, output: str) -> str | None:
    """Return the directory of the latest complete :func:`update_report` release, or None if there is none."""
    completion_markers = files.glob_entries(spark, f"{output}/releases/*/{_FINISHED}")
    return max(
        (entry.path.removesuffix(f"/{_FINISHED}") for entry in completion_markers),
        default=None,
    )
