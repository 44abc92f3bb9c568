"""Restartable end-to-end pipeline that builds the interactor lists and then selects genes."""

import logging

from pyspark.sql import SparkSession

from locusrank.jobs.lists import (
    build_lists,
    count_stored_neighbours,
    get_neighbour_table_name,
)
from locusrank.jobs.selection import Selection, write_selection
from locusrank.plans.scratch import release
from locusrank.rules import INTENDED, Rules
from locusrank.sources import files, readers

logger = logging.getLogger(__name__)


def run_both_stages(
    spark: SparkSession,
    gene_list: str,
    aliases: str,
    links: str,
    scored: str,
    output: str,
    rules: Rules = INTENDED,
) -> Selection:
    """Build the interactor list file, report, histogram and audit counts from raw links and scored genes.

    The first stage reads the links and is by far the more expensive. On completion it writes marker files with
    a fingerprint of its inputs and rules. Later runs skip the stage if they find matching markers. Output that
    is incomplete, or was built from different inputs or rules, has no matching marker and is rebuilt.
    """
    scored_genes = readers.read_candidates(spark, scored, rules)
    marker_paths = _get_first_stage_markers(
        spark, [gene_list, aliases, links], output, rules
    )
    if all(files.exists(spark, marker_path) for marker_path in marker_paths):
        logger.info("reusing the neighbour lists in %s", output)
    else:
        release(build_lists(spark, gene_list, aliases, links, output, rules))
        for marker_path in marker_paths:
            files.touch(spark, marker_path)

    counts = count_stored_neighbours(scored_genes, output, rules)
    return write_selection(
        scored_genes, counts, output, rules, ["report", "histogram", "funnel"]
    )


def _get_first_stage_markers(
    spark: SparkSession, inputs: list[str], output: str, rules: Rules
) -> list[str]:
    """Return marker paths inside the stage's output directories, so overwriting a directory removes its marker."""
    fingerprint = files.fingerprint(spark, inputs, rules.network_settings)
    return [
        f"{output}/{dir_name}/_MADE_FROM_{fingerprint}"
        for dir_name in (get_neighbour_table_name(rules), "interactors")
    ]
