"""Streaming queries that process all available input in a data folder and return their target tables."""

from pyspark.sql import DataFrame, SparkSession

from locusrank.plans.scratch import scratch_path
from locusrank.sources.folder import DataFolder
from locusrank.streaming.counts import follow_counts
from locusrank.streaming.revisions import follow_link_state, follow_revision_days
from locusrank.streaming.winners import follow_winners


def stream_link_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current state of every revised link, regardless of revision arrival order."""
    feed_path = DataFolder(spark, folder).path("link_revisions")
    return follow_link_state(spark, feed_path, scratch_path(spark, "output")).result()


def stream_revision_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily volume of both revision feeds, counting late arrivals on their issue date."""
    feed_paths = DataFolder(spark, folder).paths("link_revisions", "score_revisions")
    return follow_revision_days(
        spark, *feed_paths, scratch_path(spark, "output")
    ).result()


def stream_network_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scored gene's counts across all available link files."""
    input_paths = DataFolder(spark, folder).paths(
        "gene_list", "protein_aliases", "protein_links", "scored_genes"
    )
    return follow_counts(spark, *input_paths, scratch_path(spark, "output")).result()


def stream_locus_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Return each locus's winners after applying all available score revisions."""
    input_paths = DataFolder(spark, folder).paths(
        "scored_genes", "interactor_lists", "score_revisions"
    )
    return follow_winners(spark, *input_paths, scratch_path(spark, "output")).result()
