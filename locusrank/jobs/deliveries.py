"""Ingestion jobs for raw text files that quarantine invalid lines and process the valid ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from locusrank.jobs.lists import count_stored_neighbours, write_neighbours
from locusrank.operators.mapping import map_identifiers
from locusrank.operators.selection import (
    LOCUS_GENE_KEY,
    distinct_candidates,
    select_genes,
    winning_places,
)
from locusrank.plans.parallel import run_concurrently
from locusrank.plans.scratch import materialize, release
from locusrank.rules import INTENDED, Rules
from locusrank.sources import deliveries, readers, writers


def ingest_links(
    spark: SparkSession, link_files: str, output: str, rules: Rules = INTENDED
) -> DataFrame:
    """Parse raw link files, writing valid records to ``links`` and invalid lines to ``links_quarantine``."""
    parsed = deliveries.parse_link_lines(
        deliveries.read_lines(spark, link_files), rules.channels
    )
    return _write_valid_and_rejected(parsed, f"{output}/links")


def ingest_scores(spark: SparkSession, scored_files: str, output: str) -> DataFrame:
    """Parse raw score files, writing valid records to ``scored`` and invalid lines to ``scored_quarantine``."""
    return _write_valid_and_rejected(
        deliveries.parse_scored_lines(deliveries.read_lines(spark, scored_files)),
        f"{output}/scored",
    )


def select_from_deliveries(
    spark: SparkSession,
    gene_list: str,
    aliases: str,
    link_files: str,
    scored_files: str,
    output: str,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Select each locus's winners from directories of raw link and score files, and write them to ``winners``.

    Also writes the outputs of both ingestion jobs and the interactor list file. Columns vary between input
    files, so candidates are deduplicated on locus, gene, label and score only.
    """
    mapping = map_identifiers(
        readers.read_gene_list(spark, gene_list),
        readers.read_aliases(spark, aliases),
        rules,
    )
    ingestion_tasks = [
        partial(ingest_links, spark, link_files, output, rules),
        partial(ingest_scores, spark, scored_files, output),
    ]
    links, scored = run_concurrently(spark, ingestion_tasks)
    links = deliveries.get_valid_records(
        links.withColumn("line_no", struct("file_id", "line_no")), "line_no"
    )
    scored = deliveries.get_valid_records(scored).select(
        *LOCUS_GENE_KEY, "training_score", "rf_score"
    )
    release(write_neighbours(links, mapping, output, rules))

    decisions = select_genes(
        distinct_candidates(scored),
        count_stored_neighbours(scored, output, rules),
        rules,
    )
    winners = materialize(winning_places(decisions))
    writers.write_csv(winners, f"{output}/winners")
    return winners


def _write_valid_and_rejected(parsed: DataFrame, table_path: str) -> DataFrame:
    parsed = materialize(parsed)
    writers.write_table(deliveries.get_valid_records(parsed), table_path)
    writers.write_table(deliveries.rejected(parsed), f"{table_path}_quarantine")
    return parsed
