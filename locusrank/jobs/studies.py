"""Gene selection for multiple studies in one run. Each distinct ``source`` value, including null, is a study."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from locusrank.operators.network import from_adjacency_lists
from locusrank.operators.proximity import (
    aggregate_neighbour_features,
    known_genes,
    compute_neighbour_features,
    with_counts,
)
from locusrank.operators.selection import (
    LOCUS_GENE_KEY,
    with_selection_flags,
    distinct_candidates,
    find_contenders,
    winning_places,
)
from locusrank.plans.joins import lookup
from locusrank.plans.products import multiply_out
from locusrank.plans.scratch import materialize
from locusrank.rules import INTENDED, Rules
from locusrank.sources import files, readers, writers

_STUDY_KEYS = ["source"]


def study_winners(
    scored: DataFrame, network: DataFrame, rules: Rules = INTENDED
) -> DataFrame:
    """Return the winners per study and locus, using each study's own candidates and known genes.

    The study is an extra grouping key in every step, so the Spark job count does not grow with the number of studies.
    A hub gene's neighbours are counted once per study containing it, and this fan-out is spread across tasks as needed.
    """
    candidates = distinct_candidates(scored).select(
        *_STUDY_KEYS, *LOCUS_GENE_KEY, "rf_score"
    )
    contenders = materialize(find_contenders(candidates, rules, by=_STUDY_KEYS))
    network = materialize(network)
    known = materialize(known_genes(scored, rules, _STUDY_KEYS))
    study_edges = multiply_out(
        network, materialize(contenders.select(*_STUDY_KEYS, "gene").distinct()), "gene"
    )
    counts = aggregate_neighbour_features(
        study_edges, compute_neighbour_features(network, known), _STUDY_KEYS
    )
    contenders_with_counts = with_counts(contenders, counts, _STUDY_KEYS)
    return winning_places(
        with_selection_flags(contenders_with_counts, _STUDY_KEYS), _STUDY_KEYS
    )


def select_per_study(
    spark: SparkSession,
    scored: str,
    lists: str,
    output: str,
    rules: Rules = INTENDED,
    studies: Sequence[str | None] = (),
) -> DataFrame:
    """Select each study's winners and write them as CSV to ``study_winners``, partitioned by study.

    Processes all studies in the input unless ``studies`` specifies a subset, and overwrites only their partitions.
    """
    rules.require_whole_symbols()
    scored_df = readers.read_candidates(spark, scored, rules)
    if studies:
        is_requested = col("source").isin(
            [study for study in studies if study is not None]
        )
        scored_df = scored_df.filter(
            is_requested | col("source").isNull() if None in studies else is_requested
        )
    winners = materialize(
        study_winners(
            scored_df,
            from_adjacency_lists(readers.read_interactor_lists(spark, lists)),
            rules,
        )
    )

    base_path = f"{output}/study_winners"
    if files.exists(spark, base_path):
        _write_empty_study_partitions(scored_df, winners, base_path)
    writers.write_csv_partitions(
        winners.withColumn("study", study_folder_name()), base_path, "study"
    )
    return winners


def study_folder_name() -> Column:
    """Return a readable, path-safe partition name whose hash distinguishes null, empty and case-variant values."""
    return writers.partition_dir_name(col("source"), shown=col("source"))


def _write_empty_study_partitions(
    scored: DataFrame, winners: DataFrame, base_path: str
) -> None:
    """Write a header-only CSV for each study without winners, since a partitioned write skips empty partitions."""
    empty_studies = lookup(
        scored.select("source").distinct(),
        winners.select("source").distinct(),
        "source",
        "anti",
    )
    header_rows = empty_studies.select(
        study_folder_name().alias("study"), *map(lit, winners.columns)
    )
    writers.write_csv_partitions(header_rows, base_path, "study", header=False)
