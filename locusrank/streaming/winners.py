"""Incrementally update each locus's winners as scores are revised."""

from pyspark.sql import DataFrame, SparkSession

from locusrank.operators import revisions as revise
from locusrank.operators.network import from_adjacency_lists
from locusrank.operators.proximity import count_neighbours, known_genes
from locusrank.operators.selection import (
    LOCUS_GENE_KEY,
    distinct_candidates,
    select_genes,
    winning_places,
)
from locusrank.plans.joins import lookup
from locusrank.plans.scratch import materialize
from locusrank.rules import INTENDED, Rules
from locusrank.sources import files, readers, schemas
from locusrank.sources.versioned import VersionedTable
from locusrank.streaming.feeds import (
    StreamingTable,
    TriggerConfig,
    start_table_sink,
    read_feed,
)


def follow_winners(
    spark: SparkSession,
    scored: str,
    lists: str,
    score_revisions: str,
    output: str,
    rules: Rules = INTENDED,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingTable:
    """Maintain ``locus_winners``: each locus's winners based on the latest scores.

    Each micro-batch is upserted into ``revised_scores``, and only the affected loci are recomputed. Revisions missing
    a locus or gene are written to ``rejected_revisions``. Resuming fails if the static inputs or rules have changed.
    """
    rules.require_whole_symbols()
    initial_candidates = readers.read_candidates(spark, scored, rules)
    interactor_lists = readers.read_interactor_lists(spark, lists)
    revision_stream = read_feed(spark, score_revisions, schemas.SCORE_REVISIONS, pace)
    counts = materialize(
        count_neighbours(
            from_adjacency_lists(interactor_lists),
            known_genes(initial_candidates, rules),
        )
    )

    def select_winners(candidates: DataFrame) -> DataFrame:
        return winning_places(
            select_genes(
                distinct_candidates(candidates).select(*LOCUS_GENE_KEY, "rf_score"),
                counts,
                rules,
            )
        )

    scores_table = VersionedTable(spark, f"{output}/revised_scores", LOCUS_GENE_KEY)
    rejected_table = VersionedTable(
        spark, f"{output}/rejected_revisions", ["revision_id"]
    )
    winners_table = VersionedTable(spark, f"{output}/locus_winners", ["loci"])
    scores_table.create(
        revise.to_revisable_scores(initial_candidates),
        files.fingerprint(spark, [scored, lists], rules),
    )
    if not winners_table.exists():
        winners_table.create(select_winners(initial_candidates))

    def apply_batch(batch_df: DataFrame, version: int) -> None:
        rejected_table.upsert(
            revise.get_invalid_score_revisions(batch_df), version=version
        )
        updated_scores = materialize(
            revise.revised_scores(scores_table.read(version - 1), batch_df)
        )
        scores_table.upsert(updated_scores, version=version)
        affected_loci = updated_scores.select("loci").distinct()
        candidates = lookup(
            revise.get_current_scores(scores_table.read(version)),
            affected_loci,
            "loci",
            "semi",
        )
        winners_table.upsert(
            select_winners(candidates), deleted=affected_loci, version=version
        )

    return start_table_sink(revision_stream, winners_table, apply_batch, pace)
