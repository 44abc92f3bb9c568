"""Job that selects genes for each locus and writes the report and related outputs."""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from locusrank.operators import report
from locusrank.operators.network import from_adjacency_lists
from locusrank.operators.proximity import count_neighbours, known_genes
from locusrank.operators.selection import (
    LOCUS_GENE_KEY,
    distinct_candidates,
    select_genes,
)
from locusrank.operators.statistics import describe_loci, with_locus_statistics
from locusrank.operators.text_lists import count_in_text
from locusrank.plans.parallel import run_concurrently
from locusrank.plans.scratch import (
    compact_partitions,
    materialize,
    materialize_with_size,
    temporary_tables,
    store_and_track_row_count,
)
from locusrank.rules import INTENDED, Rules
from locusrank.sources import readers, schemas, writers

_DECISION_COLUMNS = (*LOCUS_GENE_KEY, "rf_score")


class Selection(NamedTuple):
    """Materialized outputs of a selection run. Outputs that were not requested are None.

    Attributes:
        report: Winners with their annotations and locus statistics.
        histogram: Distribution of the reported scores.
        funnel: Number of genes and loci resolved at each selection step.
        tied_loci: Winners still tied after all steps, with their annotations and locus statistics.
    """

    report: DataFrame | None = None
    histogram: DataFrame | None = None
    funnel: DataFrame | None = None
    tied_loci: DataFrame | None = None


OUTPUTS = Selection._fields


def write_selection(
    scored: DataFrame,
    counts: DataFrame,
    output: str,
    rules: Rules = INTENDED,
    names: Sequence[str] = OUTPUTS,
) -> Selection:
    """Run gene selection and write each output in ``names`` as CSV to ``<output>/<name>``.

    Candidates get a row ID and are projected to locus, gene and score. Annotations are joined back for winners only.
    """
    with temporary_tables() as keep:
        candidates = distinct_candidates(scored).select(*schemas.SCORED_GENES)
        candidates = store_and_track_row_count(
            candidates.withColumn("row", monotonically_increasing_id())
        )
        decisions = select_genes(
            candidates.select("row", *_DECISION_COLUMNS), counts, rules
        )
        winners = (
            decisions.filter("wins")
            .join(candidates.drop(*_DECISION_COLUMNS), "row")
            .drop("row")
        )
        output_builders = {
            "report": lambda: report.format_report(
                winners, describe_loci(candidates, rules)
            ),
            "histogram": lambda: report.score_histogram(
                report.get_report_winners(winners)
            ),
            "funnel": lambda: report.count_stages(decisions),
            "tied_loci": lambda: with_locus_statistics(
                report.get_tied_winners(winners), candidates, rules
            ),
        }
        results = {}
        if "report" in names:
            report_df, report_bytes = materialize_with_size(output_builders["report"]())
            results["report"] = keep(report_df)
            output_builders["histogram"] = lambda: report.score_histogram(
                results["report"]
            )

        def write_output(name: str) -> None:
            if name == "report":
                # Compact first so a report that fits in one part file is sorted without sampling or a shuffle.
                writers.write_report(
                    compact_partitions(report_df, report_bytes),
                    f"{output}/{name}",
                    rules.archive_headings,
                )
            else:
                results[name] = keep(materialize(output_builders[name]()))
                writers.write_csv(results[name], f"{output}/{name}")

        run_concurrently(
            scored.sparkSession, (partial(write_output, name) for name in names)
        )
    return Selection(**results)


def count_neighbours_from_lists(
    scored: DataFrame, lists: DataFrame, rules: Rules = INTENDED
) -> DataFrame:
    """Compute each gene's neighbour counts from interactor lists."""
    if rules.counts_from_text:
        return count_in_text(scored, lists, rules)
    return count_neighbours(from_adjacency_lists(lists), known_genes(scored, rules))


def select_and_report(
    spark: SparkSession,
    scored: str,
    lists: str,
    output: str,
    rules: Rules = INTENDED,
    outputs: Iterable[str] = OUTPUTS,
) -> Selection:
    """Select the top-ranked genes per locus from a scored file and an interactor list file.

    By default, writes the ``report``, a score ``histogram``, the audit ``funnel`` and the ``tied_loci``.
    """
    unknown_outputs = set(outputs) - set(OUTPUTS)
    if unknown_outputs:
        raise ValueError(
            f"unknown outputs {sorted(unknown_outputs)}; choose from {OUTPUTS}"
        )
    scored_genes = readers.read_candidates(spark, scored, rules)
    with temporary_tables() as keep:
        counts = count_neighbours_from_lists(
            scored_genes, readers.read_interactor_lists(spark, lists), rules
        )
        selection = write_selection(scored_genes, counts, output, rules, list(outputs))
        return Selection(*(df and keep(df) for df in selection))
