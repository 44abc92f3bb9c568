"""Command-line interface with one subcommand per job, plus ``query`` to run a named query on a data directory."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from locusrank.catalogue import all_queries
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
from locusrank.plans.groups import TextTooLongError
from locusrank.rules import AS_WRITTEN, INTENDED, Rules, RulesError
from locusrank.session import build_session
from locusrank.sources.readers import MissingColumnError
from locusrank.sources.records import MalformedFileError
from locusrank.sources.schemas import LINK_SCORES
from locusrank.sources.versioned import StaleTableError
from locusrank.sources.writers import write_table
from locusrank.streaming.counts import HUB_SHARDS, follow_counts
from locusrank.streaming.feeds import StreamingTable, TriggerConfig
from locusrank.streaming.revisions import follow_link_state, follow_revision_days
from locusrank.streaming.winners import follow_winners


def run_query(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run a query on a data directory and write the result as Parquet to a subdirectory named after the query."""
    return write_table(all_queries()[name](spark, data), f"{output}/{name}")


COMMANDS: dict[str, Callable] = {
    "run": end_to_end.run_both_stages,
    "build-lists": lists.build_lists,
    "select": selection.select_and_report,
    "select-per-study": studies.select_per_study,
    "select-from-deliveries": deliveries.select_from_deliveries,
    "select-jointly": select_jointly,
    "export-network": export_network,
    "replay-deliveries": replay_deliveries,
    "ingest-links": deliveries.ingest_links,
    "ingest-scores": deliveries.ingest_scores,
    "ingest-lists": lists.ingest_lists,
    "repair-lists": lists.repair_lists,
    "merge-links": revisions.merge_links,
    "merge-scores": revisions.merge_scores,
    "refresh-lists": revisions.refresh_lists,
    "update": update.update_report,
    "harmonise-symbols": symbols.harmonise_symbols,
    "reconcile": reconciliation.reconcile_reports,
    "follow-link-state": follow_link_state,
    "follow-revision-days": follow_revision_days,
    "follow-counts": follow_counts,
    "follow-winners": follow_winners,
    "query": run_query,
}

_RULE_OPTIONS = (
    *(
        "species",
        "channels",
        "min_strength",
        "file_order",
        "known_label",
        "sd_multiplier",
        "archive_headings",
    ),
    *(
        "score_column",
        "locus_column",
        "gene_column",
        "renamed_columns",
        "optional_annotations",
    ),
)
_USAGE_ERRORS = (
    *(
        RulesError,
        MissingColumnError,
        MalformedFileError,
        StaleTableError,
        TextTooLongError,
    ),
    *(FileExistsError, FileNotFoundError),
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = COMMANDS[options.pop("command")]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("locusrank").setLevel(logging.INFO)

    try:
        if "as_written" in options:
            options["rules"] = _build_rules(
                options.pop("as_written"),
                **{name: options.pop(name) for name in _RULE_OPTIONS},
            )
        if "interval" in options:
            options["pace"] = TriggerConfig(
                options.pop("interval"), options.pop("files_per_batch")
            )
        result = job(build_session(), **options)
    except _USAGE_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if isinstance(result, StreamingTable):
        result.query.awaitTermination()


def _build_rules(as_written: bool, **settings: object) -> Rules:
    overrides = {name: value for name, value in settings.items() if value is not None}
    frozen_overrides = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in overrides.items()
    }
    return dataclasses.replace(
        AS_WRITTEN if as_written else INTENDED, **frozen_overrides
    )


def _parse_column_mapping(text: str) -> tuple[str, str]:
    canonical_name, source_name = text.split("=", 1)
    return canonical_name, source_name


def _parse_name_or_position(text: str) -> int | str:
    return int(text) if text.isdecimal() else text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="locusrank", description="Choose the likeliest causal genes of each locus."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters)[1:]:
            _add_options(command, parameter)
    return parser


def _add_options(command: argparse.ArgumentParser, parameter: str) -> None:
    """Add the CLI options for a job parameter. Any parameter not listed here becomes a required path."""
    if parameter == "rules":
        command.add_argument(
            "--as-written",
            action="store_true",
            help="reproduce older results, flaws included",
        )
        command.add_argument(
            "--file-order",
            action="store_true",
            help="with --as-written: keep the links' line order",
        )
        _add_options(command, "species")
        command.add_argument(
            "--channels",
            nargs="+",
            choices=LINK_SCORES,
            metavar="SCORE",
            help="evidence to use",
        )
        command.add_argument(
            "--min-strength",
            type=int,
            help=f"link cut-off (default {INTENDED.min_strength})",
        )
        command.add_argument(
            "--sd-multiplier",
            type=float,
            help="deviations that make an outlier (default 1)",
        )
        command.add_argument(
            "--known-label",
            type=float,
            help="training score of a known gene (default 1)",
        )
        command.add_argument(
            "--score-column",
            type=_parse_name_or_position,
            help="the model's score (default: column 4)",
        )
        command.add_argument(
            "--locus-column", help="the locus in the scored table (default loci)"
        )
        command.add_argument(
            "--gene-column", help="the gene in the scored table (default gene)"
        )
        command.add_argument(
            "--renamed-columns",
            nargs="+",
            type=_parse_column_mapping,
            metavar="USUAL=OWN",
            help="other names",
        )
        command.add_argument(
            "--optional-annotations",
            action="store_true",
            help="it may lack label and annotations",
        )
        command.add_argument(
            "--archive-headings",
            action="store_true",
            help="head the report as older ones are",
        )
    elif parameter == "species":
        command.add_argument(
            "--species",
            type=int,
            default=INTENDED.species,
            help="taxonomy number (%(default)s)",
        )
    elif parameter == "hub_shards":
        command.add_argument(
            "--hub-shards",
            type=int,
            default=HUB_SHARDS,
            help="tasks for one protein (%(default)s)",
        )
    elif parameter == "pace":
        command.add_argument(
            "--interval",
            help="keep running and look for files this often, such as '5 minutes'",
        )
        command.add_argument(
            "--files-per-batch", type=int, help="the most files that one batch takes"
        )
    elif parameter == "outputs":
        command.add_argument(
            "--outputs", nargs="+", choices=selection.OUTPUTS, default=selection.OUTPUTS
        )
    elif parameter == "studies":
        command.add_argument(
            "--studies", nargs="+", default=(), help="run only these values of source"
        )
    elif parameter == "name":
        command.add_argument(
            "name",
            choices=sorted(all_queries()),
            metavar="NAME",
            help="one of: %(choices)s",
        )
    else:
        command.add_argument(
            f"--{parameter.replace('_', '-')}", required=True, metavar="PATH"
        )
