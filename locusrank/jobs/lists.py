"""Jobs that build, ingest and repair interactor list files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from locusrank.operators import list_files
from locusrank.operators.mapping import map_identifiers, filter_links_by_species
from locusrank.operators.network import build_network, to_adjacency_lists
from locusrank.operators.proximity import count_neighbours, known_genes
from locusrank.operators.text_lists import build_text_lists, count_in_text
from locusrank.plans.scratch import (
    materialize,
    temporary_tables,
    store_and_track_row_count,
)
from locusrank.rules import INTENDED, Rules
from locusrank.sources import readers, writers


def build_lists(
    spark: SparkSession,
    gene_list: str,
    aliases: str,
    links: str,
    output: str,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Build one interactor list per gene from a gene list, protein aliases and protein links.

    Writes the list file to ``interactors``, along with the Parquet table used to count neighbours during selection.
    """
    mapping = map_identifiers(
        readers.read_gene_list(spark, gene_list),
        readers.read_aliases(spark, aliases),
        rules,
    )
    return write_neighbours(
        readers.read_links(spark, links, rules.channels, rules.file_order),
        mapping,
        output,
        rules,
    )


def write_neighbours(
    links: DataFrame, mapping: DataFrame, output: str, rules: Rules = INTENDED
) -> DataFrame:
    """Write the outputs of :func:`build_lists` from existing link and mapping DataFrames."""
    links = filter_links_by_species(links, rules)
    table_path = f"{output}/{get_neighbour_table_name(rules)}"
    with temporary_tables() as keep:
        if rules.counts_from_text:
            lists = writers.write_table(
                build_text_lists(links, mapping, rules), table_path
            )
        else:
            network = store_and_track_row_count(
                build_network(links, mapping, rules),
                partial(writers.write_table, path=table_path),
            )
            lists = keep(materialize(to_adjacency_lists(network)))
    writers.write_interactor_lists(lists, f"{output}/interactors")
    return lists


def get_neighbour_table_name(rules: Rules) -> str:
    """Return ``lists`` if neighbours are counted from list text, or ``network`` if they are counted from edges."""
    return "lists" if rules.counts_from_text else "network"


def count_stored_neighbours(
    scored: DataFrame, output: str, rules: Rules = INTENDED
) -> DataFrame:
    """Count each gene's neighbours from the table :func:`write_neighbours` wrote to ``output`` with the same rules."""
    schema = (
        "gene string, interactors string"
        if rules.counts_from_text
        else "gene string, neighbour string"
    )
    neighbours = scored.sparkSession.read.schema(schema).parquet(
        f"{output}/{get_neighbour_table_name(rules)}"
    )
    if rules.counts_from_text:
        return count_in_text(scored, neighbours, rules)
    return count_neighbours(neighbours, known_genes(scored, rules))


def ingest_lists(spark: SparkSession, lists: str, output: str) -> DataFrame:
    """Convert an interactor list file to (gene, neighbour) rows and write them to the ``pairs`` table."""
    pairs = list_files.build_neighbour_table(
        readers.read_interactor_lists(spark, lists)
    )
    return writers.write_table(pairs, f"{output}/pairs")


def repair_lists(spark: SparkSession, lists: str, output: str) -> DataFrame:
    """Remove concatenation artefacts, markers and duplicates from an interactor list file.

    Writes the cleaned file to ``repaired_interactors`` and the defects found in each list to ``damage``.
    """
    with temporary_tables():
        repaired = list_files.repair_lists(readers.read_interactor_lists(spark, lists))
        repaired = writers.write_table(repaired, f"{output}/damage")
    writers.write_interactor_lists(repaired, f"{output}/repaired_interactors")
    return repaired
