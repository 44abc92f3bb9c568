"""Gene selection for a study that has no known genes yet."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from locusrank.analysis.joint_choice import select_genes_jointly, get_locus_options
from locusrank.operators.mapping import map_identifiers, filter_links_by_species
from locusrank.operators.network import build_network
from locusrank.operators.selection import LOCUS_GENE_KEY, distinct_candidates
from locusrank.plans.scratch import materialize, temporary_tables
from locusrank.rules import INTENDED, Rules
from locusrank.sources import readers, writers


def select_jointly(
    spark: SparkSession,
    gene_list: str,
    aliases: str,
    links: str,
    scored: str,
    output: str,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Select one gene per locus, favouring genes that interact, and write them as CSV to ``chosen_genes``.

    The scored file only requires the locus, gene and score columns configured in ``rules`` as ``locus_column``,
    ``gene_column`` and ``score_column``. The output is sorted by locus when part files are read in filename order.
    """
    rules.require_whole_symbols()
    scored_df = readers.read_candidates(
        spark, scored, replace(rules, optional_annotations=True)
    )
    mapping = map_identifiers(
        readers.read_gene_list(spark, gene_list),
        readers.read_aliases(spark, aliases),
        rules,
    )
    links_df = filter_links_by_species(
        readers.read_links(spark, links, rules.channels), rules
    )
    with temporary_tables() as keep:
        locus_options = get_locus_options(
            distinct_candidates(scored_df).select(*LOCUS_GENE_KEY, "rf_score"), rules
        )
        selected_genes = keep(
            materialize(
                select_genes_jointly(
                    locus_options, build_network(links_df, mapping, rules)
                )
            )
        )
    writers.write_csv(selected_genes.orderBy("loci"), f"{output}/chosen_genes")
    return selected_genes
