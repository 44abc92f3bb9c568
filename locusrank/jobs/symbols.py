"""Job that normalises gene symbols before selection."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from locusrank.operators.symbols import canonical_symbols, with_canonical_genes
from locusrank.plans.parallel import run_concurrently
from locusrank.plans.scratch import temporary_tables
from locusrank.rules import INTENDED, Rules
from locusrank.sources import readers, schemas, writers


def harmonise_symbols(
    spark: SparkSession,
    gene_list: str,
    aliases: str,
    scored: str,
    output: str,
    rules: Rules = INTENDED,
) -> DataFrame:
    """Replace symbols in the gene list and scored table with their canonical form.

    Writes the ``clean_gene_list`` and ``clean_scored_genes`` tables for downstream jobs, and the symbol mapping to
    ``symbols``. Symbols that match multiple proteins or none are written to the ``symbols_to_review`` CSV.
    """
    genes_df = readers.read_gene_list(spark, gene_list)
    aliases_df = readers.read_aliases(spark, aliases)
    scored_df = readers.read_table(
        spark, scored, schemas.SCORED_GENES, required=["gene"]
    )
    with temporary_tables():
        symbols = writers.write_table(
            canonical_symbols(genes_df, scored_df, aliases_df, rules),
            f"{output}/symbols",
        )
    clean_gene_list = (
        symbols.filter("list_rows > 0").select("canonical").toDF("gene").distinct()
    )
    write_tasks = [
        partial(writers.write_table, clean_gene_list, f"{output}/clean_gene_list"),
        partial(
            writers.write_table,
            with_canonical_genes(scored_df, symbols),
            f"{output}/clean_scored_genes",
        ),
        partial(
            writers.write_csv,
            symbols.filter("status != 'resolved'"),
            f"{output}/symbols_to_review",
        ),
    ]
    run_concurrently(spark, write_tasks)
    return symbols
