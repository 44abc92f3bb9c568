"""Normalise gene symbols so that synonyms, case and padding do not drop or duplicate a gene's neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, count, expr, lit, struct, upper, when

from locusrank.functions.lists import is_symbol
from locusrank.operators.mapping import get_protein_aliases
from locusrank.plans.joins import join_group_columns, lookup, union_all
from locusrank.plans.scratch import materialize
from locusrank.rules import INTENDED, Rules

# Regular and non-breaking spaces.
_PADDING = "  "


def canonical_symbols(
    genes: DataFrame, scored: DataFrame, aliases: DataFrame, rules: Rules = INTENDED
) -> DataFrame:
    """Map each ``symbol`` in the gene list or scored table to its ``canonical`` form, with row counts for both.

    After trimming, a symbol is ``resolved`` if it is an alias of exactly one protein, and otherwise ``ambiguous`` or
    ``unmatched``. Symbols that resolve to the same protein map to the trimmed spelling with the most rows, with ties
    broken by ascending sort order. Unresolved symbols are left unchanged.
    """
    gene_rows = union_all(
        [genes.select("gene", lit(True).alias("listed")), scored.select("gene")]
    ).dropna(subset="gene")
    symbols = gene_rows.groupBy(col("gene").alias("symbol")).agg(
        count("listed").alias("list_rows"),
        (count("*") - count("listed")).alias("scored_rows"),
    )
    trimmed = btrim("symbol", lit(_PADDING))
    symbols = symbols.withColumns(
        {"trimmed": trimmed, "name": when(is_symbol(trimmed), upper(trimmed))}
    )

    is_unique = F.min("protein_id") == F.max("protein_id")
    alias_lookup = get_protein_aliases(aliases, rules).groupBy("name")
    alias_lookup = alias_lookup.agg(
        is_unique.alias("single"),
        when(is_unique, F.min("protein_id")).alias("protein_id"),
    )
    joined = materialize(lookup(symbols, alias_lookup, "name", "left"))

    resolved = joined.filter("single")
    spelling_counts = resolved.groupBy("protein_id", "trimmed").agg(
        F.sum(expr("list_rows + scored_rows")).alias("rows")
    )
    most_frequent = F.min(struct(-col("rows"), "trimmed"))["trimmed"].alias("canonical")
    normalised = join_group_columns(
        resolved, spelling_counts.groupBy("protein_id").agg(most_frequent), "protein_id"
    )
    unresolved = joined.filter(col("protein_id").isNull()).withColumn(
        "canonical", col("symbol")
    )
    status = (
        when(col("single"), "resolved")
        .when(~col("single"), "ambiguous")
        .otherwise("unmatched")
    )
    return normalised.unionByName(unresolved).select(
        "symbol",
        status.alias("status"),
        "protein_id",
        "canonical",
        "list_rows",
        "scored_rows",
    )


def with_canonical_genes(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Replace each ``gene`` with its canonical symbol, keeping all rows and columns."""
    joined = lookup(
        df,
        symbols.select("symbol", "canonical").toDF("gene", "_canonical"),
        "gene",
        "left",
    )
    return joined.withColumn("gene", col("_canonical")).drop("_canonical")
