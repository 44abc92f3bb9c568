"""Find genes that share a locus. A "place" is a distinct (locus, gene) pair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from locusrank.plans.joins import lookup


def join_common_loci(
    pairs: DataFrame, gene_loci: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Return each row of ``pairs`` once per locus shared by its two genes, adding the locus as ``loci``.

    Expands the gene with fewer loci, then semi-joins against the other gene's loci. This avoids join fan-out from
    genes that occur at nearly every locus and from loci with very many genes.
    """
    gene_loci = gene_loci.select("loci", "gene")
    locus_counts = gene_loci.groupBy("gene").count()
    pairs_with_counts = lookup(
        lookup(pairs, locus_counts.toDF(first_col, "_first"), first_col),
        locus_counts.toDF(second_col, "_second"),
        second_col,
    )
    first_is_rarer = col("_first") <= col("_second")
    ordered_pairs = pairs_with_counts.withColumns(
        {
            "_rarer": when(first_is_rarer, col(first_col)).otherwise(col(second_col)),
            "_other": when(first_is_rarer, col(second_col)).otherwise(col(first_col)),
        }
    )
    candidates = lookup(ordered_pairs, gene_loci.toDF("loci", "_rarer"), "_rarer")
    return lookup(
        candidates, gene_loci.toDF("loci", "_other"), ["loci", "_other"], "semi"
    ).select(*pairs.columns, "loci")
