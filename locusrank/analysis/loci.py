"""Relationships between loci: network links and genomic proximity.

Locus-gene pairs are distinct, with a non-null locus and gene. Two of them are linked if their loci differ and their
genes are distinct neighbours in the network.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_extract,
    struct,
    when,
)

from locusrank.operators.selection import LOCUS_GENE_KEY
from locusrank.plans.joins import (
    join_group_columns,
    lookup,
    union_all,
    with_group_aggregates,
)
from locusrank.plans.products import multiply_out
from locusrank.plans.scratch import materialize


def flag_winners(scored: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return every locus-gene pair with a ``wins`` flag."""
    combined = union_all(
        [
            scored.select(*LOCUS_GENE_KEY, lit(False).alias("wins")),
            decisions.select(*LOCUS_GENE_KEY, "wins"),
        ]
    )
    return combined.dropna().groupBy(*LOCUS_GENE_KEY).agg(bool_or("wins").alias("wins"))


def join_neighbour_pairs(df: DataFrame, network: DataFrame) -> DataFrame:
    """Join ``df`` to both ends of each undirected edge as the structs ``a`` and ``b``, excluding self-loops."""
    gene_structs = df.select(
        "gene", struct(*(name for name in df.columns if name != "gene"))
    )
    pairs = lookup(
        network.filter(col("gene") < col("neighbour")),
        gene_structs.toDF("gene", "a"),
        "gene",
    )
    return lookup(pairs, gene_structs.toDF("neighbour", "b"), "neighbour")


def aggregate_locus_links(locus_genes: DataFrame, network: DataFrame) -> DataFrame:
    """Return the link count, winner-to-winner link count and maximum strength for each pair of linked loci."""
    gene_structs = materialize(
        locus_genes.select("gene", struct("loci", "wins")).toDF("gene", "a")
    )
    pairs = materialize(
        multiply_out(
            network.filter(col("gene") < col("neighbour")), gene_structs, "gene"
        )
    )
    return (
        multiply_out(pairs, gene_structs.toDF("neighbour", "b"), "neighbour")
        .filter(col("a.loci") != col("b.loci"))
        .groupBy(
            least("a.loci", "b.loci").alias("locus_a"),
            greatest("a.loci", "b.loci").alias("locus_b"),
        )
        .agg(
            count("*").alias("gene_pairs"),
            count_if(col("a.wins") & col("b.wins")).alias("winner_pairs"),
            F.max("strength").alias("top_strength"),
        )
    )


def merge_nearby_loci(scored: DataFrame, max_distance: int = 500_000) -> DataFrame:
    """Assign each locus's lead variants to regions: runs of lead variants at most ``max_distance`` bases apart.

    Variants in the same bin of that width always share a region, so only the bins need sorting, and a chromosome has
    a few hundred bins regardless of the number of loci. A locus with no parseable lead variant gets one row of nulls.
    """
    variant_pattern = r"\A([^:]+):([0-9]{1,10})\z"
    lead_variants = scored.filter(
        col("loci").isNotNull() & col("cp_leadsnp").rlike(variant_pattern)
    ).select(
        "loci",
        regexp_extract("cp_leadsnp", variant_pattern, 1).alias("chromosome"),
        regexp_extract("cp_leadsnp", variant_pattern, 2)
        .try_cast("long")
        .alias("position"),
    )
    lead_variants = lead_variants.distinct().withColumn(
        "stretch", floor(col("position") / max_distance)
    )

    bounds = F.min("position").alias("first"), F.max("position").alias("last")
    bins = lead_variants.groupBy("chromosome", "stretch").agg(*bounds)
    chromosome_window = Window.partitionBy("chromosome").orderBy("stretch")
    continues_region = (
        col("first") - lag("last").over(chromosome_window) <= max_distance
    )
    region_starts = bins.withColumn(
        "opens_at", when(continues_region, None).otherwise(col("first"))
    )
    regions = region_starts.select(
        "chromosome",
        "stretch",
        F.max("opens_at").over(chromosome_window).alias("region_start"),
    )

    variant_regions = join_group_columns(
        lead_variants, regions, ["chromosome", "stretch"]
    ).drop("stretch")
    variant_regions = with_group_aggregates(
        variant_regions,
        ["chromosome", "region_start"],
        region_end=F.max("position"),
        region_loci=count_distinct("loci"),
    )
    return union_all(
        [
            variant_regions,
            scored.select("loci")
            .dropna()
            .distinct()
            .subtract(lead_variants.select("loci").distinct()),
        ]
    )
