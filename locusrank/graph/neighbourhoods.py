"""Per-gene neighbourhood metrics for a materialized network."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    row_number,
    when,
)

from locusrank.functions.chance import hypergeometric_tail
from locusrank.functions.values import or_zero
from locusrank.operators.network import compute_degrees, drop_self_links
from locusrank.plans.groups import with_running_aggregates
from locusrank.plans.joins import join_group_columns, flag_members, lookup
from locusrank.plans.products import multiply_out
from locusrank.plans.scratch import materialize, materialize_with_metrics


def compute_degree_distribution(
    genes: DataFrame, network: DataFrame, known: DataFrame
) -> DataFrame:
    """Count genes per ``degree`` and the fraction with at least that degree, separately for known and other genes."""
    with_degree = (
        genes.select("gene")
        .join(compute_degrees(network), "gene", "left")
        .select("gene", or_zero("degree"))
    )
    histogram = (
        flag_members(with_degree, known, "known")
        .groupBy("known", "degree")
        .agg(count("*").alias("gene_count"))
    )
    # There are at most sqrt(2 * edges) distinct degrees, so the window partitions stay small.
    window = Window.partitionBy("known")
    cumulative_count = F.sum("gene_count").over(window.orderBy(desc("degree")))
    return histogram.withColumn(
        "share_at_least", cumulative_count / F.sum("gene_count").over(window)
    )


def get_strongest_neighbours(network: DataFrame, size: int = 10) -> DataFrame:
    """Return each gene's ``size`` strongest neighbours, excluding itself. Tasks drop the rest before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("gene").orderBy(desc("strength"), "neighbour")
    )
    ranked = drop_self_links(network).select(
        "gene", "neighbour", rank.alias("neighbour_rank"), "strength"
    )
    return ranked.filter(col("neighbour_rank") <= size)


def score_enrichment(network: DataFrame, known: DataFrame) -> DataFrame:
    """Test whether each gene has more known neighbours than expected for its degree.

    ``p_value`` is the hypergeometric tail, and ``q_value`` its Benjamini-Hochberg correction over all genes. Both
    are computed once per distinct combination of counts, since there are far fewer combinations than genes.
    """
    edges = flag_members(drop_self_links(network), known.toDF("neighbour"), "to_known")
    genes = edges.groupBy("gene").agg(
        count("*").alias("degree"), count_if("to_known").alias("known_neighbours")
    )
    genes = flag_members(genes, known, "known")
    genes, totals = materialize_with_metrics(
        genes, genes=count("*"), known=count_if("known")
    )

    degree = col("degree")
    observed = col("known_neighbours")
    population = lit(totals["genes"] - 1)
    known_in_population = totals["known"] - col("known").cast("long")
    p_value = when(observed == 0, 1.0).otherwise(
        hypergeometric_tail(observed, degree, known_in_population, population)
    )
    test_keys = ["degree", "known_neighbours", "known"]
    p_values = materialize(
        genes.groupBy(*test_keys).count().withColumn("p_value", p_value)
    )

    q_values = _adjust_p_values(
        p_values.groupBy("p_value").agg(F.sum("count").alias("count")), totals["genes"]
    )
    tested = join_group_columns(
        genes, join_group_columns(p_values, q_values, "p_value"), test_keys
    )
    expected = degree * (known_in_population / population)
    return tested.select(
        "gene",
        "degree",
        "known_neighbours",
        expected.alias("expected"),
        "p_value",
        "q_value",
    )


def estimate_two_hop_reach(
    network: DataFrame, known: DataFrame, precision: int = 11
) -> DataFrame:
    """Estimate the number of genes and of known genes within two hops of each gene.

    Builds a HyperLogLog sketch of each gene and its neighbours, then unions the sketches of each gene's neighbours.
    A sketch uses at most ``2 ** precision`` bytes, even for a hub. The default gives a relative error of about 2.3%.
    """
    self_loops = compute_degrees(network).select("gene", col("gene").alias("neighbour"))
    members = flag_members(
        network.select("gene", "neighbour").union(self_loops),
        known.toDF("neighbour"),
        "known",
    )
    sketches = members.groupBy("gene").agg(
        hll_sketch_agg("neighbour", precision),
        hll_sketch_agg(when(col("known"), col("neighbour")), precision),
    )
    return (
        join_group_columns(
            network, sketches.toDF("neighbour", "reach", "known_reach"), "neighbour"
        )
        .groupBy("gene")
        .agg(
            count("*").alias("degree"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_estimate")
                for name in ("reach", "known_reach")
            ),
        )
    )


def find_similar_pairs(
    network: DataFrame, similarity: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Find gene pairs with at least ``min_shared`` common neighbours and a Jaccard index of at least ``similarity``.

    Uses prefix filtering (Xiao, Wang, Lin and Yu 2008): when neighbour sets are sorted by ascending frequency,
    similar sets must have overlapping prefixes, so only the prefixes are joined. Hubs sort last, which avoids
    generating candidate pairs just because they share a hub, without missing any similar pair.
    """
    threshold = Fraction(similarity).limit_denominator(1000)
    degrees = materialize(compute_degrees(network))
    members = lookup(
        network,
        degrees.filter(col("degree") >= min_shared).toDF("gene", "size"),
        "gene",
    )
    members = materialize(
        lookup(members, degrees.toDF("neighbour", "owners"), "neighbour").drop(
            "strength"
        )
    )
    ranked = with_running_aggregates(
        members, ["gene"], ["owners", "neighbour"], position=lit(1)
    )
    remaining = col("size") - col("position") + 1
    prefixes = ranked.filter(
        (col("owners") > 1)
        & (remaining >= min_shared)
        & _meets_min_ratio(remaining, col("size"), threshold)
    )
    prefixes = materialize(
        prefixes.select("neighbour", "gene", "size", remaining.alias("left"))
    )

    def meets_threshold(overlap: Column, size: Column, other_size: Column) -> Column:
        return _meets_min_ratio(overlap, size + other_size - overlap, threshold)

    size = col("size")
    other_size = col("other_size")
    index_prefixes = prefixes.filter(meets_threshold(col("left"), size, size))
    candidates = (
        multiply_out(
            index_prefixes,
            prefixes.toDF("neighbour", "other", "other_size", "other_left"),
            "neighbour",
        )
        .filter(
            (size < other_size) | ((size == other_size) & (col("gene") < col("other")))
        )
        .filter(meets_threshold(least("left", "other_left"), size, other_size))
        .select("gene", "size", "other", "other_size")
        .distinct()
    )

    edges = members.select("gene", "neighbour")
    common_neighbours = lookup(edges, candidates, "gene").join(
        edges.toDF("other", "neighbour"), ["other", "neighbour"], "semi"
    )
    overlap = col("count")
    return (
        common_neighbours.groupBy(*candidates.columns)
        .count()
        .filter((overlap >= min_shared) & meets_threshold(overlap, size, other_size))
        .select(
            least("gene", "other").alias("gene_a"),
            greatest("gene", "other").alias("gene_b"),
            overlap.alias("shared_neighbours"),
            (overlap / (size + other_size - overlap)).alias("similarity"),
        )
    )


def _meets_min_ratio(
    numerator: Column, denominator: Column, min_ratio: Fraction
) -> Column:
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator


def _adjust_p_values(p_value_counts: DataFrame, num_tests: int) -> DataFrame:
    ranked = with_running_aggregates(p_value_counts, [], ["p_value"], rank=col("count"))
    scaled = col("p_value") * num_tests / col("rank")
    return with_running_aggregates(
        ranked, [], [desc("p_value")], "min", q_value=scaled
    ).select("p_value", "q_value")
