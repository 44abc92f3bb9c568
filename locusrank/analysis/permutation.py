"""Permutation test of whether winners at different loci are linked more often than expected by chance.

Each draw randomly samples as many genes from a locus as it has winners. All draws are computed in one pass: each
locus-gene row has a bitmask with one bit per draw, stored as an array of 64-bit words, and a linked pair counts towards
the draws whose bit is set in both masks. Bit 0 represents the observed selection.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    length,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from locusrank.analysis.loci import join_neighbour_pairs
from locusrank.functions.chance import rotated, shuffled
from locusrank.operators.places import join_common_loci
from locusrank.plans.groups import with_running_aggregates
from locusrank.plans.joins import join_group_columns, lookup, union_all
from locusrank.plans.scratch import materialize

_WORD_BITS = 64


def run_permutation_test(
    locus_genes: DataFrame, network: DataFrame, num_draws: int = 200, seed: int = 0
) -> DataFrame:
    """Return one row with the ``observed`` and exact ``expected`` link counts, ``random_mean`` and ``p_value``.

    Linked locus-gene rows are never enumerated, because a hub gene at many loci would cause a join explosion. Instead,
    two neighbouring genes contribute the product of their sample counts, and same-locus pairs are then subtracted.
    """
    samples = materialize(_sample_places(locus_genes, num_draws, seed))
    gene_pairs = join_neighbour_pairs(
        materialize(_sum_picks_per_gene(samples, num_draws)), network
    )

    sample_structs = samples.select("loci", "gene", struct("picks", "chance"))
    edges = network.filter(col("gene") < col("neighbour")).select("gene", "neighbour")
    same_locus_pairs = join_common_loci(edges, samples, "gene", "neighbour")
    for gene_col, side in (("gene", "a"), ("neighbour", "b")):
        same_locus_pairs = lookup(
            same_locus_pairs,
            sample_structs.toDF("loci", gene_col, side),
            ["loci", gene_col],
        )

    word_indices = range(_word_count(num_draws))
    joint_mask = array(
        *(col("a.picks")[i].bitwiseAND(col("b.picks")[i]) for i in word_indices)
    ).alias("picks")
    # Cast to decimal so the sum of probabilities does not depend on summation order.
    joint_probability = (col("a.chance") * col("b.chance")).cast("decimal(38,22)")
    positive_terms = gene_pairs.select(
        joint_mask,
        joint_probability.alias("chance"),
        expr("a.weight * b.weight AS weight"),
    )
    terms = materialize(
        positive_terms.union(
            same_locus_pairs.select(joint_mask, -joint_probability, lit(-1))
        )
    )

    pairs_per_draw = (
        _explode_draws(terms).groupBy("draw").agg(F.sum("weight").alias("pairs"))
    )
    random_pairs = when(col("draw") > 0, col("pairs"))
    summary = union_all([pairs_per_draw, terms.select("chance")]).agg(
        coalesce(F.sum(when(col("draw") == 0, col("pairs"))), lit(0)).alias("observed"),
        coalesce(F.sum("chance").cast("double"), lit(0.0)).alias("expected"),
        lit(num_draws).alias("draws"),
        (coalesce(F.sum(random_pairs), lit(0)) / num_draws).alias("random_mean"),
        collect_list(random_pairs).alias("counts"),
    )
    # Draws with no linked pairs may be missing from the counts. They reach the observed count only when it is zero.
    observed = col("observed")
    extreme_count = when(observed == 0, num_draws).otherwise(
        size(F.filter("counts", lambda count: count >= observed))
    )
    return summary.withColumn("p_value", (1 + extreme_count) / (num_draws + 1)).drop(
        "counts"
    )


def _sample_places(locus_genes: DataFrame, num_draws: int, seed: int) -> DataFrame:
    """Return each locus-gene row with its sampling probability (``chance``) and its bitmask of draws (``picks``)."""
    locus_stats = locus_genes.groupBy("loci").agg(
        F.count("*").alias("size"), count_if("wins").alias("turns")
    )
    # Number the winners first within each locus. Each draw then permutes their positions.
    numbered = materialize(
        join_group_columns(
            with_running_aggregates(
                locus_genes, ["loci"], [desc("wins"), "gene"], position=lit(1)
            ),
            locus_stats,
            "loci",
        )
    )
    winner_draws = numbered.filter("wins").withColumn(
        "draw", explode(sequence(lit(0), lit(num_draws)))
    )
    winner_draws = winner_draws.withColumn("key", xxhash64(lit(seed), "loci", "draw"))

    def permute_positions(
        winners: DataFrame, permutation: Callable[..., Column]
    ) -> DataFrame:
        position = col("position")
        random_position = permutation(position - 1, col("size"), col("key")) + 1
        return winners.withColumn(
            "position", when(col("draw") > 0, random_position).otherwise(position)
        )

    needs_shuffle = (col("turns") > 1) & (col("turns") < col("size") - 1)
    permuted = permute_positions(winner_draws.filter(needs_shuffle), shuffled).union(
        permute_positions(winner_draws.filter(~needs_shuffle), rotated)
    )
    bitmasks = permuted.groupBy("loci", "position").agg(_pack_draws(num_draws))
    samples = lookup(numbered, bitmasks, ["loci", "position"], "left")
    return samples.select(
        "loci", "gene", (col("turns") / col("size")).alias("chance"), "picks"
    )


def _sum_picks_per_gene(samples: DataFrame, num_draws: int) -> DataFrame:
    """Return each gene's sample count per draw in bit-sliced form: one ``picks`` row per power-of-two ``weight``."""
    gene_stats = samples.groupBy("gene").agg(
        F.count("*").alias("places"), F.sum(col("chance").cast("decimal(30,18)"))
    )
    multi_locus_genes = (
        gene_stats.toDF("gene", "places", "chance")
        .filter(col("places") > 1)
        .drop("places")
    )
    sample_counts = (
        _explode_draws(
            lookup(samples, multi_locus_genes.select("gene"), "gene", "semi")
        )
        .groupBy("gene", "draw")
        .count()
    )
    bits = sample_counts.withColumn(
        "digit", explode(sequence(lit(0), length(F.bin("count")) - 1))
    )
    set_bits = bits.filter(bit_get("count", "digit") == 1)
    return union_all(
        [
            lookup(samples, multi_locus_genes.select("gene"), "gene", "anti")
            .drop("loci")
            .withColumn("weight", lit(1)),
            set_bits.groupBy("gene", _power_of_two(col("digit")).alias("weight")).agg(
                _pack_draws(num_draws)
            ),
            multi_locus_genes,
        ]
    )


def _word_count(num_draws: int) -> int:
    return num_draws // _WORD_BITS + 1


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), exponent)


def _pack_draws(num_draws: int) -> Column:
    """Aggregate ``draw`` values into the ``picks`` bitmask."""
    word_index = floor(col("draw") / _WORD_BITS)
    mask = _power_of_two(col("draw") % _WORD_BITS)
    return array(
        *(bit_or(when(word_index == i, mask)) for i in range(_word_count(num_draws)))
    ).alias("picks")


def _explode_draws(df: DataFrame) -> DataFrame:
    """Explode the ``picks`` bitmask into one row per ``draw`` whose bit is set."""
    words = df.select("*", posexplode("picks").alias("word", "bits")).filter(
        col("bits") != 0
    )
    bits = words.withColumn("bit", explode(sequence(lit(0), lit(_WORD_BITS - 1))))
    return bits.filter(bit_get("bits", "bit") == 1).withColumn(
        "draw", col("word") * _WORD_BITS + col("bit")
    )
