"""Local search for one gene per locus such that the selected genes interact, for studies with no known genes.

Each locus starts with its highest-scoring option and moves to the option linked to the most other loci, until no locus
can improve. Links are symmetric, so every move increases the total link count or improves the rank of a selection, which
guarantees convergence. Many loci move in parallel. Two moves *conflict* if one targets a neighbour of the gene that the
other leaves, because the first relies on a link that the second removes. A move is applied if its gain exceeds the
maximum loss from its conflicts, or if it has priority over all of them. Loci are never joined pairwise: counts and
priorities are aggregated over the gene links.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    least,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from locusrank.functions.values import or_zero
from locusrank.graph.subnetwork import get_induced_edges
from locusrank.operators.network import PAIR_KEY
from locusrank.operators.proximity import COUNTS
from locusrank.operators.selection import with_selection_flags, find_contenders
from locusrank.plans.joins import (
    join_group_columns,
    flag_members,
    lookup,
    lookup_counts,
    with_group_aggregates,
)
from locusrank.plans.scratch import (
    compact_partitions,
    materialize,
    materialize_with_count,
    materialize_with_size,
    release,
)
from locusrank.rules import INTENDED, Rules

# A move need not back off if its conflict count is below half its gain plus this value.
_MAX_COMPETING_MOVES = 4


def get_locus_options(candidates: DataFrame, rules: Rules = INTENDED) -> DataFrame:
    """Return each ``gene`` in a non-null locus's pool, with its maximum ``rf_score``, ``tier`` and ``option_count``."""
    contenders = find_contenders(candidates.filter(col("loci").isNotNull()), rules)
    pools = with_selection_flags(
        contenders.withColumns(dict.fromkeys(COUNTS, lit(0)))
    ).filter("in_pool AND gene IS NOT NULL")
    options = pools.groupBy("loci", "tier", "gene").agg(
        F.max("rf_score").alias("rf_score")
    )
    return with_group_aggregates(options, ["loci"], option_count=F.count("*"))


def select_genes_jointly(options: DataFrame, network: DataFrame) -> DataFrame:
    """Select one gene per locus from the output of :func:`get_locus_options`.

    ``support`` is the number of loci whose selected gene neighbours it. No locus can get more support from another
    option, or equal support from a higher-scoring one, and total support is at least that of the highest-scoring
    options. The result does not depend on row order or partitioning.

    A large group of loci proposing the same move converges in a logarithmic number of sweeps. A chain of moves, each
    an improvement only after the previous one, takes one sweep per move.
    """
    options = materialize(options)
    links = materialize(get_induced_edges(network.select(*PAIR_KEY), options))
    fixed = options.filter("option_count = 1").select("loci", "gene")
    ambiguous = _with_support(
        options.filter("option_count > 1").select("loci", "gene", "rf_score"),
        links,
        fixed,
    )
    ambiguous, size = materialize_with_size(
        ambiguous.withColumnRenamed("support", "from_fixed")
    )
    selected = fixed.union(
        _iterate_until_stable(
            ambiguous, materialize(get_induced_edges(links, ambiguous)), size
        )
    )
    enriched = selected.join(options, ["loci", "gene"]).select(
        "loci", "tier", "option_count", "gene"
    )
    return _with_support(enriched, links, selected)


def _with_support(df: DataFrame, links: DataFrame, selected: DataFrame) -> DataFrame:
    """Add ``support``, the number of ``selected`` rows whose gene neighbours the row's gene."""
    neighbour_counts = lookup(
        links, selected.groupBy(col("gene").alias("neighbour")).count(), "neighbour"
    )
    return lookup_counts(
        df,
        neighbour_counts.groupBy("gene").agg(F.sum("count").alias("support")),
        ["gene"],
    )


def _rank() -> Column:
    return struct((-col("rf_score")).alias("behind"), "gene")


def _iterate_until_stable(options: DataFrame, links: DataFrame, size: int) -> DataFrame:
    """Run sweeps until no locus proposes a move, then return each locus's ``gene``."""
    initial = (
        options.groupBy("loci")
        .agg(F.min(_rank())["gene"].alias("gene"))
        .withColumn("chance", lit(1.0))
    )
    selected = materialize(compact_partitions(initial, size))
    for sweep in count():
        proposals = compact_partitions(_propose_moves(options, links, selected), size)
        proposals, move_count = materialize_with_count(
            proposals, col("wanted") != col("gene")
        )
        release(selected)
        if not move_count:
            return proposals.select("loci", "gene")
        selected = materialize(
            compact_partitions(_switched(proposals, links, sweep), size)
        )
        release(proposals)


def _propose_moves(
    options: DataFrame, links: DataFrame, selected: DataFrame
) -> DataFrame:
    """Return each locus's ``gene``, best option (``wanted``), support ``gain`` and whether the two are ``adjacent``."""
    candidates = join_group_columns(
        _with_support(options, links, selected),
        selected.withColumnRenamed("gene", "neighbour"),
        "loci",
    )
    candidates = flag_members(candidates, links, "adjacent")
    # Exclude support from the locus's current gene, which the move would replace.
    support = col("from_fixed") + col("support") - col("adjacent").cast("long")
    best_option = F.min(
        struct((-support).alias("lacking"), _rank().alias("rank"), "adjacent")
    )
    current_support = F.max(when(col("gene") == col("neighbour"), support))
    proposals = candidates.groupBy("loci", "neighbour", "chance").agg(
        best_option["rank"]["gene"].alias("wanted"),
        (F.max(support) - current_support).alias("gain"),
        best_option["adjacent"].alias("adjacent"),
    )
    return proposals.withColumnRenamed("neighbour", "gene")


def _switched(wishes: DataFrame, links: DataFrame, sweep: int) -> DataFrame:
    """Resolve conflicts among the proposed moves in ``wishes`` and return the selection after one sweep.

    When many moves conflict with each other, only one could be applied per sweep. Randomised backoff avoids this: each
    move is attempted with probability ``chance``, which is adjusted until few enough are attempted for all to succeed.
    """
    gain = col("gain")
    has_move = col("wanted") != col("gene")
    wishes = wishes.withColumn(
        "draw", shiftrightunsigned(xxhash64("loci", lit(sweep)), 11) / 2**53
    )
    is_attempted = has_move & (col("draw") < col("chance"))
    priority = struct("gain", "draw", "loci")

    def build_endpoint(gene_col: str, is_target: bool) -> Column:
        return struct(col(gene_col).alias("neighbour"), lit(is_target).alias("arrives"))

    endpoint_array = array(
        build_endpoint("gene", False), build_endpoint("wanted", True)
    )
    endpoints = wishes.filter(is_attempted).select(
        priority.alias("first"), inline(endpoint_array)
    )
    endpoints = endpoints.groupBy("neighbour", "arrives").agg(
        F.count("*").alias("count"), F.max("first").alias("first")
    )
    neighbour_moves = lookup(links, endpoints, "neighbour").groupBy("gene", "arrives")
    neighbour_moves = neighbour_moves.agg(
        struct(F.sum("count").alias("count"), F.max("first").alias("first"))
    )
    joined = lookup(
        wishes,
        neighbour_moves.filter("arrives").drop("arrives").toDF("gene", "arriving"),
        "gene",
        "left",
    )
    joined = lookup(
        joined,
        neighbour_moves.filter("NOT arrives").drop("arrives").toDF("wanted", "leaving"),
        "wanted",
        "left",
    )

    conflict_count = (
        or_zero("arriving.count")
        + or_zero("leaving.count")
        - 2 * (is_attempted & col("adjacent")).cast("long")
    )
    is_accepted = is_attempted & (
        (gain > conflict_count)
        | (priority == greatest(priority, "arriving.first", "leaving.first"))
    )
    probability = least(
        lit(1.0),
        when(
            has_move,
            col("chance") * (gain / 2 + _MAX_COMPETING_MOVES) / (conflict_count + 1),
        ),
    )
    next_gene = when(is_accepted, col("wanted")).otherwise(col("gene"))
    return joined.select("loci", next_gene.alias("gene"), probability.alias("chance"))
