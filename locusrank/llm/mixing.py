"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Among all sampling rates that meet each source's target word count, entropy balancing picks those closest in relative
entropy to using every document once. The rates are ``exp(tilt * size)``, capped at the maximum number of copies, with
one tilt per source. The tilts minimise the convex dual, whose gradient and curvature are sums over the documents.
They are solved with Newton's method, and the rates are then rounded to integer copy counts.
"""

import math
import sys
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    octet_length,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from locusrank.llm.texts import split_words
from locusrank.plans.groups import (
    with_running_aggregates,
    with_running_aggregates_in_slices,
)
from locusrank.plans.joins import join_group_columns, broadcast_if_small
from locusrank.plans.scratch import (
    compact_partitions,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

Weights = Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-6
_ROW_BYTES = 96


def fixed_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    cases = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    weight = coalesce(*cases, lit(0.0))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(*cycle: float) -> Weights:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_aggregates(
            sources, [], [asc_nulls_last("source")], place=lit(1)
        )
        weight = lit([float(value) for value in cycle])[
            ((col("place") - 1) % len(cycle)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("place")

    return assign_weights


def plan_source_mix(
    docs: DataFrame, weights: Weights, budget: float = 1.0, most_copies: int = 3
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``budget`` times the total word count is allocated to sources by weight. Each target is capped at ``most_copies``
    times the source size, and the excess is redistributed by weight. Returns one row per input row with ``doc_id``,
    ``size`` (words), ``source_size``, ``target``, ``taken`` (words across all copies), ``source``, ``rate`` and
    ``copies`` (the rate rounded up or down). Each source's sampled word count is within half a document of its target,
    plus a relative tolerance of 1e-6. The result is deterministic.

    Null is treated as its own source. Null or empty texts have size 0 and are never sampled. Rows with the same id,
    source and text are rounded as one large document and get the same copy count. Equal rates are rounded in an order
    derived from a row hash. Other columns are ignored, and empty input gives empty output. Very long texts are read
    once, to count their words. Raises ``ValueError`` if a weight or the budget is negative or not finite.
    """
    plan, _ = _compute_copy_counts(docs, weights, budget, most_copies)
    exploded = plan.withColumn("row", explode(sequence(lit(1), "rows")))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return exploded.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def mix_sources(
    docs: DataFrame, weights: Weights, budget: float = 1.0, most_copies: int = 3
) -> DataFrame:
    """Repeat each row, unchanged, according to its copy count from :func:`plan_source_mix`."""
    plan, size_bytes = _compute_copy_counts(docs, weights, budget, most_copies)
    plan = broadcast_if_small(
        plan.filter(col("copies") > 0).select("identity", "copies"), size_bytes
    )
    joined = docs.select(struct("*").alias("row"), _document_key()).join(
        plan, "identity"
    )
    return joined.select(inline(array_repeat("row", col("copies").cast("int"))))


def _document_key() -> Column:
    return struct(
        col("doc_id").alias("doc_id"), xxhash64("source", "text").alias("content")
    ).alias("identity")


def _compute_copy_counts(
    docs: DataFrame, weights: Weights, budget: float, most_copies: int
) -> tuple[DataFrame, int]:
    """Return the copy count per distinct document and an upper bound on that table's size in bytes."""
    if not 0 <= budget < math.inf or most_copies < 1:
        raise ValueError(
            "the budget must be finite and not negative, and at least one copy must be allowed"
        )
    doc_sizes = docs.select(
        _document_key(), "source", size(split_words("text")).cast("long").alias("size")
    )
    distinct_docs, doc_count = materialize_with_count(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows"))
    )
    histogram = materialize(
        distinct_docs.groupBy("source", "size").agg(
            F.sum(col("rows") * col("size")).alias("words")
        )
    )
    sources, totals = materialize_with_metrics(
        weights(histogram.groupBy("source").agg(F.sum("words").alias("source_size"))),
        words=coalesce(F.sum("source_size"), lit(0)),
        size=coalesce(
            F.sum(_ROW_BYTES + coalesce(octet_length("source"), lit(0))), lit(0)
        ),
        unusable=count_if(
            ~col("weight").between(0, sys.float_info.max).eqNullSafe(True)
        ),
    )
    if totals["unusable"]:
        raise ValueError("every weight must be finite and not negative")
    targets = _with_word_targets(sources, budget * totals["words"], most_copies)
    tilts = _solve_dual(histogram, targets, totals["size"], most_copies)
    release(histogram, sources)
    doc_rates = join_group_columns(
        distinct_docs, broadcast_if_small(tilts, totals["size"]), "source"
    ).withColumn("rate", _sampling_rate(most_copies))
    plan = _round_sampling_rates(doc_rates.drop("tilt"), totals["size"])
    return plan.withColumn("doc_id", col("identity.doc_id")), _ROW_BYTES * doc_count


def _with_word_targets(
    sources: DataFrame, word_budget: float, most_copies: int
) -> DataFrame:
    """Allocate the budget by water-filling: increase the words per unit of weight until no more sources hit their cap."""
    cap = col("source_size") * float(most_copies)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (word_budget - (capped_words or 0)) / uncapped_weight)
            <= level
        ):
            return sources.select(
                "source", "source_size", least(cap, weight * level).alias("target")
            )
        level = next_level


def _sampling_rate(most_copies: int) -> Column:
    exponent = col("tilt") * col("size")
    is_excluded = (col("target") == 0) | (col("size") == 0)
    return (
        when(is_excluded, 0.0)
        .when(exponent >= math.log(most_copies), float(most_copies))
        .otherwise(exp(exponent))
    )


def _solve_dual(
    histogram: DataFrame, targets: DataFrame, size_bytes: int, most_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` with Newton's method, updating all sources in one aggregation per iteration.

    A source's expected word count increases with its tilt, which is bracketed by 0 and ``log(target / source_size)``.
    Newton steps use the log of the word count and fall back to bisection if they would leave the current bracket.
    """
    tilt, target, low, high = map(col, ("tilt", "target", "low", "high"))
    log_ratio = coalesce(log(try_divide("target", "source_size")), lit(0.0))
    initial_tilt = when(
        target >= col("source_size") * most_copies, math.log(most_copies)
    ).otherwise(0.0)
    state = targets.withColumns(
        {
            "tilt": initial_tilt,
            "low": least(log_ratio, lit(0)),
            "high": greatest(log_ratio, lit(0)),
        }
    )

    rate = _sampling_rate(most_copies)
    expected = col("expected")
    curvature = F.sum(when(rate < most_copies, rate * col("words") * col("size")))
    newton = tilt + try_divide(
        log(try_divide(target, expected)) * expected, "curvature"
    )
    off_target = F.abs(expected - target) > _TOLERANCE * target
    next_tilt = (
        when(~off_target, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    bounds = {
        "low": when(expected < target, tilt).otherwise(low),
        "high": when(expected > target, tilt).otherwise(high),
    }

    columns, unconverged = state.columns, True
    while unconverged:
        prev_state = state
        sums = join_group_columns(
            histogram,
            broadcast_if_small(prev_state.select(*columns), size_bytes),
            "source",
        ).groupBy(*columns)
        sums = sums.agg(
            F.sum(rate * col("words")).alias("expected"), curvature.alias("curvature")
        )
        next_state = sums.withColumns(bounds).withColumn("tilt", next_tilt)
        state, unconverged = materialize_with_count(
            compact_partitions(next_state, size_bytes), off_target
        )
        release(prev_state)
    return state.select(*targets.columns, "tilt")


def _round_sampling_rates(doc_rates: DataFrame, size_bytes: int) -> DataFrame:
    """Round all rates down, then round up in Pareto sampling order until each source reaches its word target."""
    base_copies = floor("rate")
    words = col("rows") * col("size")
    uniform = (shiftrightunsigned(xxhash64("identity"), 12) + 0.5) / 2**52
    fraction = col("rate") - base_copies
    deficits = doc_rates.groupBy("source").agg(
        (F.max("target") - F.sum(base_copies * words)).alias("owed")
    )

    candidates = doc_rates.filter(fraction > 0).withColumn(
        "turn", uniform / (1 - uniform) * (1 - fraction) / fraction
    )
    candidates = with_running_aggregates_in_slices(
        candidates, ["source"], ["turn", "identity"], upto=words
    )
    candidates = join_group_columns(
        candidates, broadcast_if_small(deficits, size_bytes), "source"
    )
    rounded_up = (col("upto") - words / 2 < col("owed")).cast("int")
    integer_rates = doc_rates.filter(fraction == 0).withColumn("copies", base_copies)
    return candidates.select(
        *doc_rates.columns, (base_copies + rounded_up).alias("copies")
    ).unionByName(integer_rates)
