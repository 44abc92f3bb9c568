"""Probability functions and deterministic random sampling."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

# Each round halves the probability that two positions remain correlated.
_SWAP_STEPS = 20


def hypergeometric_tail(
    observed: Column, draws: Column, successes: Column, population: Column
) -> Column:
    """Return the probability of at least ``observed`` successes in ``draws`` draws without replacement.

    Outcome weights are computed outwards from the mode using the ratio between consecutive terms. Unlike
    differences of log-factorials, this keeps full precision for populations in the billions. Outcomes more than
    ``max_offset`` from the mode are skipped because their weights underflow a double.
    """
    n, k, population = (
        count.cast("double") for count in (draws, successes, population)
    )
    slack = population - k - n
    mode = floor((n + 1) * (k + 1) / (population + 2))
    max_offset = ceil(40 * sqrt(mode + 1) + 800)

    def make_state(weight: Column, total: Column, tail: Column) -> Column:
        return struct(weight.alias("weight"), total.alias("total"), tail.alias("tail"))

    def sum_weights(
        end: Column, direction: int, ratio: Callable[[Column], Column]
    ) -> Column:
        def accumulate(acc: Column, j: Column) -> Column:
            weight = acc["weight"] * ratio(j)
            tail_weight = when(j + direction >= observed, weight).otherwise(0.0)
            return make_state(weight, acc["total"] + weight, acc["tail"] + tail_weight)

        return aggregate(
            sequence(mode, end.cast("long")),
            make_state(lit(1.0), lit(0.0), lit(0.0)),
            accumulate,
        )

    upper = sum_weights(
        least(n, k, mode + max_offset),
        1,
        lambda j: (k - j) * (n - j) / ((j + 1) * (slack + j + 1)),
    )
    lower = sum_weights(
        greatest(lit(0), -slack, mode - max_offset),
        -1,
        lambda j: j * (slack + j) / ((k - j + 1) * (n - j + 1)),
    )
    return (upper["tail"] + (mode >= observed).cast("double") + lower["tail"]) / (
        upper["total"] + 1 + lower["total"]
    )


def rotated(position: Column, size: Column, key: Column) -> Column:
    """Shift ``position`` by the random offset ``key``, modulo ``size``. Sufficient for sampling a single item."""
    return pmod(pmod(key, size) + position, size)


def shuffled(position: Column, size: Column, key: Column) -> Column:
    """Map ``position`` through a pseudo-random permutation of ``[0, size)`` seeded by ``key``.

    Each position is mapped independently, which allows sampling without replacement and needs no sort. Uses
    the swap-or-not shuffle of Hoang, Morris and Rogaway (2012).
    """

    def swap_or_not(current: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - current, size)
        return when(
            xxhash64(key, step, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(_SWAP_STEPS)), rotated(position, size, key), swap_or_not
    )
