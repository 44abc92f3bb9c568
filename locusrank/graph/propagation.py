"""Network propagation from the known genes using a random walk with restart."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from locusrank.graph.messages import Graph
from locusrank.plans.scratch import materialize_with_count, release

_UNDERFLOW_THRESHOLD = 1e-305
_DOUBLE_BITS = 53
_MIN_PRECISION_BITS = 8


def propagate_known_genes(
    network: DataFrame, known: DataFrame, restart: float = 0.5, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each gene's ``proximity`` to the known genes over all paths, down-weighting paths through hubs.

    Each gene distributes its proximity evenly among its neighbours. A gene's proximity is ``1 - restart`` times the
    amount it receives, plus ``restart`` if it is known. Iteration stops when every gene satisfies this equation
    within the relative ``tolerance``, so tiny values far from any known gene are as accurate as large ones.
    Second-order over-relaxation roughly halves the number of iterations.

    Each iteration sends only the per-neighbour delta (``change``), rounded to a few bits so that it compresses well.
    The rounding error stays in the residual (``owed``) and is sent later, so no accuracy is lost.
    """
    if not 0 < restart <= 1:
        raise ValueError(f"restart must be above 0 and at most 1, got {restart}")
    relaxation = 2 / (1 + math.sqrt(1 - (1 - restart) ** 2))
    proximity, residual, delta, degree = map(
        col, ("proximity", "owed", "change", "degree")
    )
    # A lower restart probability tolerates less rounding noise, so it needs more bits.
    bits = min(_MIN_PRECISION_BITS + math.ceil(-math.log2(restart)), _DOUBLE_BITS - 1)

    restart_mass = col("known").cast("double") * restart
    incoming_mass = (1 - restart) * coalesce("heard", lit(0.0))
    updates = {
        "proximity": proximity + incoming_mass,
        "owed": residual - delta * degree + incoming_mass,
    }
    is_unconverged = F.abs(residual) > tolerance * proximity + _UNDERFLOW_THRESHOLD
    relaxed_delta = _round_to_bits(
        relaxation * residual / degree + (relaxation - 1) * delta, bits
    )

    with Graph(network, known) as graph:
        initial_cols = {
            "proximity": restart_mass,
            "owed": restart_mass,
            "change": _round_to_bits(restart_mass / degree, bits),
        }
        state = graph.nodes.withColumns(initial_cols).select(
            "id", "degree", *initial_cols
        )
        materialized, unconverged = state, True
        while unconverged:
            previous, messages = materialized, graph.send(
                state.select("id", "change").filter(delta != 0)
            )
            message_sums = messages.groupBy("id").agg(F.sum(delta).alias("heard"))
            next_state = (
                state.join(message_sums, "id", "left")
                .withColumns(updates)
                .drop("heard")
            )
            materialized, unconverged = materialize_with_count(
                next_state, is_unconverged
            )
            state = materialized.withColumn("change", relaxed_delta)
            release(previous)
    return graph.nodes.join(materialized.select("id", "proximity"), "id").select(
        "gene", "known", "degree", "proximity"
    )


def _round_to_bits(value: Column, bits: int) -> Column:
    """Round to the nearest double with ``bits`` significant bits, using Veltkamp's splitting."""
    scaled = value * (2.0 ** (_DOUBLE_BITS - bits) + 1)
    return scaled - (scaled - value)
