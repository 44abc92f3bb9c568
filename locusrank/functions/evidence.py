"""Column expressions for scoring and filtering protein links by their evidence channels."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, when

from locusrank.rules import CHANNELS, INTENDED, Rules


def has_evidence(channels: Sequence[str] = CHANNELS) -> Column:
    """Return whether any channel has a non-zero score. Never null."""
    return reduce(
        operator.or_, (col(name).isNotNull() & (col(name) != 0) for name in channels)
    )


def strength(channels: Sequence[str] = CHANNELS) -> Column:
    """Return the maximum channel score, or null if any channel is null."""
    max_score = greatest(*channels) if len(channels) > 1 else col(channels[0])
    return when(_all_channels_not_null(channels), max_score)


def qualifies(rules: Rules = INTENDED) -> Column:
    """Return whether a link meets the evidence threshold for its endpoints to be neighbours. Never null.

    Columns are compared individually to allow Parquet predicate pushdown, which ``strength() >= n`` would prevent.
    """
    if rules.min_strength is None:
        return has_evidence(rules.channels)
    meets_threshold = reduce(
        operator.or_, (col(name) >= rules.min_strength for name in rules.channels)
    )
    return _all_channels_not_null(rules.channels) & meets_threshold


def unordered_pair() -> tuple[Column, Column]:
    """Return a link's endpoints in canonical order: the smaller id as ``protein_a``, the larger as ``protein_b``."""
    return least("protein1", "protein2").alias("protein_a"), greatest(
        "protein1", "protein2"
    ).alias("protein_b")


def _all_channels_not_null(channels: Sequence[str]) -> Column:
    return reduce(operator.and_, (col(name).isNotNull() for name in channels))
