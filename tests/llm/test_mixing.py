"""Tests for source mixing: target sizes, exponentially tilted sampling rates and copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import xxhash64

from locusrank.llm.mixing import (
    cyclic_weights,
    fixed_weights,
    mix_sources,
    plan_source_mix,
)
from tests.llm import plain
from tests.llm.corpus import documents
from tests.support import assert_same_rows


def corpus() -> list[tuple]:
    rng = random.Random(13)
    sources = (
        ["hot"] * 300 + ["Z"] * 60 + ["é"] * 40 + ["😀"] * 3 + [None] * 70 + ["￿"] * 90
    )
    rows = [
        (i, "w " * int(rng.lognormvariate(4, 1)), None, source)
        for i, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[0],
        (1000, None, None, "blank"),
        (1001, "w " * 50_000, None, "hot"),
        (None, "w w", None, "Z"),
    ]


def test_rates_are_exponentially_tilted_and_meet_targets(spark):
    plan = plan_source_mix(
        documents(spark, corpus()), cyclic_weights(1, 2, 3)
    ).collect()
    assert len(plan) == len(corpus())
    targets = plain.mix_targets({row.source: row.source_size for row in plan})
    assert (
        targets["😀"] == 3 * sum(row.size for row in plan if row.source == "😀")
        and targets["blank"] == 0
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-6
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in source_rows
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-300 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def reference_copy_counts(
    sizes: dict[int, int], draws: dict[int, float], target: float
) -> dict[int, int]:
    """Return the expected number of copies of each document.

    Solve for the tilt by bisection and round the rates down, then round them up in Pareto sampling order
    for as long as that brings the total size closer to the target.
    """
    low, high = -20.0, 20.0
    for _ in range(100):
        tilt = (low + high) / 2
        rates = {
            doc_id: min(3, math.exp(min(tilt * size, 2)))
            for doc_id, size in sizes.items()
        }
        low, high = (
            (tilt, high)
            if sum(rates[i] * sizes[i] for i in sizes) < target
            else (low, tilt)
        )
    copies = {doc_id: math.floor(rate) for doc_id, rate in rates.items()}
    remaining = target - sum(copies[i] * sizes[i] for i in sizes)
    sort_keys = {
        i: draws[i] / (1 - draws[i]) * (1 - rate % 1) / (rate % 1)
        for i, rate in rates.items()
        if rate % 1
    }
    for doc_id in sorted(sort_keys, key=sort_keys.get):
        copies[doc_id] += sizes[doc_id] / 2 < remaining
        remaining -= sizes[doc_id]
    return copies


def test_copy_counts_match_reference(spark):
    docs = documents(spark, corpus()[:-4])
    hashes = docs.select(
        "doc_id", xxhash64("doc_id", xxhash64("source", "text"))
    ).collect()
    draws = {doc_id: value % 2**64 / 2**64 for doc_id, value in hashes}
    sizes = defaultdict(dict)
    for doc_id, text, _, source in corpus()[:-4]:
        sizes[source][doc_id] = len(plain.words(text))
    targets = plain.mix_targets(
        {source: sum(doc_sizes.values()) for source, doc_sizes in sizes.items()}
    )
    expected = [
        item
        for source, doc_sizes in sizes.items()
        for item in reference_copy_counts(doc_sizes, draws, targets[source]).items()
    ]
    assert_same_rows(
        plan_source_mix(docs, cyclic_weights(1, 2, 3)).select("doc_id", "copies"),
        expected,
    )


@pytest.mark.parametrize(
    "weight, budget", [(-1, 1), (math.nan, 1), (1, -1), (1, math.inf)]
)
def test_rejects_invalid_weights_and_budgets(spark, weight, budget):
    docs = documents(spark, [(1, "a b", None, "x"), (2, "c", None, "y")])
    with pytest.raises(ValueError, match="not negative"):
        plan_source_mix(docs, fixed_weights({"x": 2, "y": weight}), budget)


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(spark):
    docs = documents(spark, corpus())
    weights = fixed_weights({"hot": 1, "Z": 1, None: 2})
    plan = plan_source_mix(docs, weights, budget=0.25, most_copies=2).collect()
    assert sum(row.taken for row in plan) == pytest.approx(
        0.25 * sum(row.size for row in plan), rel=0.02
    )
    mixed = mix_sources(
        documents(spark, corpus()[::-1]).repartition(5),
        weights,
        budget=0.25,
        most_copies=2,
    )
    assert mixed.columns == docs.columns
    assert_same_rows(
        mixed.select("doc_id"),
        [(row.doc_id,) for row in plan for _ in range(row.copies)],
    )
    assert set(Counter(row.source for row in plan if row.copies)) == {"hot", "Z", None}


@pytest.mark.parametrize("most_copies", [1, 3])
def test_oversized_budget_gives_every_document_max_copies(spark, most_copies):
    docs = documents(spark, [(1, "a b", None, "x"), (2, "c", None, "y")])
    plan = plan_source_mix(docs, cyclic_weights(1), budget=10, most_copies=most_copies)
    assert_same_rows(
        plan.select("doc_id", "copies"), [(1, most_copies), (2, most_copies)]
    )
