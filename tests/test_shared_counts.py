"""Test that rules that reproduce defects can reuse the same precomputed baseline counts."""

from locusrank import Rules
from locusrank.operators.proximity import count_neighbours, known_genes
from locusrank.operators.text_lists import count_in_pairs
from locusrank.plans.scratch import materialize
from tests.support import assert_same_rows, make_df


def test_precomputed_counts_avoid_rescanning_pairs(spark):
    scored_df = make_df(
        spark,
        "scored_genes",
        [(1, "K", 1.0), (1, "L", 1.0), (2, "A", 0.0), (3, "A", 0.0), (4, None, 0.0)],
    )
    pairs = materialize(
        make_df(
            spark, "gene string, neighbour string", ["KA", "AK", "KB", "BK", "AB", "BA"]
        )
    )
    base_counts = materialize(count_neighbours(pairs, known_genes(scored_df)))
    counts = count_in_pairs(
        scored_df,
        pairs,
        Rules(null_matches=True, count_repeats=True),
        plain_counts=base_counts,
    )
    assert_same_rows(counts, [("K", 0, 2), ("L", 0, 1), ("A", 1, 2), (None, 0, 1)])
    assert not set(pairs.inputFiles()) & set(counts.inputFiles())
