"""Test tier assignment, winner selection, locus statistics and the reports built on them."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from locusrank import Rules
from locusrank.analysis.loci import merge_nearby_loci
from locusrank.operators.report import count_stages, score_histogram
from locusrank.operators.selection import (
    with_selection_flags,
    find_contenders,
    select_genes,
    winners,
    with_best_tier,
)
from locusrank.operators.statistics import describe_loci
from tests import brute_force
from tests.support import assert_same_rows, make_df

# Locus -> (candidates as (score, direct count, secondary count), expected tier, expected winners).
LOCI = {
    1: ([(0.2, 0, 0)], 1, "a"),
    2: ([(0.9, 0, 0), (0.2, 5, 9), (0.1, 5, 9)], 1, "a"),
    3: (
        [(0.95, 1, 9), (0.9, 2, 0), (0.1, 9, 9), (0.1, 0, 0), (0.1, 0, 0), (0.1, 0, 0)],
        1,
        "b",
    ),
    4: ([(0.8, 0, 0), (0.4, 7, 7)], 2, "a"),
    5: ([(0.8, 1, 9), (0.8, 3, 0), (0.2, 9, 9)], 3, "b"),
    6: ([(0.82, 2, 1), (0.8, 2, 7), (0.8, 2, 3), (0.78, 2, 3), (0.1, 9, 9)], 3, "b"),
    7: ([(0.1, 1, 1), (0.1, 1, 1), (0.1, 1, 0)], 3, "ab"),
    8: ([(0.75, 0, 0), (0.5, 9, 9), (0.25, 0, 0)], 2, "a"),
    9: ([(0.75, 0, 0), (0.75, 0, 0), (0.5, 4, 0), (0.0, 9, 9)], 3, "c"),
    10: ([(None, 0, 0)], 1, "a"),
    11: ([(0.6, 0, 0), (None, 9, 9)], 3, "a"),
    12: ([(None, 1, 1), (None, 2, 2)], None, ""),
}


@pytest.fixture(scope="module")
def candidates(spark):
    rows = [
        (locus, f"{locus}{name}", *row)
        for locus, (rows, *_) in LOCI.items()
        for name, row in zip("abcdef", rows)
    ]
    schema = "loci bigint, gene string, rf_score double, direct_ppi_count bigint, secondary_ppi_count bigint"
    return make_df(spark, schema, rows)


@pytest.fixture(scope="module")
def decisions(candidates):
    return select_genes(candidates.select("loci", "gene", "rf_score"), candidates)


def test_winners_and_tiers(decisions):
    expected = [
        (locus, f"{locus}{name}", tier)
        for locus, (_, tier, names) in LOCI.items()
        for name in names
    ]
    assert_same_rows(winners(decisions).select("loci", "gene", "tier"), expected)


def test_funnel_stage_counts(decisions):
    assert_same_rows(count_stages(decisions), [(1, 4, 2, 5, 2, 3)])


def test_locus_statistics(candidates, either_plan):
    stats_df = describe_loci(candidates).filter("loci IN (1, 3, 6, 7, 8, 11, 12)")
    assert_same_rows(
        stats_df.select(
            "loci",
            "avgscore_per_locus",
            "sd_per_locus",
            "iqr_per_locus",
            "avg_topgene_diff_per_locus",
        ),
        [
            (1, 0.2, None, 0.0, None),
            (3, 0.375, 0.426321, 0.6, 0.69),
            (6, 0.66, 0.313369, 0.02, 0.2),
            (7, 0.1, 0.0, 0.0, 0.0),
            (8, 0.5, 0.25, 0.25, 0.375),
            (11, 0.6, None, 0.0, None),
            (12, None, None, None, None),
        ],
        tolerance=1e-5,
    )


def test_histogram(decisions):
    bins = sorted(score_histogram(winners(decisions)).collect())
    assert {row.bin: row.gene_count for row in bins if row.gene_count} == {
        0: 2,
        3: 1,
        14: 1,
        18: 1,
        23: 1,
        25: 3,
        29: 2,
    }
    assert [row.bin_upper - row.bin_lower for row in bins] == pytest.approx(
        [0.8 / 29] * 30
    )


def test_score_on_bin_edge_falls_in_lower_bin(spark):
    scores = make_df(
        spark, "rf_score double", zip([0.0, 0.05, 0.15, 0.150000001, 0.25, 0.3, None])
    )
    expected = [
        (0, -0.05, 0.05, 2),
        (1, 0.05, 0.15, 1),
        (2, 0.15, 0.25, 2),
        (3, 0.25, 0.35, 1),
    ]
    assert_same_rows(score_histogram(scores, bins=4), expected)


def test_equal_scores_have_one_bin(spark):
    assert_same_rows(
        score_histogram(make_df(spark, "rf_score double", [(0.3,)] * 3)),
        [(0, 0.3, 0.3, 3)],
    )


def assert_exact_pools(spark, loci, multipliers):
    rows = [
        (locus, index, score)
        for locus, scores in enumerate(loci)
        for index, score in enumerate(scores)
    ]
    ranked_df = with_best_tier(
        make_df(spark, "loci bigint, gene int, rf_score double", rows).repartition(3),
        multipliers,
    )
    with_counts_df = ranked_df.selectExpr(
        "*", "0 AS direct_ppi_count", "0 AS secondary_ppi_count"
    )
    pools = {
        (k, locus): brute_force.pool(scores, k)
        for k in multipliers
        for locus, scores in enumerate(loci)
    }
    assert_same_rows(
        winners(with_selection_flags(with_counts_df, ["sd_multiplier"])).select(
            "sd_multiplier", "loci", "tier", "gene"
        ),
        [
            (*key, tier, index)
            for key, (tier, indexes) in pools.items()
            for index in indexes
        ],
    )


def test_pools_are_exact_on_score_grids(spark):
    """Use a few evenly spaced values so that many scores fall exactly on a threshold or one unit away from it."""
    rng = random.Random(0)
    grids = [(0, 1), (10**8, 10**8), (-7 * 10**8, 333_333_333), (999_999_990, 1)]
    grids += [(10**13, 10**13 + 7), (-(10**14), 5 * 10**13)]
    loci = [
        [
            (start + step * rng.randrange(4) + (rng.random() < 0.05)) / 10**9
            for _ in range(rng.randint(1, 9))
        ]
        for start, step in grids * 500
    ]
    assert_exact_pools(spark, loci, [0.0, 0.5, 1.0, 1.5, 1.645, 2.0])


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.none() | st.integers(-100, 100).map(lambda n: n / 100), min_size=1),
        min_size=50,
    )
)
def test_pools_are_exact_with_missing_and_negative_scores(spark, loci):
    assert_exact_pools(spark, loci, [1.0])


def test_tiers_are_exact_for_locus_with_millions_of_rows(spark):
    """With one score at 0.5 and the rest half 0, half 1, the standard deviation is exactly 0.5, so 1 is no outlier."""
    num_rows = 12_000_001
    scores = spark.range(num_rows).selectExpr(
        "1 AS loci", "if(id = 0, 0.5D, id % 2) AS rf_score"
    )
    assert_same_rows(
        find_contenders(scores).groupBy("best_tier").count(),
        [(2, num_rows // 2), (3, 1)],
    )


def test_large_scores_at_outlier_threshold_are_compared_exactly(spark):
    triples = [
        [(offset * 10**9 + i * step) / 10**9 for i in range(3)]
        for offset in (10**5, 5 * 10**6)
        for step in range(1, 10**9, 3_333_331)
    ]
    high_variance = [
        [-spread, epsilon, spread]
        for spread in (1e5, 7e7, 1e9)
        for epsilon in (-1e-9, 0, 1e-9)
    ]
    assert {brute_force.pool(scores)[0] for scores in triples} == {2}
    assert_exact_pools(
        spark, [*triples, *high_variance, [4e9] * 3, [2e9, 0.1, 0.2, 0.3]], [0.0, 1.0]
    )


@pytest.mark.parametrize("scores", [[1e150, 0.1], [9e9, 9e9], [-4e9, 0.0, 4e9]])
def test_scores_too_large_for_exact_comparison_raise(spark, scores):
    with pytest.raises(Exception, match="too large to be compared exactly"):
        find_contenders(
            make_df(
                spark, "loci bigint, rf_score double", [(1, score) for score in scores]
            )
        ).collect()


def test_selection_and_histogram_use_same_rounding(spark):
    scores = make_df(
        spark, "loci bigint, rf_score double", [(1, 0.5009765625), (1, 0.500976563)]
    )
    assert_same_rows(find_contenders(scores).select("best_tier"), [(3,), (3,)])
    assert_same_rows(score_histogram(scores), [(0, 0.500976563, 0.500976563, 2)])


def test_locus_without_parsable_lead_variant_has_null_region(spark):
    scored_df = make_df(
        spark,
        "loci bigint, cp_leadsnp string",
        [(1, "2:50"), (1, "?"), (2, "rs7"), (2, None), (None, "?")],
    )
    assert_same_rows(
        merge_nearby_loci(scored_df), [(1, "2", 50, 50, 50, 1), (2, *[None] * 5)]
    )


def test_invalid_rules_raise():
    with pytest.raises(ValueError, match="negative"):
        Rules(sd_multiplier=-1)
    with pytest.raises(ValueError, match="channel"):
        Rules(channels=())
