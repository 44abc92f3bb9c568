"""Test the graph algorithms on pathological topologies."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, explode, lit, xxhash64

from locusrank.functions.chance import hypergeometric_tail, rotated, shuffled
from locusrank.graph import cohesion, connectivity, modules, neighbourhoods, paths
from locusrank.plans.scratch import materialize
from tests import brute_force
from tests.support import assert_same_rows, make_df


def symmetrize_edges(strengths):
    return {
        edge: strength
        for pair, strength in strengths.items()
        for edge in (pair, pair[::-1])
    }


def make_network_df(spark, pairs):
    strengths = symmetrize_edges(
        pairs if isinstance(pairs, dict) else dict.fromkeys(pairs, 500)
    )
    rows = [(*pair, strength) for pair, strength in strengths.items()]
    return materialize(
        make_df(spark, "gene string, neighbour string, strength int", rows)
    )


def genes(spark, names):
    return make_df(spark, "gene string", zip(names))


def test_contraction_handles_long_chain_of_increasing_strength(spark):
    names = [f"G{number:04d}" for number in range(800)]
    network_df = make_network_df(
        spark, {pair: 150 + index for index, pair in enumerate(zip(names, names[1:]))}
    )
    known_df = genes(spark, [names[400]])
    strengths_df = connectivity.find_strongest_paths(network_df, known_df).select(
        "gene", "path_strength"
    )
    assert_same_rows(
        strengths_df,
        [
            (name, 150 + min(index, 400))
            for index, name in enumerate(names)
            if index != 400
        ],
    )
    components_df = connectivity.label_components(
        genes(spark, [*names, "Z"]), network_df, known_df
    )
    assert_same_rows(
        components_df, [*((name, "G0000", 800, 1) for name in names), ("Z", "Z", 1, 0)]
    )


def test_strongest_paths_on_sparse_network_with_many_ties(spark):
    rng = random.Random(1)
    strengths = symmetrize_edges(
        {
            (f"G{rng.randrange(900)}", f"G{rng.randrange(900)}"): rng.randint(1, 4)
            for _ in range(800)
        }
    )
    known_genes = {f"G{number}" for number in range(6)}
    expected_strengths = brute_force.path_strengths(strengths, known_genes)
    paths_df = connectivity.find_strongest_paths(
        make_network_df(spark, strengths), genes(spark, known_genes)
    )
    expected = {
        (gene, expected_strengths.get(gene))
        for gene, _ in strengths
        if gene not in known_genes
    }
    assert_same_rows(paths_df.drop("direct_strength"), expected)


def test_core_numbers_when_most_genes_converge_early(spark, either_plan):
    ring = [(f"R{number}", f"R{(number + 1) % 300}") for number in range(300)]
    network_df = make_network_df(
        spark,
        [*ring, *combinations("ABCD", 2), ("A", "R0"), "AS", "ST", "TU", "UV", "UW"],
    )
    cores_df = cohesion.find_core_numbers(network_df).select("gene", "core_number")
    assert_same_rows(
        cores_df,
        [*((gene, 2) for gene, _ in ring), *zip("ABCDSTUVW", [3] * 4 + [1] * 5)],
    )


def test_betweenness_is_split_across_tied_shortest_paths(spark):
    network_df = make_network_df(spark, ["KA", "KB", "AC", "BC", "CL", "LM", "CX"])
    betweenness_df = paths.estimate_betweenness(network_df, genes(spark, "KLM")).select(
        "gene", "betweenness"
    )
    assert_same_rows(
        betweenness_df, dict(K=0.0, A=1.0, B=1.0, C=2.0, L=1.0, M=0.0, X=0.0).items()
    )


def test_sources_are_sampled_per_component(spark):
    network_df = make_network_df(
        spark,
        [
            (f"{prefix}{number}", f"B{number}")
            for number in range(200)
            for prefix in "KL"
        ],
    )
    known_df = genes(
        spark, [f"{prefix}{number}" for number in range(200) for prefix in "KL"]
    )
    bridges_df = paths.estimate_betweenness(network_df, known_df, batch=2).filter(
        "NOT known"
    )
    assert_same_rows(
        bridges_df.select("betweenness", "standard_error", "sources"),
        [(1.0, 0.0, 2)] * 200,
    )


def test_sources_are_added_until_error_is_within_tolerance(spark):
    rng = random.Random(2)
    neighbours = defaultdict(set)
    pairs = [
        (f"G{number}", f"G{rng.randrange(number)}")
        for number in range(1, 300)
        for _ in range(3)
    ]
    for gene, neighbour in symmetrize_edges(dict.fromkeys(pairs)):
        neighbours[gene].add(neighbour)
    exact = brute_force.betweenness(neighbours, neighbours)
    rows = paths.estimate_betweenness(
        make_network_df(spark, pairs), genes(spark, neighbours), 0.07, batch=50
    ).collect()
    assert 50 < rows[0].sources < 300
    total_standard_error = sum(row.standard_error for row in rows)
    assert (
        sum(abs(row.betweenness - exact[row.gene]) for row in rows)
        < total_standard_error
    )
    assert total_standard_error <= 0.07 * sum(row.betweenness for row in rows)


def test_triangle_counts_and_similar_pairs_handle_high_degree_hubs(spark):
    """Enumerating all pairs of either hub's 30,000 neighbours would produce 450 million rows."""
    spokes = [f"G{number}" for number in range(30_000)]
    network_df = make_network_df(
        spark,
        [
            *((hub, spoke) for hub in "XY" for spoke in spokes),
            *zip(spokes[::2], spokes[1::2]),
        ],
    )
    triangles_df = (
        cohesion.count_triangles(network_df).groupBy("degree", "triangles").count()
    )
    assert_same_rows(triangles_df, [(30_000, 15_000, 2), (3, 2, 30_000)])
    assert_same_rows(
        neighbourhoods.find_similar_pairs(network_df), [("X", "Y", 30_000, 1.0)]
    )


def test_detects_planted_modules_connected_by_hub(spark):
    cliques = [[f"{letter}{number}" for number in range(7)] for letter in "ABCDEF"]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)]
    pairs += [("hub", gene) for clique in cliques for gene in clique[:3]]
    modules_df = modules.find_modules(
        make_network_df(spark, [*pairs, ("self", "self")])
    ).filter("gene != 'hub'")
    assert_same_rows(
        modules_df,
        [
            *((gene, clique[0]) for clique in cliques for gene in clique),
            ("self", "self"),
        ],
    )


def test_hypergeometric_tail_is_accurate_for_large_populations_and_extreme_tails(spark):
    cases = [(1, 1, 1, 1), (3, 5, 9, 10), (0, 4, 0, 9)]
    cases += [(2, 7, 10**8, 10**10), (140, 150, 900, 30_000), (420, 8000, 1400, 24_000)]
    cases_df = make_df(
        spark, "hits bigint, draws bigint, marked bigint, population bigint", cases
    )
    tails_df = cases_df.withColumn(
        "tail", hypergeometric_tail(*map(col, cases_df.columns))
    )
    assert_same_rows(
        tails_df,
        [(*case, brute_force.hypergeometric_tail(*case)) for case in cases],
        tolerance=1e-12,
    )


@pytest.mark.parametrize(
    ("turns", "permutation"), [(1, rotated), (2, shuffled), (3, shuffled), (4, rotated)]
)
def test_subsets_are_sampled_uniformly(spark, turns, permutation):
    position = permutation(col("turn"), lit(5), xxhash64("id"))
    samples_df = (
        spark.range(6000)
        .withColumn("turn", explode(lit(list(range(turns)))))
        .select("id", position)
    )
    subsets = defaultdict(set)
    for sample_id, sampled_position in samples_df.collect():
        subsets[sample_id].add(sampled_position)
    subset_counts = Counter(tuple(sorted(subset)) for subset in subsets.values())
    assert sorted(subset_counts) == list(combinations(range(5), turns))
    assert list(subset_counts.values()) == pytest.approx(
        [6000 / len(subset_counts)] * len(subset_counts), rel=0.15
    )
