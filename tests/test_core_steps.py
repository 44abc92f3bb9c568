"""Test that later k-core iterations only process genes whose core number can still decrease."""

from itertools import combinations

from locusrank.graph import cohesion
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, settings
from tests.test_graph import make_network_df


def test_hub_is_not_recomputed_when_lower_core_neighbour_decreases(spark, monkeypatch):
    cliques = [[f"G{number}{letter}" for letter in "abc"] for number in range(40)]
    pairs = [
        pair for clique in cliques for pair in combinations(["hub", *clique], 2)
    ] + [("hub", "S"), "ST", "TU", "UV"]
    message_counts = []
    original_lower = cohesion._lower
    monkeypatch.setattr(
        cohesion,
        "_lower",
        lambda current, values: message_counts.append(values.count())
        or original_lower(current, values),
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        core_counts_df = (
            cohesion.find_core_numbers(make_network_df(spark, pairs))
            .groupBy("core_number")
            .count()
        )
    assert_same_rows(core_counts_df, [(3, 121), (1, 4)])
    assert max(message_counts[1:]) < 10
