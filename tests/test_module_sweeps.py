"""Tests that each module detection iteration reads cached edges."""

from itertools import combinations

from locusrank.graph import modules
from tests.support import assert_same_rows
from tests.test_graph import make_network_df


def test_iterations_reuse_cached_edge_partitions(spark, monkeypatch):
    plans = []
    original_move_nodes = modules._move_nodes

    def move_and_record_plan(*args):
        result = original_move_nodes(*args)
        plans.append(result._jdf.queryExecution().optimizedPlan().toString())
        return result

    monkeypatch.setattr(modules, "_move_nodes", move_and_record_plan)
    assignments = modules.find_modules(
        make_network_df(spark, [*combinations("ABC", 2), *combinations("DEF", 2), "CD"])
    )
    assert_same_rows(assignments, zip("ABCDEF", "AAADDD"))
    assert plans and all("InMemoryRelation" in plan for plan in plans)
