"""Test that multi-source graph searches combine their messages into shared rows."""

from locusrank.graph.messages import Graph
from locusrank.graph.paths import estimate_betweenness
from locusrank.plans.groups import MAX_GROUP_ROWS
from tests.support import assert_same_rows, settings
from tests.test_graph import genes, make_network_df


def test_each_gene_sends_one_message_for_all_sources(spark, monkeypatch):
    spokes = [f"G{i}" for i in range(300)]
    message_counts = []
    send = Graph.send
    network = make_network_df(spark, [("hub", spoke) for spoke in spokes])
    monkeypatch.setattr(
        Graph,
        "send",
        lambda graph, values: message_counts.append(values.count())
        or send(graph, values),
    )
    with settings(spark, {MAX_GROUP_ROWS: "200"}):
        betweenness_df = estimate_betweenness(
            network, genes(spark, spokes[:130])
        ).select("gene", "betweenness")
    assert_same_rows(
        betweenness_df, [("hub", 130 * 129 / 2), *((spoke, 0.0) for spoke in spokes)]
    )
    assert 0 < max(message_counts) <= len(spokes)
