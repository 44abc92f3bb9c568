"""Tests that propagation stays accurate with single-precision messages."""

import numpy as np
import pytest

from locusrank.graph.messages import Graph
from locusrank.graph.propagation import propagate_known_genes
from tests.test_graph import genes, make_network_df


def test_float32_messages_preserve_accuracy(spark, monkeypatch):
    messages, original_send = [], Graph.send
    monkeypatch.setattr(
        Graph,
        "send",
        lambda graph, values: messages.extend(values.collect())
        or original_send(graph, values),
    )
    proximities = propagate_known_genes(
        make_network_df(spark, ["KA", "AB"]), genes(spark, "K")
    ).select("gene", "proximity")
    assert dict(proximities.collect()) == pytest.approx(
        {"K": 7 / 12, "A": 1 / 3, "B": 1 / 12}, rel=1e-9
    )
    assert messages and all(float(np.float32(value)) == value for _, value in messages)
