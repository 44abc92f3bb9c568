"""Tests for aggregating key counts across blocks, using collections.Counter as the reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from locusrank.llm import tallies


@pytest.mark.parametrize("shards", [1, 7, 100_000])
def test_each_block_receives_global_counts_for_its_keys(spark, shards):
    rng = np.random.default_rng(shards)
    expected = Counter()
    key_pool = rng.integers(1, 2**64 - 1, 300, np.uint64)
    shared_keys = np.array([2**64 - 1, 0], np.uint64)
    blocks = [
        np.concatenate([shared_keys, rng.choice(key_pool, size, replace=False)])
        for size in (0, 1, 150, 300)
    ]
    requests = []
    for block_id, keys in enumerate([*blocks, key_pool[:0]]):
        counts = rng.choice([0, 1, 70_000], len(keys))
        expected.update(dict(zip(keys.tolist(), counts.tolist())))
        requests.append(
            tallies.build_count_requests(pa.scalar(block_id), keys, counts, shards)
        )
    assert max(map(len, requests)) <= shards

    responses = tallies.aggregate_count_requests(
        spark.createDataFrame(pa.Table.from_batches(requests).combine_chunks())
    ).toArrow()
    (responses,) = responses.combine_chunks().to_batches()
    for block_id, keys in enumerate(blocks):
        block_responses = responses.filter(pc.equal(responses["block"], block_id))
        assert tallies.unpack_totals(keys, block_responses).tolist() == [
            expected[key] for key in keys.tolist()
        ]
    assert pc.sum(responses["seen"]).as_py() == expected.total()
    assert pc.sum(responses["distinct"]).as_py() == len(+expected)
