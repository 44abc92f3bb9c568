"""Tests for the sketch-based prefilter that selects bucket entries for full vector comparison."""

import numpy as np
import pyarrow as pa
import pytest

from locusrank.llm import stable_hash
from locusrank.llm.embedding_dedup import find_near_duplicate_vectors
from locusrank.llm.workers import as_lists
from tests.llm.test_duplicates import exact_vector_groups
from tests.support import assert_same_rows

RADIUS = 44


def entries(sizes: list[int]) -> pa.RecordBatch:
    low, high = np.random.default_rng(3).integers(-(2**63), 2**63, (2, sum(sizes)))
    return pa.record_batch(
        {"bucket": np.repeat(np.arange(len(sizes)), sizes), "low": low, "high": high}
    )


@pytest.mark.parametrize(
    "sizes", [[], [1], [2, 1, 3], [31, 32, 33, 64, 65] * 6, [5, 2500, 1, 300]]
)
def test_prefilter_matches_all_pairs_comparison(sizes):
    batch = entries(sizes)
    buckets, low, high = (column.to_numpy().view(np.uint64) for column in batch.columns)
    distances = np.bitwise_count(low[:, None] ^ low) + np.bitwise_count(
        high[:, None] ^ high
    )
    expected = ((distances <= RADIUS) & (buckets[:, None] == buckets)).sum(axis=1) > 1
    assert stable_hash._has_near_neighbour(batch, RADIUS).tolist() == expected.tolist()


def test_oversized_bucket_bypasses_prefilter(monkeypatch):
    monkeypatch.setattr(stable_hash, "_LARGEST_SCREENED_BUCKET", 50)
    assert (
        stable_hash._has_near_neighbour(entries([50, 51]), 0).tolist()
        == [False] * 50 + [True] * 51
    )


def test_multi_pass_prefilter_counts_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(stable_hash, "TABLES_PER_PASS", 3)
    rng = np.random.default_rng(8)
    labels = np.zeros(300, np.int32)
    matrix = (
        np.repeat(rng.normal(size=(100, 32)), 3, axis=0)
        + rng.normal(0, 0.27, (300, 32))
    ).astype("f4")
    vectors = spark.createDataFrame(
        pa.table({"vec_id": range(300), "embedding": as_lists(matrix), "label": labels})
    )
    assert stable_hash.StableHash.planned(0.93, 0.9999, 300).tables > 3
    assert_same_rows(
        find_near_duplicate_vectors(vectors), exact_vector_groups(matrix, labels)
    )
