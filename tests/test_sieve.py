"""Test the Bloom filter that drops unmatched rows before a shuffle."""

import pytest
from pyspark.sql.functions import col, floor

from locusrank.operators.network import drop_unmapped_links
from locusrank.plans.sieve import BloomFilter
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    final_plan,
    make_df,
    settings,
)


def ids(df) -> set[int]:
    return set(df.toArrow()["id"].to_pylist())


@pytest.mark.parametrize(
    "most_bytes, share_passing", [(1 << 20, 0.02), (6144, 0.15), (512, 1)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, most_bytes, share_passing
):
    df = spark.range(100_000)
    bloom_filter = BloomFilter(spark.range(0, 100_000, 10), most_bytes)
    passed_ids = ids(bloom_filter.passed(df, "id"))
    rejected_ids = ids(bloom_filter.stopped(df, "id"))
    assert passed_ids >= set(range(0, 100_000, 10))
    assert rejected_ids == set(range(100_000)) - passed_ids
    assert len(passed_ids) <= 10_000 + share_passing * 90_000


def test_handles_null_keys_duplicates_narrower_types_and_column_name_collisions(spark):
    matching_rows = [(None, "a", "b"), (7, "c", "d"), (7, "c", "d")]
    df = make_df(
        spark,
        "key int, _block string, _words string",
        [*matching_rows, (8, None, None)],
    )
    bloom_filter = BloomFilter(make_df(spark, "other bigint", [(None,), (7,), (7,)]))
    assert_same_rows(bloom_filter.passed(df, "key"), matching_rows)
    assert_same_rows(bloom_filter.stopped(df, "key"), [(8, None, None)])


def test_empty_filter_rejects_all_rows(spark):
    df = spark.range(5)
    bloom_filter = BloomFilter(spark.range(0))
    assert (
        ids(bloom_filter.passed(df, "id")),
        ids(bloom_filter.stopped(df, "id")),
    ) == (set(), set(range(5)))


def test_unmapped_links_are_dropped_before_shuffle_when_mapping_is_not_broadcast(spark):
    link_id = col("id")
    endpoints = (
        floor(link_id / 100).cast("string").alias("protein1"),
        (link_id % 100).cast("string").alias("protein2"),
    )
    mapping = make_df(
        spark, "gene string, protein_id string", [(f"G{i}", str(i)) for i in range(20)]
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        links = drop_unmapped_links(
            spark.range(10_000).select("id", *endpoints), mapping
        )
        assert "Exchange hashpartitioning" not in final_plan(links)
        retained_ids = ids(links)
    assert retained_ids >= {
        100 * protein1 + protein2 for protein1 in range(20) for protein2 in range(20)
    }
    assert len(retained_ids) < 500
