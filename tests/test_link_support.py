"""Tests that task size stays bounded when links are merged by protein pair."""

from locusrank.learning.models import classify_links
from locusrank.plans import tasks
from tests.support import assert_same_rows, make_df


def test_pairs_are_merged_in_tasks_of_bounded_size(spark, monkeypatch):
    rows = [("hub", f"P{i}", *[500 * (i % 2)] * 13) for i in range(200)]
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 50)
    pairs = classify_links(make_df(spark, "protein_links", rows * 2))
    assert_same_rows(
        pairs.select("protein_a", "supported"),
        [(f"P{i}", i % 2 == 1) for i in range(200)],
    )
    assert (
        max(spark.read.parquet(part_file).count() for part_file in pairs.inputFiles())
        <= 50
    )
