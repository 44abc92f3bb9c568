"""Tests that the link funnel's task size stays bounded as the number of links grows."""

from locusrank.audits.coverage import count_link_stages
from locusrank.plans import tasks
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    final_plan,
    make_df,
    settings,
)


def test_pair_and_endpoint_partitions_scale_with_row_count(spark, monkeypatch):
    rows = (
        [("hub", f"P{i}") for i in range(200)]
        + [("P0", "hub", *[500] * 10)] * 99
        + [("X", "Y")]
    )
    mapping = make_df(
        spark,
        "gene string, protein_id string",
        [("A", "hub"), ("B", "hub"), ("C", "P0"), ("D", "P1")],
    )
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 30)
    with settings(spark, LARGE_DATA_SETTINGS):
        stages = count_link_stages(make_df(spark, "protein_links", rows), mapping).drop(
            "stage_name"
        )
        plan = final_plan(stages)
        partition_counts = [tasks.task_count(spark, size) for size in (300, 600)]
        assert_same_rows(
            stages,
            [
                (1, 300, 201, 203),
                (2, 299, 200, 201),
                (3, 101, 2, 3),
                (4, 99, 1, 2),
                (5, 99, 1, 2),
            ],
        )
    assert all(f", {count}), REPARTITION_BY_NUM" in plan for count in partition_counts)
