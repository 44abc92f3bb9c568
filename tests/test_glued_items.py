"""Test that computing the items of short concatenated lists requires a single shuffle."""

from locusrank.operators.text_lists import glued_items
from tests.support import final_plan, make_df


def test_short_lists_are_shuffled_once(spark):
    mapping_df = make_df(
        spark,
        "gene string, protein_id string",
        [("A", "P1"), ("LMNA", "P2"), ("B", "P3"), ("C", "P4")],
    )
    links_df = make_df(
        spark,
        "protein_links",
        [("P1", other, *[500] * 10) for other in ("P2", "P3", "P4")],
    )
    items_df = glued_items(links_df, mapping_df)
    assert [
        row.neighbour
        for row in items_df.filter("gene = 'A'").orderBy("position").collect()
    ] == ["NA,LM B", "C"]
    assert final_plan(items_df).count("Exchange") == 1
