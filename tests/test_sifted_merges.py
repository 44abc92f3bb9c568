"""Test that links without revisions bypass the joins in a merge."""

from datetime import datetime, timezone

from locusrank.jobs.revisions import merge_links
from locusrank.operators import revisions
from locusrank.plans.joins import lookup
from locusrank.sources import versioned
from tests.support import assert_same_rows, write_rows


def test_merge_joins_only_links_that_may_have_revisions(spark, tmp_path, monkeypatch):
    now = datetime.now(timezone.utc)
    join_sizes = []
    pairs = [("hub", f"P{i}") for i in range(1000)]
    links_path = write_rows(
        tmp_path / "links.parquet", "protein_links", pairs + pairs[-1:]
    )
    feed = [
        (1, *pairs[0], 0, 0, 0, True, now, now),
        (2, "hub", "new", 500, 0, 0, False, now, now),
    ]
    for module in (revisions, versioned):
        monkeypatch.setattr(
            module,
            "lookup",
            lambda df, *args: join_sizes.append(df.count()) or lookup(df, *args),
        )
    merged_df = merge_links(
        spark,
        links_path,
        write_rows(tmp_path / "feed.parquet", "link_revisions", feed),
        str(tmp_path),
    )
    assert_same_rows(
        merged_df.select("protein1", "protein2"),
        [*pairs[1:], pairs[-1], ("hub", "new")],
    )
    assert max(join_sizes) < 50
