"""Test that streams match the batch result regardless of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import datetime, timezone

import pytest

from locusrank.definitions import load_sql_definition
from locusrank.sources.folder import DataFolder
from locusrank.sources.readers import MissingColumnError
from locusrank.sources.versioned import VersionedTable
from locusrank.streaming.counts import follow_counts
from locusrank.streaming.feeds import TriggerConfig
from locusrank.streaming.revisions import follow_link_state, follow_revision_days
from locusrank.streaming.winners import follow_winners
from tests import small_study
from tests.support import assert_same_rows, connect, write_folder, write_rows

# Stream name -> (job, final output table, input tables, inputs that arrive incrementally).
STREAMS = {
    "stream_link_state": (
        follow_link_state,
        "link_state",
        ["link_revisions"],
        ["link_revisions"],
    ),
    "stream_revision_days": (
        follow_revision_days,
        "revision_days",
        ["link_revisions", "score_revisions"],
        ["link_revisions", "score_revisions"],
    ),
    "stream_network_counts": (
        follow_counts,
        "gene_counts",
        ["gene_list", "protein_aliases", "protein_links", "scored_genes"],
        ["protein_links"],
    ),
    "stream_locus_winners": (
        follow_winners,
        "locus_winners",
        ["scored_genes", "interactor_lists", "score_revisions"],
        ["score_revisions"],
    ),
}


def test_streamed_link_increments_count_of_non_endpoint_gene(spark, tmp_path):
    data = DataFolder(spark, write_folder(tmp_path / "data", **small_study.tables()))
    feed_dir = tmp_path / "links"
    feed_dir.mkdir()
    input_paths = (
        *data.paths("gene_list", "protein_aliases"),
        str(feed_dir),
        data.path("scored_genes"),
    )
    stream = follow_counts(
        spark,
        *input_paths,
        str(tmp_path / "output"),
        pace=TriggerConfig(interval="0 seconds"),
    )

    def add_link_and_get_counts(*endpoints):
        write_rows(
            tmp_path / "arriving.parquet",
            "protein_links",
            [small_study.link(*endpoints, 500, 0, 0)],
        )
        (tmp_path / "arriving.parquet").rename(feed_dir / f"{endpoints[0]}.parquet")
        stream.query.processAllAvailable()
        return tuple(stream.table.read().filter("gene = 'CCC'").first())

    try:
        assert add_link_and_get_counts("CCC", "BBB") == ("CCC", 1, 0, 0)
        assert add_link_and_get_counts("SEED1", "BBB") == ("CCC", 1, 0, 1)
    finally:
        stream.query.stop()


def test_bytes_read_per_batch_do_not_grow_with_link_history(spark, tmp_path):
    rng = random.Random(0)
    proteins = [f"9606.P{i}" for i in range(3000)]
    tables = {"gene_list": zip(proteins), "protein_aliases": zip(proteins, proteins)}
    scored_rows = [(i, gene, float(i < 30)) for i, gene in enumerate(proteins[:100])]
    data = DataFolder(
        spark, write_folder(tmp_path / "data", **tables, scored_genes=scored_rows)
    )
    feed_dir = tmp_path / "links"
    feed_dir.mkdir()
    input_paths = (
        *data.paths("gene_list", "protein_aliases"),
        str(feed_dir),
        data.path("scored_genes"),
    )
    stream = follow_counts(
        spark,
        *input_paths,
        str(tmp_path / "output"),
        pace=TriggerConfig(interval="0 seconds"),
    )
    # Compact every two versions so the counts table has the same layout for both measured batches.
    stream.table.fold_every = 2

    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    def measure_batch_bytes(num_links: int) -> int:
        rows = [(*rng.sample(proteins, 2), *[500] * 10) for _ in range(num_links)]
        write_rows(tmp_path / "arriving.parquet", "protein_links", rows)
        bytes_before = get_bytes_read()
        (tmp_path / "arriving.parquet").rename(feed_dir / f"{rng.random()}.parquet")
        stream.query.processAllAvailable()
        return get_bytes_read() - bytes_before

    try:
        _, early_bytes, _, late_bytes = map(
            measure_batch_bytes, (10_000, 250, 90_000, 250)
        )
    finally:
        stream.query.stop()
    assert 0 < late_bytes < 1.3 * early_bytes


def test_batch_rewrites_only_affected_loci_and_quarantines_invalid_revisions(
    spark, tmp_path
):
    now = datetime.now(timezone.utc)
    feed = [
        (1, 4, "CCC", None),
        (2, 4, "DDD", None),
        (3, 2, "NOMAP", 0.9),
        (4, None, "AAA", 0.1),
        (5, 3, None, 0.1),
    ]
    tables = small_study.tables(
        score_revisions=[(*revision, now, now) for revision in feed * 2]
    )
    data = DataFolder(spark, write_folder(tmp_path / "data", **tables))
    stream = follow_winners(
        spark,
        *data.paths("scored_genes", "interactor_lists", "score_revisions"),
        str(tmp_path),
    )

    assert_same_rows(
        stream.result().select("loci", "gene"), [(1, "SEED1"), (2, "NOMAP"), (3, "AAA")]
    )
    changes_df = spark.read.parquet(f"{stream.table.path}/*-changes-*")
    assert_same_rows(changes_df.select("loci").distinct(), [(2,), (4,)])
    rejected_df = VersionedTable(
        spark, str(tmp_path / "rejected_revisions"), ["revision_id"]
    ).read()
    assert_same_rows(
        rejected_df.select("revision_id", "reason"),
        [(4, "missing_locus"), (5, "missing_gene")],
    )


def test_feed_with_missing_column_raises(spark, tmp_path):
    with pytest.raises(MissingColumnError):
        follow_link_state(
            spark,
            write_rows(tmp_path / "feed.parquet", "score_revisions", []),
            str(tmp_path / "output"),
        )
