"""Test the state store size of the streaming counts query."""

from locusrank.sources.folder import DataFolder
from locusrank.streaming.counts import HUB_SHARDS, follow_counts
from tests.support import assert_same_rows, write_folder


def test_state_store_holds_one_row_per_link_and_marker(spark, tmp_path):
    hub, *spokes = proteins = [f"9606.P{i}" for i in range(200)]
    tables = {
        "gene_list": zip(proteins),
        "protein_aliases": zip(proteins, proteins),
        "protein_links": [(hub, spoke, *[500] * 10) for spoke in spokes],
        "scored_genes": [(1, hub, 1.0), (2, spokes[0], 0.0)],
    }
    data = DataFolder(spark, write_folder(tmp_path / "data", **tables))
    stream = follow_counts(spark, *data.paths(*tables), str(tmp_path / "output"))
    assert_same_rows(stream.result(), [(hub, 199, 0, 199), (spokes[0], 1, 1, 0)])
    num_state_rows = sum(
        operator["numRowsTotal"]
        for operator in stream.query.lastProgress["stateOperators"]
    )
    assert num_state_rows <= 2 * len(spokes) + HUB_SHARDS
