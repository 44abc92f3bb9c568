"""Test file readers and writers. The malformed lines in these tests are synthetic."""

import csv
import gzip

import pytest
from pyspark.sql.functions import lit, map_from_entries, right

from locusrank.sources import deliveries, readers, writers
from locusrank.sources.readers import MissingColumnError
from locusrank.sources.schemas import ANNOTATIONS
from locusrank.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    make_df,
    read_text,
    settings,
    write_rows,
    write_text,
)


@pytest.mark.parametrize("delimiter", [" ", "\t", ","])
def test_link_columns_are_resolved_by_position_and_header(spark, tmp_path, delimiter):
    lines = [
        "\ufeffa b DATABASE extra experiments coexpression",
        "9606.1 9606.2 900 007 NA 5",
    ]
    links = readers.read_links(
        spark,
        write_text(
            tmp_path / "links.txt", *(line.replace(" ", delimiter) for line in lines)
        ),
    )
    assert links.first().asDict() == dict(
        protein1="9606.1",
        protein2="9606.2",
        database=900,
        extra="007",
        experiments=None,
        coexpression=5,
    )


def test_reads_gzipped_text(spark, tmp_path):
    (tmp_path / "genes.txt.gz").write_bytes(gzip.compress(b"Gene\nA B\nNA\nC,D\n"))
    assert_same_rows(
        readers.read_gene_list(spark, str(tmp_path / "genes.txt.gz")),
        [("A B",), (None,), ("C,D",)],
    )


def test_score_defaults_to_fourth_column_unless_specified(spark, tmp_path):
    header = ",".join(
        ["Gene", "loci", "Training_Score", "model v1.2", "RF_Score", *ANNOTATIONS]
    )
    path = write_text(
        tmp_path / "scored.csv",
        header,
        '"A, ""x""",7,1,0.25,0.5' + ",NA" * len(ANNOTATIONS),
    )
    assert_same_rows(
        readers.read_scored_genes(spark, path).select("gene", "loci", "rf_score"),
        [('A, "x"', 7, 0.25)],
    )
    assert (
        readers.read_scored_genes(spark, path, score_column="RF_Score").first().rf_score
        == 0.5
    )


def test_score_parsing_accepts_common_float_formats_and_rejects_invalid_values(
    spark, tmp_path
):
    def parse_scores(file_name, *values):
        path = write_text(tmp_path / file_name, "score", *values)
        return [
            str(row.score)
            for row in readers.read_table(spark, path, {"score": "double"}).collect()
        ]

    assert (
        parse_scores("good.txt", "nan", "NaN", "-inf", "Inf", "1e-08", "NA")
        == "nan nan -inf inf 1e-08 None".split()
    )
    with pytest.raises(Exception, match="score must be double, but holds n/a"):
        parse_scores("bad.txt", "n/a")


def test_missing_column_raises_before_reading_rows(spark, tmp_path):
    with pytest.raises(MissingColumnError, match="lacks experiments"):
        readers.read_links(
            spark, write_text(tmp_path / "links.txt", "a b coexpression database")
        )
    with pytest.raises(MissingColumnError, match="lacks alias, protein_id"):
        readers.read_aliases(
            spark, write_rows(tmp_path / "genes.parquet", "gene_list", [("A",)])
        )
    with pytest.raises(MissingColumnError, match="no header"):
        readers.read_gene_list(spark, write_text(tmp_path / "empty.txt"))


def test_malformed_value_or_header_mismatch_raises(spark, tmp_path):
    header = "a b coexpression experiments database"
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        readers.read_links(
            spark, write_text(tmp_path / "links.txt", header, "x y 1 junk 3")
        ).collect()
    write_text(tmp_path / "folder/1.txt", header, "x y 1 2 3")
    write_text(
        tmp_path / "folder/2.txt", "a b database experiments coexpression", "x y 3 2 1"
    )
    with pytest.raises(Exception, match="header does not conform"):
        readers.read_links(spark, str(tmp_path / "folder")).collect()


def test_interactor_lists_round_trip_without_quoting(spark, tmp_path):
    rows = [
        ("PAD ", ' A"B, C\\D,E '),
        ("#1", None),
        ("HUB", ", ".join(f"G{i}" for i in range(300_000))),
    ]
    writers.write_interactor_lists(
        make_df(spark, "interactor_lists", rows), str(tmp_path)
    )
    assert read_text(tmp_path)[:3] == [
        "Gene\tinteractors",
        'PAD \t A"B, C\\D,E ',
        "#1\t",
    ]
    assert_same_rows(readers.read_interactor_lists(spark, str(tmp_path)), rows)


def test_writing_gene_symbol_containing_tab_raises(spark, tmp_path):
    with pytest.raises(Exception, match="gene 'A' or a neighbour has a tab"):
        writers.write_interactor_lists(
            make_df(spark, "interactor_lists", [("A", "B\tC")]), str(tmp_path)
        )


@pytest.mark.parametrize("heading", ["protein_id", "STRING_id"])
def test_read_aliases_accepts_either_id_column_name(spark, tmp_path, heading):
    aliases = readers.read_aliases(
        spark, write_text(tmp_path / "aliases.tsv", f"{heading}\talias", "9606.1\tA")
    )
    assert_same_rows(aliases.select("alias", "protein_id"), [("A", "9606.1")])


def test_write_csv_preserves_whitespace_and_quotes(spark, tmp_path):
    writers.write_csv(
        make_df(spark, "a string, b double", [(' x, "y" ', None)]), str(tmp_path)
    )
    assert list(csv.reader(read_text(tmp_path))) == [["a", "b"], [' x, "y" ', "NA"]]


@pytest.mark.parametrize(
    "name", ["thesis.docx", "partners.txt", "p", "nested/part-0.csv"]
)
def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, name):
    unrelated_file = write_text(tmp_path / name, "keep me")
    for path in (str(tmp_path), unrelated_file):
        with pytest.raises(FileExistsError):
            writers.write_table(spark.range(1), path)
    assert (tmp_path / name).exists()


def test_partition_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    write_text(tmp_path / "id=0/notes.txt", "keep me")
    with pytest.raises(FileExistsError):
        writers.write_csv_partitions(
            spark.range(1).withColumn("value", lit(1)), str(tmp_path), "id"
        )


def test_line_numbers_are_consecutive_across_splits(spark, tmp_path):
    files = {
        "a.txt": [f"line {i}\r" if i % 7 else "" for i in range(900)],
        "day 2/b.txt": ["x", "y"],
    }
    for name, lines in files.items():
        write_text(tmp_path / name, *lines)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines_df = deliveries.read_lines(spark, str(tmp_path))
    expected = [
        (name[-5:], *numbered)
        for name, lines in files.items()
        for numbered in enumerate(lines, start=1)
    ]
    assert_same_rows(lines_df.withColumn("file_id", right("file_id", lit(5))), expected)


def test_annotations_are_aligned_to_schema_and_extra_columns_preserved(spark):
    lines = [
        (1, 1, "Gene,minTRAIT,loci,prediction,Training_Score,Batch"),
        (1, 2, 'A," SBP ",1,0.5,NA,"b ""7"""'),
        (2, 1, "loci\tGene\tTraining_Score\tscore\tmin_pvalue"),
        (2, 2, "2\tB\t1\t5e-1\t1e-300\r"),
        (2, 3, "2\tB\t1\t#VALUE!\t0\r"),
    ]
    parsed_df = deliveries.parse_scored_lines(make_df(spark, "scored_lines", lines))
    valid_df = deliveries.get_valid_records(parsed_df).select(
        "loci", "mintrait", "min_pvalue", map_from_entries("extra_columns")
    )
    assert_same_rows(
        valid_df, [(1, "SBP", None, {"batch": 'b "7"'}), (2, None, 1e-300, {})]
    )
    assert_same_rows(deliveries.rejected(parsed_df), [(*lines[-1], "bad_number")])


def test_parses_very_long_quoted_field(spark):
    lines = [
        (1, 1, "loci,Gene,Training_Score,score,CPs"),
        (1, 2, '1,A,1,0.5,"' + '1:""2"", ' * 100_000 + '"'),
    ]
    row = deliveries.parse_scored_lines(make_df(spark, "scored_lines", lines)).first()
    assert (row.status, row.cps) == ("ok", ('1:"2", ' * 100_000).strip())


def test_versioned_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    def make_kv_df(*pairs):
        return make_df(spark, "k int, v int", pairs)

    table = VersionedTable(spark, str(tmp_path), ["k"], fold_every=3)
    table.create(make_kv_df((1, 0), (1, 0), (2, 0), (None, 0)))
    table.upsert(make_kv_df((1, 1), (3, 1), (3, 2)))
    table.upsert(make_kv_df((2, 2)), deleted=make_kv_df((None,), (2,), (3,)))
    table.upsert(make_kv_df((9, 9)), version=2)
    table.upsert(make_kv_df((None, 3)))
    assert_same_rows(table.read(1), [(1, 1), (2, 0), (3, 1), (3, 2), (None, 0)])
    assert_same_rows(table.read(2), [(1, 1), (2, 2)])
    assert_same_rows(table.read(), [(1, 1), (2, 2), (None, 3)])
    assert all("3-snapshot" in path for path in table.read().inputFiles())


def test_small_changes_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"], fold_every=3)
    table.create(spark.range(20_000).withColumn("v", lit(0)))
    for value in range(1, 6):
        table.upsert(
            spark.range(value, 7).withColumn("v", lit(value)), deleted=spark.range(1)
        )
    assert (
        len(list(tmp_path.glob("*-snapshot-*"))) == 1 and table.read().count() == 19_999
    )
    assert_same_rows(
        table.read().filter("id < 8"),
        [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5), (7, 0)],
    )


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["id"])
    table.create(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(20).filter("id < 19 OR raise_error('stopped') IS NULL")
        )
    assert_same_rows(table.read(), [(0,), (1,)])
    table.upsert(spark.range(3))
    assert table.read().count() == 3
