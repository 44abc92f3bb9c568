import csv

import pytest

from locusrank import cli
from locusrank.sources.schemas import ANNOTATIONS
from locusrank.sources.versioned import VersionedTable
from tests import small_study
from tests.support import read_text, write_folder, write_text


@pytest.fixture
def text_inputs(tmp_path):
    def write_input(name, delimiter, header, rows):
        lines = (
            delimiter.join("NA" if value is None else str(value) for value in row)
            for row in [header, *rows]
        )
        return f"--{name}={write_text(tmp_path / f'{name}.txt', *lines)}"

    tables = small_study.tables()
    links = tables["protein_links"]
    null_annotations = (None,) * len(ANNOTATIONS)
    scored_header = ["loci", "Gene", "Training_Score", "prediction", *ANNOTATIONS]
    return [
        write_input("gene-list", "\t", ["Gene"], tables["gene_list"]),
        write_input(
            "aliases", "\t", ["alias", "protein_id"], tables["protein_aliases"]
        ),
        write_input("links", " ", links[0], [row.values() for row in links]),
        write_input(
            "scored",
            "\t",
            scored_header,
            [row + null_annotations for row in small_study.SCORED_GENES],
        ),
    ]


def test_build_lists_and_select_produce_report_from_text_files(
    spark, text_inputs, tmp_path
):
    *network_args, scored_arg = text_inputs
    output = tmp_path / "output"
    cli.main(["build-lists", *network_args, f"--output={output}", "--min-strength=100"])
    cli.main(
        [
            "select",
            scored_arg,
            f"--lists={output}/interactors",
            f"--output={output}",
            "--outputs",
            "report",
        ]
    )
    assert [line.split(",")[1] for line in read_text(output / "report")] == [
        "Gene",
        "SEED1",
        "SEED2",
        "AAA",
        "CCC",
    ]


def test_score_column_known_label_and_headers_are_configurable(spark, tmp_path):
    scored = [(1, "CCC", 0.5, 0.9), (1, "AAA", 0.1, 0.2), (2, "SEED2", 0.5, None)]
    rows = [
        dict(
            zip(["loci", "gene", "training_score", "rf_score"], row),
            gprior_score=1 - row[2],
        )
        for row in scored
    ]
    data_dir = write_folder(tmp_path / "data", **small_study.tables(scored_genes=rows))
    input_args = [
        f"--scored={data_dir}/scored_genes.parquet",
        f"--lists={data_dir}/interactor_lists.parquet",
    ]
    options = [
        "--score-column=GPrior_Score",
        "--known-label=0.5",
        "--archive-headings",
        "--outputs",
        "report",
    ]
    cli.main(["select", *input_args, f"--output={tmp_path}", *options])
    first_row = next(csv.DictReader(read_text(tmp_path / "report")))
    assert (
        first_row["Gene"],
        first_row["direct_PPI_count"],
        first_row["AvgScore_Per_Locus"],
    ) == ("AAA", "1", "0.7")


def test_missing_column_is_reported_without_traceback(
    spark, text_inputs, tmp_path, capsys
):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [
                "build-lists",
                *text_inputs[:3],
                f"--output={tmp_path}/output",
                "--channels",
                "fusion",
            ]
        )
    assert exc_info.value.code == 1 and "lacks fusion" in capsys.readouterr().err


def test_query_command_writes_parquet(spark, tmp_path):
    data_dir = write_folder(tmp_path / "data", **small_study.tables())
    cli.main(
        ["query", "map_gene_identifiers", f"--data={data_dir}", f"--output={tmp_path}"]
    )
    assert spark.read.parquet(str(tmp_path / "map_gene_identifiers")).count() == len(
        small_study.GENES
    )


def test_streaming_command_awaits_termination(spark, data_root, tmp_path):
    revisions_path = data_root / "sf0.001" / "link_revisions.parquet"
    cli.main(
        [
            "follow-link-state",
            f"--link-revisions={revisions_path}",
            f"--output={tmp_path}",
        ]
    )
    assert (
        VersionedTable(spark, str(tmp_path / "link_state"), ["protein1", "protein2"])
        .read()
        .count()
        > 0
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    assert "--output" in capsys.readouterr().out
