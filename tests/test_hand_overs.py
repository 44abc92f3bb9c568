"""Test jobs that use external file formats: custom study schemas, graph viewer exports and historical deliveries."""

import csv
from dataclasses import replace

import pytest

from locusrank import AS_WRITTEN, Rules, cli
from locusrank.analysis import joint_choice
from locusrank.jobs.lists import build_lists
from locusrank.jobs.network_export import export_network
from locusrank.jobs.new_study import select_jointly
from locusrank.jobs.replay import replay_deliveries
from locusrank.operators.mapping import map_identifiers
from locusrank.rules import RulesError
from locusrank.sources.folder import DataFolder
from locusrank.sources.readers import MissingColumnError, read_candidates
from tests import brute_force, small_study
from tests.support import (
    assert_same_rows,
    make_df,
    read_text,
    write_folder,
    write_rows,
    write_text,
)

NETWORK_INPUTS = ("gene_list", "protein_aliases", "protein_links")
CUSTOM_COLUMN_RULES = Rules(
    locus_column="Region", gene_column="Symbol", score_column="P"
)
UNSORTED_PAIRS = [
    ("AAA", "DDD"),
    ("AAA", "BBB"),
    ("BBB", "SEED1"),
    ("BBB", "DDD"),
    ("BBB", "CCC"),
]


@pytest.fixture
def data(spark, tmp_path):
    return DataFolder(spark, write_folder(tmp_path / "data", **small_study.tables()))


def write_link_file(path, pairs, delimiter=" "):
    rows = [small_study.link(*pair, 1, 0, 0) for pair in pairs]
    header = small_study.link("AAA", "AAA", 0, 0, 0)
    return write_text(
        path,
        delimiter.join(header),
        *(delimiter.join(map(str, row.values())) for row in rows),
    )


def test_new_study_requires_only_three_configurable_columns(spark, data, tmp_path):
    rows = [
        "0.5,LONE,9,x",
        "0.5,SEED2,9,x",
        "0.5,CCC,9,x",
        "0.9,AAA,2,x",
        "0.5,DDD,5,x",
        "0.5,CCC,5,x",
        "0.9,BBB,NA,x",
    ]
    paths = *data.paths(*NETWORK_INPUTS), write_text(
        tmp_path / "new.csv", "P,Symbol,Region,gene", *rows
    )
    select_jointly(spark, *paths, str(tmp_path), CUSTOM_COLUMN_RULES)
    expected = [
        "loci,tier,option_count,gene,support",
        "2,1,1,AAA,1",
        "5,3,2,CCC,0",
        "9,3,3,SEED2,1",
    ]
    assert read_text(tmp_path / "chosen_genes") == expected
    for setting, name in (
        ("locus_column", "loci"),
        ("gene_column", "gene"),
        ("score_column", "rf_score"),
    ):
        with pytest.raises(MissingColumnError, match=f"lacks {name};"):
            select_jointly(
                spark,
                *paths,
                str(tmp_path),
                replace(CUSTOM_COLUMN_RULES, **{setting: "absent"}),
            )


def test_joint_selection_converges_quickly_with_many_competing_loci(spark, monkeypatch):
    # Every locus can gain support by selecting the hub, but only from loci that do not also select it.
    options = {locus: [f"G{locus}", "HUB"] for locus in range(300)}
    neighbours = {gene: {"HUB"} for gene, _ in options.values()}
    neighbours["HUB"] = set(neighbours)
    rows = [
        (locus, 3, gene, 0.5 - rank / 10, 2)
        for locus, genes in options.items()
        for rank, gene in enumerate(genes)
    ]
    ranked_df = make_df(
        spark,
        "loci bigint, tier int, gene string, rf_score double, option_count bigint",
        rows,
    )
    network_df = make_df(
        spark,
        "gene string, neighbour string",
        [(a, b) for a in neighbours for b in neighbours[a]],
    )

    iterations = []
    original_switched = joint_choice._switched
    monkeypatch.setattr(
        joint_choice,
        "_switched",
        lambda *args: iterations.append(1) or original_switched(*args),
    )
    brute_force.check_joint_choice(
        options,
        neighbours,
        joint_choice.select_genes_jointly(ranked_df, network_df).collect(),
    )
    assert len(iterations) < 20


def test_report_supports_renamed_and_missing_columns(spark, data, tmp_path):
    rows = (
        ",".join("NA" if value is None else str(value) for value in (*row, "mine"))
        for row in small_study.SCORED_GENES
    )
    scored_path = write_text(
        tmp_path / "scored.csv", "Region,Symbol,Label,P,Study", *rows
    )
    column_args = "--locus-column=Region --gene-column=Symbol --renamed-columns training_score=Label source=Study".split()
    path_args = [
        f"--scored={scored_path}",
        f"--lists={data.path('interactor_lists')}",
        f"--output={tmp_path}",
    ]
    cli.main(
        [
            "select",
            *path_args,
            *column_args,
            "--optional-annotations",
            "--outputs",
            "report",
        ]
    )
    report = list(csv.DictReader(read_text(tmp_path / "report")))
    assert [
        (int(row["Loci"]), row["Gene"]) for row in report
    ] == small_study.EXPECTED_SELECTED_GENES
    assert {(row["source"], row["gtex_signif_sexbias"]) for row in report} == {
        ("mine", "NA")
    }
    with pytest.raises(MissingColumnError, match="gtex_signif_sexbias"):
        read_candidates(spark, scored_path, CUSTOM_COLUMN_RULES)
    with pytest.raises(RulesError, match="sauce"):
        read_candidates(
            spark, scored_path, Rules(renamed_columns=(("sauce", "Study"),))
        )


def test_unmapped_genes_can_be_kept(data):
    mapping_df = map_identifiers(data.genes, data.aliases, keep_unmapped=True)
    assert_same_rows(
        mapping_df,
        [
            ("NOMAP", None, 0),
            *((gene, small_study.PROTEIN[gene], 1) for gene in small_study.GENES),
        ],
    )


def test_exported_network_has_unique_nodes_and_edges(spark, data, tmp_path):
    rows = [
        (1, "SEED1", 1.0, 0.9),
        (None, "SEED1"),
        (2, "SEED2", 1.0, 0.1),
        (2, "NOMAP", None, 0.3),
        (3, "LONE"),
    ]
    scored_path = write_rows(tmp_path / "scored.parquet", "scored_genes", rows)
    export_network(spark, *data.paths(*NETWORK_INPUTS), scored_path, str(tmp_path))
    header, *nodes = read_text(tmp_path / "nodes")
    assert header == "gene,role,protein_id,loci_won"
    assert sorted(nodes) == [
        *("AAA,bridge,9606.P3,0", "LONE,winner,9606.P7,1", "NOMAP,winner,NA,1"),
        *("SEED1,known_winner,9606.P1,2", "SEED2,known,9606.P2,0"),
    ]
    assert sorted(read_text(tmp_path / "edges")) == [
        "AAA,SEED1,400",
        "AAA,SEED2,200",
        "gene,neighbour,strength",
    ]


@pytest.mark.parametrize("as_text", [True, False])
def test_legacy_lists_can_preserve_link_file_order(spark, data, tmp_path, as_text):
    rows = [small_study.link(*pair, 1, 0, 0) for pair in UNSORTED_PAIRS]
    links_path = write_link_file(tmp_path / "links.txt", UNSORTED_PAIRS)
    links_path = (
        links_path
        if as_text
        else write_rows(tmp_path / "links.parquet", "protein_links", rows)
    )
    paths = (
        *data.paths("gene_list", "protein_aliases"),
        links_path,
        str(tmp_path / "output"),
    )
    lists = dict(
        build_lists(spark, *paths, replace(AS_WRITTEN, file_order=True)).collect()
    )
    assert (lists["AAA"], lists["BBB"]) == ("NA,DDD, BBB", "AAA,SEED1, DDD, CCC")


def test_replayed_lists_are_partitioned_by_delivery(spark, data, tmp_path):
    write_link_file(tmp_path / "links" / "march.txt", UNSORTED_PAIRS)
    write_link_file(tmp_path / "links" / "april.csv", [("AAA", "BBB")], ",")
    write_link_file(tmp_path / "links" / "may.txt", [("AAA", "UNLISTED")])
    paths = (
        *data.paths("gene_list", "protein_aliases"),
        str(tmp_path / "links"),
        str(tmp_path),
    )
    affected_df = replay_deliveries(spark, *paths).filter("order_effect != 'none'")
    assert_same_rows(
        affected_df.select("gene", "order_effect"),
        [("AAA", "changed"), ("BBB", "reordered")],
    )
    april, march, may = (
        sorted(read_text(folder))
        for folder in sorted(tmp_path.glob("replayed_*/delivery=*"))
    )
    assert april == ["AAA\tNA,BBB", "BBB\tAAA,NA", "Gene\tinteractors"]
    assert march[0] == "AAA\tNA,DDD, BBB" and may == ["Gene\tinteractors"]
