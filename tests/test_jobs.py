"""Tests for batch job outputs, idempotency and recovery from interruptions."""

import csv
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import pytest

from locusrank import AS_WRITTEN, Rules
from locusrank.definitions import load_sql_definition
from locusrank.jobs import (
    deliveries,
    end_to_end,
    lists,
    reconciliation,
    revisions,
    selection,
    studies,
    symbols,
    update,
)
from locusrank.plans.scratch import scratch_path
from locusrank.rules import RulesError
from locusrank.sources import writers
from locusrank.sources.folder import DataFolder
from locusrank.sources.readers import MissingColumnError, read_interactor_lists
from locusrank.sources.schemas import ARCHIVE_HEADINGS
from locusrank.sources.versioned import StaleTableError, VersionedTable
from locusrank.streaming.counts import follow_counts
from locusrank.streaming.feeds import StreamingTable
from locusrank.streaming.winners import follow_winners
from tests import small_study
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    connect,
    read_text,
    settings,
    write_folder,
    write_rows,
    write_text,
)

NETWORK_INPUTS = ("gene_list", "protein_aliases", "protein_links")
SELECTION_INPUTS = ("scored_genes", "interactor_lists")


@pytest.fixture
def study(spark, tmp_path):
    return lambda **tables: DataFolder(
        spark, write_folder(tmp_path / "data", **small_study.tables(**tables))
    )


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def read_csv_records(folder):
    return list(csv.DictReader(read_text(folder)))


def stop(*_, **__):
    raise InterruptedError


def test_rerun_overwrites_list_file_in_either_mode(spark, study, output):
    inputs = study().paths(*NETWORK_INPUTS)
    lists.build_lists(spark, *inputs, str(output), AS_WRITTEN)
    assert "SEED2\tAAA,AAA" in read_text(output / "interactors")
    lists.build_lists(spark, *inputs, str(output))
    header, *lines = read_text(output / "interactors")
    assert (header, sorted(lines)) == (
        "Gene\tinteractors",
        ["\t".join(row) for row in small_study.INTERACTOR_LISTS],
    )


def test_repaired_list_file_can_be_read_back(spark, study, output, either_plan):
    malformed = [("HUB", "F, E,D, C, NA,B, A, A, "), ("B", "B,B"), ("C", "NA")]
    lists.repair_lists(
        spark, study(interactor_lists=malformed).path("interactor_lists"), str(output)
    )
    repaired = read_interactor_lists(spark, str(output / "repaired_interactors"))
    assert_same_rows(repaired, [("HUB", "A, B, C, D, E, F"), ("B", "B"), ("C", None)])


@pytest.mark.parametrize("fits_one_file", [True, False])
def test_writes_sorted_report_and_summary_tables(
    spark, study, output, monkeypatch, fits_one_file
):
    if not fits_one_file:
        monkeypatch.setattr("locusrank.plans.scratch._BYTES_PER_FILE", 1)
    data = study(
        scored_genes=[(None, "ZZZ", None, 0.1), *small_study.SCORED_GENES, (10, "YYY")]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        selection.select_and_report(
            spark, *data.paths("scored_genes", "interactor_lists"), str(output)
        )

    assert (len(list((output / "report").glob("part-*"))) == 1) == fits_one_file
    report = read_csv_records(output / "report")
    assert [row["Loci"] for row in report] == ["1", "2", "3", "4", "4", "10", "NA"]
    assert len(report[0]) == 25
    assert list(report[2].items())[:5] == [
        ("Loci", "3"),
        ("Gene", "AAA"),
        ("RF Score", "0.8"),
        ("training_score", "NA"),
        ("LocusGene(s)", "AAA, BBB, LONE"),
    ]
    assert (
        sum(int(row["gene_count"]) for row in read_csv_records(output / "histogram"))
        == 6
    )
    assert read_text(output / "funnel")[1:] == ["1,3,1,2,1,1"]
    tied = sorted(
        (row["gene"], row["sd_per_locus"], row["winner_rows"])
        for row in read_csv_records(output / "tied_loci")
    )
    assert tied == [("CCC", "0.0", "2"), ("DDD", "0.0", "2")]


def test_invalid_scored_file_fails_before_first_stage(spark, study, output):
    with pytest.raises(MissingColumnError):
        end_to_end.run_both_stages(
            spark, *study().paths(*NETWORK_INPUTS, "gene_list"), str(output)
        )
    assert not output.exists()


def test_restart_reuses_first_stage_only_if_complete_and_up_to_date(
    spark, study, output, monkeypatch
):
    inputs = study().paths(*NETWORK_INPUTS, "scored_genes")

    def run_until_interrupted(module, step, rules=Rules()):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(module, step, stop)
            end_to_end.run_both_stages(spark, *inputs, str(output), rules)
        return set(output.glob("network/part-*"))

    incomplete_stage_files = run_until_interrupted(writers, "write_interactor_lists")
    complete_stage_files = run_until_interrupted(end_to_end, "write_selection")
    assert (
        incomplete_stage_files
        and complete_stage_files
        and complete_stage_files != incomplete_stage_files
    )

    result = end_to_end.run_both_stages(spark, *inputs, str(output))
    assert set(output.glob("network/part-*")) == complete_stage_files
    assert_same_rows(
        result.report.select("loci", "gene"), small_study.EXPECTED_SELECTED_GENES
    )
    assert {path.name for path in output.iterdir()} == {
        "network",
        "interactors",
        "report",
        "histogram",
        "funnel",
    }

    study(protein_links=[small_study.link("AAA", "BBB", 500, 0, 0)])
    rebuilt_files = run_until_interrupted(end_to_end, "write_selection")
    assert (
        complete_stage_files
        != rebuilt_files
        != run_until_interrupted(end_to_end, "write_selection", Rules(min_strength=400))
    )


def test_run_keeps_only_results_in_scratch_space(spark, study, output):
    inputs = study().paths(*NETWORK_INPUTS, "scored_genes")
    scratch_dir = Path(scratch_path(spark, "any")).parent
    before = set(scratch_dir.iterdir())
    end_to_end.run_both_stages(spark, *inputs, str(output))
    assert len(set(scratch_dir.iterdir()) - before) == len(
        ["report", "histogram", "funnel"]
    )


def test_selects_winners_from_raw_files_and_quarantines_malformed_lines(
    spark, study, tmp_path, output
):
    # The malformed lines are synthetic.
    links = [
        " ".join(map(str, row.values()))
        for row in small_study.tables()["protein_links"]
    ]
    scored = [
        ",".join("NA" if value is None else str(value) for value in row)
        for row in small_study.SCORED_GENES
    ]
    header = "a b coexpression experiments database"
    write_text(tmp_path / "links/1.txt", header, *links[:5], "cut off")
    write_text(
        tmp_path / "links/2.tsv",
        *(line.replace(" ", "\t") for line in [header, *links[5:]]),
    )
    write_text(
        tmp_path / "scored/1.csv",
        "loci,Gene,Training_Score,prediction",
        "3,JUNK,NA,n/a",
        *scored,
        scored[0],
    )

    folders = str(tmp_path / "links"), str(tmp_path / "scored"), str(output)
    deliveries.select_from_deliveries(
        spark, *study().paths("gene_list", "protein_aliases"), *folders
    )
    assert (
        sorted(
            (int(row["loci"]), row["gene"])
            for row in read_csv_records(output / "winners")
        )
        == small_study.EXPECTED_SELECTED_GENES
    )
    assert len(read_text(output / "interactors")) == 1 + len(
        small_study.INTERACTOR_LISTS
    )
    assert_same_rows(
        spark.read.parquet(str(output / "*_quarantine")),
        [
            (f"file:{tmp_path}/links/1.txt", 7, "cut off", "bad_shape"),
            (f"file:{tmp_path}/scored/1.csv", 2, "3,JUNK,NA,n/a", "bad_number"),
        ],
    )


def test_score_ingestion_preserves_all_input_fields(spark, tmp_path, output):
    header = "loci,Gene,Training_Score,XGB,RF_Score,min_pvalue,note,Source,source"
    deliveries.ingest_scores(
        spark,
        write_text(tmp_path / "a.csv", header, "1,A,1,0.5,0.7,<1e-300,n,x,y"),
        str(output),
    )
    row = spark.read.parquet(str(output / "scored")).first()
    assert (row.rf_score, row.min_pvalue, row.source) == (0.5, None, "x")
    assert dict(map(tuple, row.extra_columns)) == dict(
        rf_score="0.7", min_pvalue="<1e-300", note="n", source="y"
    )


def test_rerunning_a_study_overwrites_only_its_partition(spark, study, output):
    def run(scores_by_source, **options):
        scored = [
            {"loci": 1, "gene": gene, "rf_score": score, "source": source}
            for source, scores in scores_by_source.items()
            for gene, score in zip("AB", scores)
        ]
        inputs = study(scored_genes=scored).paths("scored_genes", "interactor_lists")
        studies.select_per_study(spark, *inputs, str(output), **options)
        folders = output.glob("study_winners/study=*")
        return sorted(
            [(row["source"], row["gene"]) for row in read_csv_records(folder)]
            for folder in folders
        )

    sources = ["one", "One", "", None, "a/../b"]
    assert run(dict.fromkeys(sources, (0.9, 0.1))) == [
        [(name, "A")] for name in ("", "NA", "One", "a/../b", "one")
    ]
    updated_scores = {**dict.fromkeys(sources, (0.1, 0.9)), "One": (None, None)}
    rerun_winners = run(updated_scores, studies=["one", "One", None])
    assert rerun_winners == [
        [],
        [("", "A")],
        [("NA", "B")],
        [("a/../b", "A")],
        [("one", "B")],
    ]


def write_feed_batches(tmp_path, table, rows):
    """Write a feed as three batches (newer half, older half, full replay) and return their paths."""
    rows = sorted(rows, key=lambda row: row["issued_at"], reverse=True)
    batches = rows[: len(rows) // 2], rows[len(rows) // 2 :], rows
    return [
        write_rows(tmp_path / f"feed{i}.parquet", table, batch)
        for i, batch in enumerate(batches)
    ]


def test_link_revision_merge_is_order_independent_and_idempotent(
    spark, study, tmp_path, output
):
    tables = make_edge_case_tables()
    links = study(**tables).path("protein_links")
    feeds = write_feed_batches(tmp_path, "link_revisions", tables["link_revisions"])
    _, merged, replayed = [
        revisions.merge_links(spark, links, feed, str(output)) for feed in feeds
    ]
    expected = (
        connect(tmp_path / "data")
        .sql(load_sql_definition("merge_link_revisions"))
        .fetchall()
    )
    assert_same_rows(merged, expected)
    assert_same_rows(replayed, expected)


def test_score_revision_merge_is_order_independent_and_idempotent(
    spark, study, tmp_path, output
):
    tables = make_edge_case_tables()
    data = study(**tables)
    feeds = write_feed_batches(tmp_path, "score_revisions", tables["score_revisions"])
    _, merged, replayed = [
        revisions.merge_scores(spark, data.path("scored_genes"), feed, str(output))
        for feed in feeds
    ]
    expected = connect(tmp_path / "data").sql(
        load_sql_definition("merge_score_revisions")
    )
    assert set(data.scored.columns) < set(merged.columns)
    assert_same_rows(merged.select(*expected.columns), expected.fetchall())
    assert_same_rows(replayed, merged.collect())

    invalid_ids = {
        (row["revision_id"],)
        for row in tables["score_revisions"]
        if None in (row["loci"], row["gene"])
    }
    quarantine = VersionedTable(
        spark, str(output / "unusable_revisions"), ["revision_id"]
    ).read()
    assert_same_rows(quarantine.select("revision_id"), invalid_ids)


def test_incremental_list_refresh_matches_full_rebuild(spark, study, tmp_path, output):
    tables = make_edge_case_tables()
    data = study(**tables)
    feeds = write_feed_batches(tmp_path, "link_revisions", tables["link_revisions"])
    inputs = data.paths(*NETWORK_INPUTS)
    change_counts = [
        revisions.refresh_lists(spark, *inputs, feed, str(output)).count()
        for feed in feeds
    ]
    assert change_counts[0] > 0 and change_counts[1] > 0 and change_counts[2] == 0

    merged = revisions.merge_links(
        spark, *data.paths("protein_links", "link_revisions"), str(tmp_path / "merge")
    )
    writers.write_table(merged, str(tmp_path / "links"))
    rebuilt = lists.build_lists(
        spark, *inputs[:2], str(tmp_path / "links"), str(tmp_path / "full")
    )
    stored = VersionedTable(spark, str(output / "stored_lists"), ["gene"]).read()
    assert_same_rows(stored, rebuilt.select("gene", "interactors").collect())


@pytest.fixture
def revise_link(spark, study, tmp_path, output):
    """Return a function that applies one revision to the small study's lists. Omit scores to withdraw the link."""
    inputs = study().paths(*NETWORK_INPUTS)
    revision_ids = count()
    now = datetime.now(timezone.utc)

    def apply_revision(source, target, *scores):
        revision_id = next(revision_ids)
        metadata = {
            "revision_id": revision_id,
            "withdrawn": not scores,
            "issued_at": now,
        }
        rows = [small_study.link(source, target, *scores) | metadata]
        feed = write_rows(tmp_path / f"{revision_id}.parquet", "link_revisions", rows)
        return revisions.refresh_lists(spark, *inputs, feed, str(output))

    return apply_revision


def test_link_is_retained_until_both_directions_are_withdrawn(revise_link):
    assert_same_rows(revise_link("SEED2", "AAA"), [])
    expected = [
        ("SEED2", "removed", None, 0, 1),
        ("AAA", "changed", "BBB, SEED1", 0, 1),
    ]
    assert_same_rows(revise_link("AAA", "SEED2"), expected)


def test_refresh_interrupted_between_upserts_does_not_affect_later_runs(
    spark, revise_link, output, monkeypatch
):
    original_upsert = VersionedTable.upsert

    def fail_on_lists_upsert(table, *args, **kwargs):
        (stop if table.path.endswith("stored_lists") else original_upsert)(
            table, *args, **kwargs
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "upsert", fail_on_lists_upsert)
        revise_link("LONE", "SEED2", 900, 0, 0)
    assert_same_rows(revise_link("LONE", "SEED2"), [])
    revise_link("DDD", "SEED2", 900, 0, 0)
    stored = VersionedTable(spark, str(output / "stored_lists"), ["gene"]).read()
    assert_same_rows(
        stored,
        (
            dict(small_study.INTERACTOR_LISTS) | {"SEED2": "AAA, DDD", "DDD": "SEED2"}
        ).items(),
    )


@pytest.mark.parametrize(
    ("job", "tables", "delivered_again", "other_rules"),
    [
        (
            revisions.merge_links,
            ["protein_links", "link_revisions"],
            "protein_links",
            None,
        ),
        (
            revisions.merge_scores,
            ["scored_genes", "score_revisions"],
            "scored_genes",
            None,
        ),
        (
            revisions.refresh_lists,
            [*NETWORK_INPUTS, "link_revisions"],
            "gene_list",
            Rules(min_strength=400),
        ),
        (
            follow_counts,
            [*NETWORK_INPUTS, "scored_genes"],
            "protein_aliases",
            Rules(known_label=0.5),
        ),
        (
            follow_winners,
            [*SELECTION_INPUTS, "score_revisions"],
            "interactor_lists",
            Rules(sd_multiplier=2),
        ),
    ],
)
def test_jobs_reject_stale_state(
    spark, study, output, job, tables, delivered_again, other_rules
):
    data = study()

    def run(*rules):
        result = job(spark, *data.paths(*tables), str(output), *rules)
        return (
            result.result() if isinstance(result, StreamingTable) else result
        ).collect()

    assert_same_rows(run(), run())
    if other_rules:
        with pytest.raises(StaleTableError):
            run(other_rules)
    write_rows(
        Path(data.path(delivered_again)),
        delivered_again,
        small_study.tables()[delivered_again][1:],
    )
    with pytest.raises(StaleTableError):
        run()


def test_jobs_reject_unsupported_rules(spark, study, output):
    inputs = study().paths(*NETWORK_INPUTS, "link_revisions")
    for rules in (AS_WRITTEN, Rules(channels=("fusion",))):
        with pytest.raises(RulesError):
            revisions.refresh_lists(spark, *inputs, str(output), rules)


def test_update_is_published_atomically_and_exactly_once(
    spark, study, tmp_path, output, monkeypatch
):
    now = datetime.now(timezone.utc)
    new_link = small_study.link("DDD", "SEED2", 900, 0, 0) | {
        "revision_id": 1,
        "withdrawn": False,
        "issued_at": now,
    }
    inputs = study(link_revisions=[new_link]).paths(
        *NETWORK_INPUTS, "scored_genes", "link_revisions"
    )
    feed = [(1, 2, "NOMAP", 0.9, now, now), (2, None, "AAA", 0.1, now, now)]
    empty_feed, feed = (
        write_rows(tmp_path / f"{len(rows)}.parquet", "score_revisions", rows)
        for rows in ([], feed)
    )

    def read_latest_release():
        release = Path(
            update.find_latest_release(spark, str(output)).removeprefix("file:")
        )
        return (
            release,
            [row["Gene"] for row in read_csv_records(release / "report")],
            read_text(release / "interactors"),
        )

    update.update_report(spark, *inputs, empty_feed, str(output))
    first_release = read_latest_release()
    assert (
        first_release[1] == ["SEED1", "SEED2", "AAA", "DDD"]
        and "DDD\tSEED2" in first_release[2]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(update, "attribute_changes", stop)
        update.update_report(spark, *inputs, feed, str(output))
    assert read_latest_release() == first_release

    update.update_report(spark, *inputs, feed, str(output))
    second_release = read_latest_release()
    changes = update.update_report(spark, *inputs, feed, str(output)).filter(
        "change != 'kept'"
    )
    assert read_latest_release() == second_release and second_release[1] == [
        "SEED1",
        "NOMAP",
        "AAA",
        "DDD",
    ]
    expected = [
        ("SEED2", "lost", "scores"),
        ("NOMAP", "gained", "scores"),
        ("CCC", "lost", "links"),
    ]
    assert_same_rows(changes.select("gene", "change", "cause"), expected)
    assert (
        VersionedTable(spark, str(output / "unusable_revisions"), ["revision_id"])
        .read()
        .count()
        == 1
    )


def test_reconciles_reports_field_by_field(spark, tmp_path, output):
    def write_report(headers, *rows):
        lines = (
            ",".join(str(row.get(name, "NA")) for name in ARCHIVE_HEADINGS)
            for row in rows
        )
        return write_text(tmp_path / f"{len(rows)}.csv", ",".join(headers), *lines)

    archived = write_report(
        ARCHIVE_HEADINGS.values(),
        dict(loci=1, sd_per_locus=0.5, source='""', cps='"two\nlines"'),
        dict(loci=2, sd_per_locus=0.5, rf_score=0.5, type="x"),
        dict(gene="A", source="one"),
        dict(loci=3),
    )
    current = write_report(
        ARCHIVE_HEADINGS,
        dict(loci=1, sd_per_locus=0.5 + 9e-10, cps='"two\nlines"'),
        dict(loci=2, sd_per_locus=0.5 + 2e-9, rf_score=0.5 + 1e-12, type="x "),
        dict(gene="A", source="one"),
        dict(gene="A"),
        dict(loci=4),
    )
    assert_same_rows(
        reconciliation.reconcile_reports(spark, archived, current, str(output)),
        [
            (1, None, "same", []),
            (2, None, "differs", ["RF Score", "SD_Per_Locus", "Type"]),
            (None, "A", "differs", ["Source"]),
            (3, None, "only_archived", []),
            (4, None, "only_current", []),
        ],
    )
    differences = [
        (row["loci"], row["archived"], row["type"])
        for row in read_csv_records(output / "differences")
    ]
    assert len(differences) == 7 and differences[:2] == [
        ("2", "true", "x"),
        ("2", "false", "x "),
    ]
    with pytest.raises(MissingColumnError, match="lacks rf_score"):
        reconciliation.reconcile_reports(
            spark, archived, write_report(["Loci", "Gene"]), str(output)
        )


def test_symbol_harmonisation_is_idempotent(spark, study, tmp_path, output):
    data = study(
        gene_list=[("AAA",), ("aaa",), ("OLD\u00a0",), ("BOTH ",), (None,)],
        protein_aliases=[
            ("AAA", "9606.1"),
            ("old", "9606.1"),
            ("BOTH", "9606.1"),
            ("BOTH", "9606.2"),
        ],
        scored_genes=[(1, " OLD", None, 0.5), (1, "ZZZ"), (2, None, None, 0.1)],
    )
    aliases = data.path("protein_aliases")
    symbols.harmonise_symbols(
        spark, data.path("gene_list"), aliases, data.path("scored_genes"), str(output)
    )
    genes = str(output / "clean_gene_list")
    scored = str(output / "clean_scored_genes")
    assert_same_rows(spark.read.parquet(genes), [("OLD",), ("BOTH ",)])
    assert_same_rows(
        spark.read.parquet(scored), data.scored.replace(" OLD", "OLD").collect()
    )
    to_review = {
        row["symbol"]: row["status"]
        for row in read_csv_records(output / "symbols_to_review")
    }
    assert to_review == {"BOTH ": "ambiguous", "ZZZ": "unmatched"}
    second_pass = symbols.harmonise_symbols(
        spark, genes, aliases, scored, str(tmp_path / "again")
    )
    assert second_pass.filter("symbol != canonical").isEmpty()
