"""Tests for the pipeline from raw documents to token ids, checking each stage's output against its input."""

from collections import Counter

import pytest

import corpus_pipeline
from locusrank.llm.queries import read_table
from locusrank.plans.scratch import materialize
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows


def test_each_stage_transforms_its_input(spark, data_root):
    folder = data_root / "sf0.01"
    stage_dfs = [read_table(spark, str(folder), "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(folder))))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, cleaned, deduplicated = (
        {row.doc_id: row.text for row in df.collect()} for df in stage_dfs[:4]
    )
    mixed = stage_dfs[4].collect()

    label_matches = [
        (row["doc_id"] in filtered) == row["quality"]
        for row in read_rows(folder, "labels")
    ]
    assert filtered.items() <= raw.items() and sum(label_matches) > 0.98 * len(
        label_matches
    )

    def max_line_doc_frequency(texts: dict) -> int:
        line_sets = (
            set(map(bytes.strip, text.encode().lower().split(b"\n"))) - {b""}
            for text in texts.values()
        )
        return max(
            Counter(line for doc_lines in line_sets for line in doc_lines).values()
        )

    assert max_line_doc_frequency(cleaned) < 10 <= max_line_doc_frequency(filtered)
    assert (
        deduplicated
        == {
            root: cleaned[root]
            for root in plain.text_components(cleaned, 5, 80).values()
        }
        != cleaned
    )
    assert all(
        row.text == deduplicated[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed
    )
    assert set(Counter(row.doc_id for row in mixed).values()) == {1, 2, 3}
    expected = [(row.doc_id, plain.token_ids(row.text), True) for row in mixed]
    assert_same_rows(stage_dfs[5].select("doc_id", "token_ids", "round_trip"), expected)


@pytest.fixture
def on_odd_rows(spark, tmp_path):
    """Provide a function that runs a stage on unlabelled edge-case rows and returns its (doc_id, text) output.

    The function also asserts that the schema and extra columns pass through unchanged.
    """

    def run_stage(stage) -> list[tuple]:
        docs = documents(spark, make_edge_case_rows()).drop("n_chars")
        result = stage(spark, docs, str(write_corpus(tmp_path)))
        rows = result.collect()
        assert result.dtypes == docs.dtypes and {
            row[name] for row in rows for name in CONFLICTING_COLUMNS
        } == {"extra"}
        return [(row.doc_id, row.text) for row in rows]

    return run_stage


@pytest.mark.parametrize("name", ["quality_classifier", "line_dedup", "source_mixing"])
def test_stage_drops_only_edge_case_rows_without_words(on_odd_rows, name):
    rows_with_words = [row for row in make_edge_case_rows() if plain.words(row[1])]
    assert_same_rows(on_odd_rows(dict(corpus_pipeline.STAGES)[name]), rows_with_words)


def test_deduplication_drops_only_repeated_edge_case_row(on_odd_rows):
    assert_same_rows(
        on_odd_rows(corpus_pipeline.remove_near_duplicates), set(make_edge_case_rows())
    )


def test_encodes_all_edge_case_rows(spark, tmp_path):
    encoded = corpus_pipeline.encode_tokens(
        spark, documents(spark, make_edge_case_rows()), str(tmp_path)
    )
    expected = [
        (doc_id, plain.token_ids(text), True) for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(encoded.select("doc_id", "token_ids", "round_trip"), expected)


def test_each_stage_reports_input_and_output_row_counts(spark, tmp_path):
    texts = [None, *["a shared line"] * 10, "one more text", "One more text"]
    encoded, reports = corpus_pipeline.run_stages(
        spark, str(write_corpus(tmp_path, enumerate(texts)))
    )
    assert [report[1:3] for report in reports] == [
        (13, 12),
        (12, 3),
        (3, 2),
        (2, 2),
        (2, 2),
    ]
    assert_same_rows(encoded.select("doc_id"), [(1,), (11,)])


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, str(write_corpus(tmp_path))).isEmpty()
