"""Tests for every query on sample data, edge-case rows (using the large-data query plans) and empty tables."""

import random
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from locusrank.definitions import load_sql_definition
from locusrank.llm import queries
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_rows, write_corpus
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, settings


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        yield data_root / "sf0.01"
    elif request.param == "empty":
        yield write_corpus(tmp_path_factory.mktemp("empty"))
    else:
        rng = random.Random(1)
        nan = float("nan")
        inf = float("inf")
        texts = [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *(f"Menu \n{generate_text(rng, 60)}\n MENU\n" for _ in range(10)),
        ]
        docs = [
            (i, text, ["en", "de", None][i % 3], ["b", None, "a", "É"][i % 4])
            for i, text in enumerate(texts)
        ]
        vectors = [
            None,
            [],
            [0, 0],
            [1, nan],
            [1, None],
            [1, inf],
            [1, 1],
            [2, 2],
            [1, 1.1],
            [1, 1, 0],
            [-1, -1],
        ]
        vectors = [(i, vectors[i % 11], [1, 1, 2, None][i // 11]) for i in range(44)]
        labels = [(i, [0, 1, None, 1][i % 4]) for i in range(60)]
        with settings(spark, LARGE_DATA_SETTINGS):
            yield write_corpus(tmp_path_factory.mktemp("odd"), docs, labels, vectors)


@pytest.fixture
def texts(folder):
    return {row["doc_id"]: row["text"] for row in read_rows(folder, "documents")}


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "name",
    [
        "embedding_duplicates",
        "text_duplicates",
        "repeated_line_drops",
        "embedding_codes",
    ],
)
def test_query_matches_sql_definition(spark, folder, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(str(folder / f"{table}.parquet")).create_view(table)
    result = getattr(queries, name)(spark, str(folder))
    expected = connection.sql(load_sql_definition(name))
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def test_token_counts(spark, folder, texts):
    counts = {doc_id: plain.token_count(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len((texts[doc_id] or "").encode()), count, count > 1024)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(queries.token_counts(spark, str(folder)), expected)


def test_bpe_round_trip(spark, folder, texts):
    encoded = {doc_id: plain.token_ids(text) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            len(ids),
            plain.sha256(",".join(map(str, ids))),
            plain.sha256(texts[doc_id]),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, str(folder)), expected)


def test_rule_verdicts(spark, folder, texts):
    rows = queries.rule_verdicts(spark, str(folder)).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        [(doc_id, *plain.measures(text)) for doc_id, text in texts.items()],
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
        assert row.kept == (not plain.find_failed_rules(texts[row.doc_id]))


def test_secret_spans(spark, folder, texts):
    rows = queries.secret_spans(spark, str(folder)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = plain.find_base_secrets(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in spans]
        counts = Counter(span[0] for span in spans)
        assert row[1:5] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            plain.sha256(",".join(serialized)),
        )
        assert row.spans == ",".join(
            ":".join(map(str, span))
            for span in plain.find_all_secrets(texts[row.doc_id])
        )


def test_source_mix(spark, folder, texts):
    rows = queries.source_mix(spark, str(folder)).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, len(plain.words(text))) for doc_id, text in texts.items()],
    )
    by_source = {
        source: [row for row in rows if row.source == source]
        for source in {row.source for row in rows}
    }
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in plain.mix_targets(sizes).items():
        group = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in group
        )
        assert all(
            row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2 + 1e-6 * target
        )


def test_document_languages(spark, folder, texts):
    rows = queries.document_languages(spark, str(folder)).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, assign_fold(doc_id, 5) == 0) for doc_id in sorted(texts)
    ]
    for row in rows:
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, texts[row.doc_id] or ""))
        )
        assert 0 <= row.score <= 1


def test_quality_scores(spark, folder, texts):
    rows = queries.quality_scores(spark, str(folder)).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, assign_fold(doc_id, 3) == 1) for doc_id in sorted(texts)
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_text_probabilities(spark, folder, texts):
    train_texts = {
        doc_id: text for doc_id, text in texts.items() if assign_fold(doc_id, 5) != 1
    }
    connection = duckdb.connect()
    connection.read_parquet(str(folder / "documents.parquet")).create_view("documents")
    connection.register(
        "training", pa.table({"doc_id": pa.array(train_texts.keys(), pa.int64())})
    )
    model = plain.NgramModel(train_texts.values())
    unigram_scores = connection.sql(load_sql_definition("unigram_scores"))
    result = queries.text_probabilities(spark, str(folder)).drop("perplexity")
    assert result.columns == [*unigram_scores.columns, "score"]
    assert_same_rows(
        result,
        [(*row, model.score(texts[row[0]])) for row in unigram_scores.fetchall()],
    )
