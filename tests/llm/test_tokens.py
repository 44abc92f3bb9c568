"""Tests for pre-tokenization, token counting and BPE against the regex and tokenizer libraries."""

import random
from base64 import b64encode
from string import ascii_letters, ascii_lowercase, digits

import duckdb
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from locusrank.llm import bpe, workers
from locusrank.llm.pretokens import PATTERN
from locusrank.llm.queries import COUNTING_TOKENIZER, TRAINING_RANKS, get_tokenizer_path
from locusrank.llm.seams import CHUNK_BYTES
from locusrank.llm.token_counts import TokenCountTable, count_tokens
from tests.llm import plain
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_same_rows, final_plan

TRICKY_TEXTS = st.lists(
    st.text("'strevmldA1½.é \n\t \x00😀", max_size=14), min_size=1, max_size=12
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(get_tokenizer_path(TRAINING_RANKS))


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.Codec(vocabulary, duckdb.connect())


@given(TRICKY_TEXTS)
@settings(max_examples=500, deadline=None)
def test_pretokenizer_matches_regex_pattern(vocabulary, texts):
    assert vocabulary.splitter.split(pa.array(texts)).to_pylist() == [
        regex.findall(PATTERN, text) for text in texts
    ]


@given(TRICKY_TEXTS | st.lists(st.text(), min_size=1))
@settings(max_examples=60, deadline=None)
def test_encoding_matches_tiktoken_and_round_trips(codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [plain.token_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize(
    "length", [CHUNK_BYTES, CHUNK_BYTES + 1, 256, 257, 20_000, 70_000]
)
def test_long_word_encoding_matches_tiktoken(codec, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(letters, k=length))
        for letters in (ascii_lowercase, digits, "ACGT", "漢字かな")
    ]
    texts += [
        prefix + (unit * length)[:length]
        for prefix in ("", " ", "x")
        for unit in ("a", " ", "=", "ab", "0")
    ]
    texts.append(
        "".join(rng.choice("=-.*") * rng.randrange(200) for _ in range(length // 100))
    )
    assert codec.encode(pa.array(texts)).to_pylist() == [
        plain.token_ids(text) for text in texts
    ]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "e", "in", "th", "s", "ü", "the"]), st.integers(1, 70)
        ),
        max_size=12,
    )
)
@settings(max_examples=40, deadline=None)
def test_repeated_substring_encoding_matches_tiktoken(codec, runs):
    word = "".join(unit * count for unit, count in runs)
    assert codec.encode(pa.array([word])).to_pylist() == [plain.token_ids(word)]


def test_merge_at_chunk_boundary_can_propagate_to_word_start(tmp_path):
    # These synthetic ranks merge adjacent letters from right to left, so the last letter determines every token.
    letters = ascii_letters.encode()
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *(letters[i - 2 : i] for i in range(len(letters), 1, -1)),
    ]
    (tmp_path / "ranks").write_bytes(
        b"".join(b"%s %d\n" % (b64encode(token), i) for i, token in enumerate(tokens))
    )
    custom_codec = bpe.Codec(bpe.Vocabulary(str(tmp_path / "ranks")), duckdb.connect())
    (ids,) = custom_codec.encode(pa.array([ascii_letters[:51]])).to_pylist()
    assert [tokens[token_id] for token_id in ids] == [
        b"a",
        *(letters[i : i + 2] for i in range(1, 51, 2)),
    ]


@pytest.mark.parametrize("letters", ["a", digits])
def test_long_word_is_queried_in_bounded_chunks(codec, monkeypatch, letters):
    lengths, original_query = [], codec._query

    def query_spy(name: str, single_bytes: pa.Table) -> pa.Table:
        lengths.extend(single_bytes["word"].value_counts().field("counts").to_pylist())
        return original_query(name, single_bytes=single_bytes)

    monkeypatch.setattr(codec, "_query", query_spy)
    word = " " + "".join(random.Random(0).choices(letters, k=100_000))
    assert codec.encode(pa.array([word])).to_pylist() == [plain.token_ids(word)]
    assert max(lengths) <= 2 * CHUNK_BYTES and sum(lengths) < 2 * len(word)


def test_word_cache_eviction_does_not_change_token_ids(codec, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 0)
    for text in ("unheardof wordings", "unheardof again", "wordings"):
        assert codec.encode(pa.array([text])).to_pylist() == [plain.token_ids(text)]


def test_query_input_size_is_bounded_for_long_texts_and_words(codec, monkeypatch):
    sizes, original_query = [], codec._query

    def query_spy(name: str, **tables: pa.Table) -> pa.Table:
        sizes.extend(map(len, tables.values()))
        return original_query(name, **tables)

    monkeypatch.setattr(codec, "_query", query_spy)
    monkeypatch.setattr(bpe, "_BYTES_PER_QUERY", 2000)
    monkeypatch.setattr(bpe, "_IDS_PER_QUERY", 2000)
    text = " ".join(str(7**45 + 11**40 * i) for i in range(200))
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [plain.token_ids(text)] and codec.decode(
        ids
    ).to_pylist() == [text.encode()]
    assert len(sizes) > 5 and max(sizes) <= 2000


def test_chunks_are_bounded_and_preserve_all_texts():
    texts = pa.array(
        ["x" * (workers.CHUNK_BYTES + 1), *["y" * 400_000] * 5, *[""] * 3000]
    )
    chunks = list(workers.text_chunks([texts]))
    assert pa.concat_arrays(chunks) == texts
    assert [len(chunk) for chunk in chunks] == [1, 2, 2, 1024, 1024, 953]


def test_token_count_lookup_requires_exact_byte_match():
    table = TokenCountTable(10)
    table.fill(pa.array(["a", "fifteen letters", "sixteen letters!"]), len)
    lookup_keys = [
        "a",
        "a\x00",
        "fifteen letters",
        "fifteen letterz",
        "fifteen letters!",
        "sixteen letters!",
        "\x00",
    ]
    assert table.look_up(pa.array(lookup_keys)).tolist() == [1, 0, 15, 0, 0, 0, 0]


@pytest.mark.parametrize("tiers", [{}, {"sample_rows": 0}, {"table_bits": 2}])
def test_edge_case_token_counts_do_not_depend_on_lookup_table(spark, tiers):
    rows = make_edge_case_rows(250_000)
    counts_df = count_tokens(
        documents(spark, rows), get_tokenizer_path(COUNTING_TOKENIZER), **tiers
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, plain.token_count(text)) for doc_id, text in rows],
    )


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), get_tokenizer_path("word_bpe_49k.json"))


def test_edge_case_rows_round_trip(spark):
    rows = make_edge_case_rows(250_000)
    ranks_path = get_tokenizer_path(TRAINING_RANKS)
    result = bpe.decode(
        bpe.encode(documents(spark, rows), ranks_path), ranks_path
    ).select("doc_id", "token_ids", "decoded")
    assert_same_rows(
        result,
        [
            (doc_id, plain.token_ids(text), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_out_of_vocabulary_ids_decode_to_null(spark):
    valid_ids = plain.token_ids("ok then")
    encoded = spark.createDataFrame(
        pa.table(
            {"token_ids": [valid_ids, None, [], [*valid_ids, 10**6], [None], [-1]]}
        )
    )
    decoded = bpe.decode(encoded, get_tokenizer_path(TRAINING_RANKS)).collect()
    assert [row.decoded for row in decoded] == [b"ok then", b"", b"", None, None, None]


def test_tokenization_uses_one_arrow_udf_and_no_shuffle(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    counts_df = count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER))
    for result in (
        counts_df,
        bpe.encode_and_decode(docs, get_tokenizer_path(TRAINING_RANKS)),
    ):
        plan = final_plan(result)
        assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
