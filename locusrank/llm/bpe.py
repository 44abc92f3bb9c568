"""Byte-level BPE implemented in recursive SQL, using an in-process DuckDB database per task.

Each task splits its texts into words (pre-tokens) and explodes every uncached word into one row per byte. A recursive
query joins these rows with the merge table and merges each word's leftmost lowest-rank pair until no merges remain.
Decoding uses an ordered aggregation to convert ids back to bytes. The ids match ``tiktoken``'s ``encode_ordinary``,
and no shuffle is needed. Long words (separator lines, blobs, scripts without spaces) go through the same query in
chunks; see :mod:`.seams`.

All operators here process rows independently, so duplicate rows are preserved and empty input gives empty output.
Nulls are treated as empty, and output columns overwrite existing columns of the same name. Runtime is roughly linear
in text and word length, and a task holds only one very long text at a time. Only the driver reads the rank file.
"""

import base64
from collections.abc import Callable, Iterator
from importlib.resources import files
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce

from locusrank.llm.pretokens import PreTokenizer
from locusrank.llm.seams import CHUNK_BYTES, encode_in_chunks
from locusrank.llm.workers import (
    chunk_slices,
    map_column,
    sizes_to_offsets,
    text_chunks,
    utf8_bytes,
    sanitize_text,
)

REMEMBERED_BYTES = 24 << 20
# A query uses a few hundred bytes of memory per input row, and each row holds one byte or one token id.
_BYTES_PER_QUERY = 1 << 16
_IDS_PER_QUERY = 1 << 17


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add ``token_ids`` by encoding ``text`` with a ``.tiktoken`` rank file. Special tokens are treated as text."""

    def encode_batches(codec: Codec, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.encode, text_chunks(batches))

    return docs.withColumn(
        "token_ids",
        _map_with_codec(
            docs, rank_file, sanitize_text("text"), encode_batches, "array<int>"
        ),
    )


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded`` by decoding ``token_ids`` to bytes. The result is null if any id is out of vocabulary."""

    def decode_batches(codec: Codec, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            codec.decode(ids[chunk])
            for ids in batches
            for chunk in chunk_slices(ids.value_lengths().to_numpy())
        )

    ids = coalesce("token_ids", array()).cast("array<int>")
    return encoded.withColumn(
        "decoded", _map_with_codec(encoded, rank_file, ids, decode_batches, "binary")
    )


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Run :func:`encode` and then :func:`decode` in one worker, to show that the encoding is lossless."""

    def round_trip_batches(
        codec: Codec, batches: Iterator[pa.Array]
    ) -> Iterator[pa.Array]:
        for ids in map(codec.encode, text_chunks(batches)):
            yield pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "bytes"])

    round_trip = _map_with_codec(
        docs,
        rank_file,
        sanitize_text("text"),
        round_trip_batches,
        "ids array<int>, bytes binary",
    )
    return docs.withColumns(
        {"token_ids": round_trip["ids"], "decoded": round_trip["bytes"]}
    )


class Vocabulary:
    """Token ranks loaded from a ``.tiktoken`` file, with the matching pre-tokenizer."""

    def __init__(self, rank_file: str) -> None:
        entries = (
            line.split() for line in Path(rank_file).read_bytes().splitlines() if line
        )
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        single_bytes = {bytes([byte]): byte for byte in range(256)}
        if not single_bytes.keys() <= self.ranks.keys():
            raise ValueError(
                f"{rank_file} is not byte-level: it lacks a token for some single byte"
            )
        self.byte_ids = np.array([self.ranks[byte] for byte in single_bytes], np.int32)

        def extract_matches(pattern: str, text: str) -> str:
            encoding = tiktoken.Encoding(
                "bytes",
                pat_str=pattern,
                mergeable_ranks=single_bytes,
                special_tokens={},
            )
            return encoding.decode(encoding.encode_ordinary(text))

        self.splitter = PreTokenizer(extract_matches)


class Codec:
    """Per-task BPE encoder and decoder, holding the DuckDB tables and a cache of encoded words."""

    def __init__(
        self, vocabulary: Vocabulary, database: duckdb.DuckDBPyConnection
    ) -> None:
        self._vocabulary = vocabulary
        self._database = database
        tokens = pa.array(vocabulary.ranks.keys(), pa.binary())
        ids = pa.array(vocabulary.ranks.values(), pa.int32())
        database.from_arrow(pa.table({"id": ids, "bytes": tokens})).select(
            "*, hex(bytes) AS hex"
        ).create("vocabulary")
        database.execute(_load_sql("merge_table"))
        # Seed the cache with the vocabulary: an exact token match takes precedence over the merge rules.
        self._words = tokens
        self._ids = pa.ListArray.from_arrays(np.arange(len(ids) + 1), ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pretokens = self._vocabulary.splitter.split(texts)
        words = pretokens.flatten().dictionary_encode()
        ids = self._encode_distinct(words.dictionary.cast(pa.binary())).take(
            words.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(pretokens.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        token_rows = pa.table(
            {"text": pc.list_parent_indices(ids).cast(pa.int32()), "id": ids.flatten()}
        )
        chunks_by_text = [[] for _ in range(len(ids))]
        known_counts = np.zeros(len(ids), np.int64)
        for start in range(0, len(token_rows), _IDS_PER_QUERY):
            encoded = token_rows.slice(start, _IDS_PER_QUERY)
            encoded = encoded.append_column(
                "position", pa.array(np.arange(len(encoded), dtype=np.int32))
            )
            for row in self._query("decode_tokens", encoded=encoded).to_pylist():
                chunks_by_text[row["text"]].append(row["bytes"])
                known_counts[row["text"]] += row["known"]
        return pa.array(
            [b"".join(chunks) for chunks in chunks_by_text],
            pa.binary(),
            mask=known_counts != ids.value_lengths().to_numpy(),
        )

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._words, self._ids = (
                cached[: len(self._vocabulary.ranks)]
                for cached in (self._words, self._ids)
            )
        cache_hits = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[cache_hits.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_hits.is_valid()
        ).to_numpy()

        fits_chunk = pc.binary_length(words).to_numpy() <= CHUNK_BYTES
        for mask, merge_fn in (
            (fits_chunk, self._contract),
            (~fits_chunk, self._contract_in_pieces),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            if len(cache_misses):
                cache_indices[cache_misses] = len(self._words) + np.arange(
                    len(cache_misses)
                )
                self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
                self._ids = pa.concat_arrays(
                    [self._ids, merge_fn(words.take(cache_misses))]
                )
        return self._ids.take(cache_indices)

    def _contract_in_pieces(self, words: pa.Array) -> pa.ListArray:
        def encode_chunks(chunks: list[bytes]) -> list[list[int]]:
            return self._contract(pa.array(chunks, pa.binary())).to_pylist()

        return pa.array(
            encode_in_chunks(words.to_pylist(), encode_chunks, self._vocabulary.tokens),
            pa.list_(pa.int32()),
        )

    def _contract(self, words: pa.Array) -> pa.ListArray:
        chunks = chunk_slices(
            pc.binary_length(words).to_numpy(), _BYTES_PER_QUERY, len(words)
        )
        return pa.concat_arrays(
            [self._contract_by_query(words[chunk]) for chunk in chunks]
        )

    def _contract_by_query(self, words: pa.Array) -> pa.ListArray:
        data, offsets = utf8_bytes(words)
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        tokens = self._vocabulary.byte_ids[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        starts = (np.arange(len(data)) - offsets[word_indices]).astype(np.int32)
        single_bytes = pa.table(
            {
                "word": word_indices,
                "start": starts,
                "token": tokens,
                "next_token": next_tokens,
            }
        )
        merged = self._query("contract_words", single_bytes=single_bytes)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(merged["word"])),
            merged["token"].combine_chunks(),
        )

    def _query(self, name: str, **tables: pa.Table) -> pa.Table:
        """Run the named query on ``tables``. Release unused Arrow memory first, since DuckDB cannot reuse it."""
        pa.default_memory_pool().release_unused()
        for table_name, table in tables.items():
            self._database.register(table_name, table)
        return self._database.sql(_load_sql(name)).to_arrow_table()


def _load_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _map_with_codec(
    df: DataFrame,
    rank_file: str,
    column: Column,
    map_fn: Callable[[Codec, Iterator[pa.Array]], Iterator[pa.Array]],
    result_type: str,
) -> Column:
    vocabulary = df.sparkSession.sparkContext.broadcast(Vocabulary(rank_file))

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as database:
            yield from map_fn(Codec(vocabulary.value, database), batches)

    return map_column(column, process_partition, result_type)
