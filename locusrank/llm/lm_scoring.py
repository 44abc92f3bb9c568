"""Text scoring with an n-gram model trained on the corpus itself and represented as a weighted backoff automaton.

The model contains every n-gram in the training texts, so it grows with the corpus and cannot fit on one machine. It is
neither collected nor broadcast. Instead, each *block* of texts fetches only the counts it needs (Brants et al., 2007):

1. Texts are tokenised once and stored in blocks of a few megabytes.
2. For each order, a block sends its distinct n-grams and their local training counts to hash-partitioned *shards*,
   and receives the corpus totals (:mod:`.tallies`).
3. A task builds the block's automaton from these totals (:mod:`.automaton`) and runs it over the tokens.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from locusrank.llm import packets, tallies
from locusrank.llm.automaton import (
    END_TOKEN,
    Automaton,
    NgramLevel,
    Smoothing,
    iter_ngram_levels,
)
from locusrank.llm.hashing import hash_strings, split_words
from locusrank.llm.tiles import map_groups
from locusrank.llm.workers import (
    chunk_slices,
    map_batches,
    sizes_to_offsets,
    sanitize_text,
)
from locusrank.plans.joins import union_all
from locusrank.plans.scratch import (
    freeing_shuffles,
    materialize,
    materialize_with_metrics,
    temporary_tables,
)

BLOCK_BYTES = 4 << 20
# Sized so that each shard receives about as many n-grams as there are tokens in two blocks.
_TEXT_BYTES_PER_SHARD_ENTRY = 3

_BLOCKS_SCHEMA = "doc_ids array<long>, lengths array<int>, training array<boolean>, words binary, tokens binary, size long"
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    caution: float = 8.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every ``text`` with an n-gram model trained on the rows where ``training`` is true.

    Each text is tokenised into ASCII-lowercased words followed by an end token. Returns, for every input row,
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the unigram log10
    probability), ``score`` (the log10 probability under the model of the given ``order``) and ``perplexity``. See
    :class:`Smoothing` for ``caution``. Words and n-grams are identified by 64-bit hashes.

    A null or empty text consists of just the end token, and a null ``training`` is treated as false. Duplicate rows all
    count in training and are all returned, null ids are preserved, and other columns are ignored. Without training
    rows every score is 0, and empty input gives empty output. A task's memory use is about 40 times ``block_bytes``, or
    40 times the size of any longer text, since texts are scored whole. Results do not depend on block boundaries or
    row order.
    """
    if order < 1 or not caution > 0:
        raise ValueError("order must be at least 1, and caution positive")
    texts = docs.select(
        col("doc_id").cast("long"), sanitize_text("text"), training.eqNullSafe(True)
    )
    blocks = map_batches(
        texts, lambda batches: _tokenise_batches(batches, block_bytes), _BLOCKS_SCHEMA
    )
    with freeing_shuffles(docs.sparkSession), temporary_tables() as keep:
        blocks = blocks.withColumn("block", monotonically_increasing_id())
        blocks, corpus_metrics = materialize_with_metrics(
            blocks, tokens=_sum_or_zero("size")
        )
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_shards = max(
            4 * num_partitions,
            corpus_metrics["tokens"] * _TEXT_BYTES_PER_SHARD_ENTRY // block_bytes,
        )

        unigram_counts = _count_corpus_ngrams(blocks, 0, num_shards)
        unigram_counts, vocab_metrics = materialize_with_metrics(
            unigram_counts,
            tokens=_sum_or_zero("seen"),
            distinct=_sum_or_zero("distinct"),
        )
        higher_order_counts = [
            materialize(_count_corpus_ngrams(blocks, level, num_shards))
            for level in range(1, order)
        ]
        smoothing = Smoothing(
            vocab_metrics["tokens"], vocab_metrics["distinct"], caution
        )

        def score_groups(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (_score_block(group, order, smoothing) for group in groups)

        blocks_and_counts = union_all(
            [blocks, unigram_counts, *higher_order_counts]
        ).drop("size", "training", "seen", "distinct")
        scores = keep(
            materialize(
                map_groups(blocks_and_counts, "block", score_groups, _SCORES_SCHEMA)
            )
        )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _sum_or_zero(column_name: str) -> Column:
    return coalesce(F.sum(column_name), lit(0))


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per tokenised block, carrying each batch's remaining rows over to the next batch."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        *full_chunks, last_chunk = chunk_slices(
            pc.binary_length(rows[1]).to_numpy() + 16, block_bytes, len(rows)
        )
        yield from (_block(*rows[chunk].columns) for chunk in full_chunks)
        remainder = [rows[last_chunk]]
    yield from (_block(*rows.columns) for rows in remainder)


def _block(doc_ids: pa.Array, texts: pa.Array, training: pa.Array) -> pa.RecordBatch:
    """Tokenise texts into a single block row.

    The end token comes first in the vocabulary and uses the hash of the empty string. Words follow in descending
    frequency, so that common words get small ids.
    """
    tokenised = split_words(pc.ascii_lower(texts))
    by_frequency = np.argsort(-np.bincount(tokenised.sequence), kind="stable")
    word_ids = np.empty(len(by_frequency), np.int32)
    word_ids[by_frequency] = np.arange(1, len(word_ids) + 1)
    tokens = np.insert(
        word_ids[tokenised.sequence], sizes_to_offsets(tokenised.counts)[1:], END_TOKEN
    )
    word_hashes = np.concatenate(
        [hash_strings(pa.array([""])), hash_strings(tokenised.distinct)[by_frequency]]
    )
    doc_columns = {
        "doc_ids": doc_ids,
        "lengths": pa.array(tokenised.counts + 1, pa.int32()),
        "training": training,
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(texts)], values)
        for name, values in doc_columns.items()
    }
    return pa.record_batch(
        {
            **row,
            "words": [word_hashes.tobytes()],
            "tokens": [packets.pack(tokens)],
            "size": [len(tokens)],
        }
    )


def _count_corpus_ngrams(blocks: DataFrame, level: int, num_shards: int) -> DataFrame:
    """Return the corpus-wide training counts of one level's n-grams for each block and shard, in key order."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_count_requests(block, level, num_shards)
            for batch in batches
            for block in batch.to_struct_array()
        )

    requests = map_batches(
        blocks.drop("doc_ids"), build_requests, tallies.REQUEST_SCHEMA
    )
    return tallies.aggregate_count_requests(requests).withColumn("level", lit(level))


def _build_count_requests(
    block: pa.StructScalar, level: int, num_shards: int
) -> pa.RecordBatch:
    ngrams = next(islice(_iter_block_levels(block), level, None))
    is_training = np.repeat(
        block["training"].values.to_numpy(zero_copy_only=False), block["lengths"].values
    )
    counts = np.bincount(
        ngrams.ending_at[is_training & (ngrams.ending_at >= 0)],
        minlength=len(ngrams.keys),
    )
    return tallies.build_count_requests(block["block"], ngrams.keys, counts, num_shards)


def _score_block(
    group: pa.RecordBatch, order: int, smoothing: Smoothing
) -> pa.RecordBatch:
    (block,) = group.filter(group["shard"].is_null()).to_struct_array()
    responses = group.select(["level", "shard", "counts"])
    levels = list(islice(_iter_block_levels(block), order))
    counts = [
        tallies.unpack_totals(
            ngrams.keys, responses.filter(pc.equal(responses["level"], level))
        )
        for level, ngrams in enumerate(levels)
    ]
    tokens = levels[0].ending_at
    lengths = block["lengths"].values.to_numpy().astype(np.int64)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, sizes_to_offsets(lengths)[:-1])

    return pa.record_batch(
        {
            "doc_id": block["doc_ids"].values,
            "n_tokens": lengths,
            "n_known": sum_per_text(np.minimum(counts[0], 1)[tokens]),
            "train_tokens": np.full(len(lengths), smoothing.tokens),
            "base_score": sum_per_text(
                np.log10(smoothing.single_words(counts[0]))[tokens]
            ),
            "score": sum_per_text(
                Automaton(levels, counts, smoothing).traverse(tokens)
            ),
        }
    )


def _iter_block_levels(block: pa.StructScalar) -> Iterator[NgramLevel]:
    return iter_ngram_levels(
        np.frombuffer(block["words"].as_py(), np.uint64),
        packets.unpack(block["tokens"], np.int32),
    )
