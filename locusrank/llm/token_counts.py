"""Map-side token counting with a two-tier lookup.

A text's token count is the sum of its pre-tokens' counts. The first tier is a broadcast hash table of token counts for
frequent pre-tokens. Misses fall back to the tokenizer, behind a per-worker cache that persists across tasks. No
shuffle is needed.
"""

import json
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Regex, Tokenizer, normalizers

from locusrank.llm.hashing import GOLDEN_GAMMA, mix64
from locusrank.llm.pretokens import PreTokenizer
from locusrank.llm.sampling import bounded_sample
from locusrank.llm.workers import (
    map_texts,
    sizes_to_offsets,
    text_chunks,
    utf8_bytes,
    sanitize_text,
)

CACHE_ENTRIES = 1 << 18
_MAX_KEY_BYTES = 15
_MAX_SAMPLED_TEXT_LENGTH = 16 << 10
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, sample_rows: int = 4000, table_bits: int = 19
) -> DataFrame:
    """Add ``n_tokens``, the number of ids ``tokenizers`` produces for ``text`` without adding special tokens.

    ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer and is read only on the driver. A special token
    in the text counts as one token. Null or empty text counts as 0. Rows are counted independently, so duplicates are
    preserved and empty input gives empty output. An existing ``n_tokens`` column is overwritten. A very long text is
    processed whole in its own chunk, using a few dozen times its size in memory.

    The lookup table has ``2 ** table_bits`` slots of 17 bytes and is populated from at most ``sample_rows`` texts of
    up to 16 KiB. Both parameters affect only performance, never the counts.
    """
    counter = TokenCounter(Path(tokenizer_path).read_text(encoding="utf-8"), table_bits)
    sample = bounded_sample(
        docs.select(sanitize_text("text").alias("text")), sample_rows
    )
    counter.learn_frequent(
        sample.filter(octet_length("text") <= _MAX_SAMPLED_TEXT_LENGTH).toArrow()[
            "text"
        ]
    )
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)
    return docs.withColumn(
        "n_tokens",
        map_texts(
            "text", lambda texts: pa.array(broadcast_counter.value.count(texts)), "long"
        ),
    )


class TokenCountTable:
    """A direct-mapped hash table from short pre-tokens to token counts. Keys are the raw bytes, so hits are exact."""

    def __init__(self, bits: int) -> None:
        self._bits = bits
        self._keys = np.zeros((2, 1 << bits), np.uint64)
        self._lengths = np.zeros(1 << bits, np.uint8)

    def fill(self, pretokens: pa.Array, get_token_count: Callable[[str], int]) -> None:
        """Insert pre-tokens, keeping the first when several hash to the same slot."""
        pretokens = pretokens.filter(
            pc.less_equal(pc.binary_length(pretokens), _MAX_KEY_BYTES)
        )
        head, tail, slots = self._place(pretokens)
        slots, first_indices = np.unique(slots, return_index=True)
        self._keys[:, slots] = head[first_indices], tail[first_indices]
        self._lengths[slots] = [
            get_token_count(pretoken)
            for pretoken in pretokens.take(first_indices).to_pylist()
        ]

    def look_up(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 for a miss."""
        head, tail, slots = self._place(pretokens)
        return self._lengths[slots] * (
            (self._keys[0][slots] == head) & (self._keys[1][slots] == tail)
        )

    def _place(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pre-token's first eight bytes, its next seven packed with its length, and its hash slot."""
        data, offsets = utf8_bytes(pretokens)
        starts = offsets[:-1]
        sizes = np.minimum(np.diff(offsets), _MAX_KEY_BYTES + 1)
        uint64_windows = np.ndarray(
            len(data) + 8, "<u8", np.pad(data, (0, 16)), strides=(1,)
        )
        head = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        tail = (
            uint64_windows[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
        ) | (sizes.astype(np.uint64) << 56)
        return (
            head,
            tail,
            (mix64(head + tail * GOLDEN_GAMMA) >> (64 - self._bits)).view(np.int64),
        )


class TokenCounter:
    """A two-tier token counter. The tokenizer and its cache are not pickled; workers build them on the first miss."""

    def __init__(self, tokenizer_json: str, table_bits: int) -> None:
        self._definition = tokenizer_json
        self._special = _build_special_token_pattern(json.loads(tokenizer_json))
        self._splitter = PreTokenizer(
            lambda char_class, text: normalizers.Replace(
                Regex(f"[^{char_class}]+"), ""
            ).normalize_str(text)
        )
        self._frequent = TokenCountTable(table_bits)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name != "_encoded_length"
        }

    def learn_frequent(self, texts: pa.ChunkedArray) -> None:
        pretokens = [
            self._splitter.split(chunk).flatten() for chunk in text_chunks(texts.chunks)
        ]
        frequencies = pc.value_counts(pa.chunked_array(pretokens, pa.string())).sort(
            "descending", by="counts"
        )
        self._frequent.fill(frequencies.field("values"), self._encoded_length)

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._special:
            return self._count_ordinary(texts)
        segments = pc.split_pattern_regex(texts, self._special)
        return _sum_lists(self._count_ordinary(segments.flatten()) + 1, segments) - 1

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pretokens = self._splitter.split(texts)
        counts = self._frequent.look_up(pretokens.flatten()).astype(np.int64)
        is_miss = counts == 0
        misses = pretokens.flatten().filter(is_miss).dictionary_encode()
        fallback_counts = np.fromiter(
            map(self._encoded_length, misses.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        counts[is_miss] = fallback_counts[misses.indices.to_numpy()]
        return _sum_lists(counts, pretokens)

    @cached_property
    def _encoded_length(self) -> Callable[[str], int]:
        model = Tokenizer.from_str(self._definition).model
        to_byte_alphabet = normalizers.ByteLevel().normalize_str

        def get_token_count(pretoken: str) -> int:
            return len(model.tokenize(to_byte_alphabet(pretoken)))

        get_cached_count = lru_cache(CACHE_ENTRIES)(get_token_count)
        return lambda pretoken: (
            get_cached_count(pretoken)
            if len(pretoken) <= 4 * _MAX_KEY_BYTES
            else get_token_count(pretoken)
        )


def _sum_lists(values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[lists.offsets.to_numpy()])


def _build_special_token_pattern(config: dict) -> str:
    """Build a regex matching the added tokens. Raise ValueError if the tokenizer's pre-tokenization is unsupported."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_input = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    if (
        not is_byte_level
        or alters_input
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "token counts need a byte-level BPE tokenizer that does not alter its input"
        )
    longest_first = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return "|".join(
        "".join(rf"\x{{{ord(character):x}}}" for character in content)
        for content in longest_first
    )
