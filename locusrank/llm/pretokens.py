"""Pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes independently."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from locusrank.llm.workers import code_points, utf8_bytes

# The split pattern of GPT-2 style vocabularies, and the contraction suffixes it matches after an apostrophe.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _NUMBER, _SPACE = 1, 2, 3
_SURROGATES = range(0xD800, 0xE000)


class PreTokenizer:
    """Vectorized implementation of ``PATTERN`` that splits a batch of texts at character class transitions.

    Regex engines differ in their Unicode version, so the classes come from the tokenizer's own engine:
    ``filter_chars(character_class, text)`` returns the characters in the text that belong to the class.
    """

    def __init__(self, filter_chars: Callable[[str, str], str]) -> None:
        characters = (
            np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
            .tobytes()
            .decode("utf-32-le")
        )
        self._classes = np.zeros(sys.maxunicode + 1, np.uint8)
        for code, character_class in (
            (_LETTER, r"\p{L}"),
            (_NUMBER, r"\p{N}"),
            (_SPACE, r"\s"),
        ):
            self._classes[list(map(ord, filter_chars(character_class, characters)))] = (
                code
            )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens, returned as zero-copy views of the input."""
        data, offsets = utf8_bytes(texts)
        character_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        text_boundaries = np.zeros(len(character_offsets), bool)
        text_boundaries[np.searchsorted(character_offsets, offsets)] = True
        token_offsets = character_offsets[
            self._cuts(code_points(data), text_boundaries)
        ]
        pretokens = pa.StringArray.from_buffers(
            len(token_offsets) - 1,
            pa.py_buffer(token_offsets.astype(np.int32)),
            pa.py_buffer(data),
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, offsets), pretokens
        )

    def _cuts(self, char_codes: np.ndarray, text_boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of splits before each character and after the last, including those in ``text_boundaries``."""
        classes = self._classes[char_codes]
        split_mask = text_boundaries.copy()
        split_mask[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run. A space prefixes the next token; other whitespace is its own token.
        last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~text_boundaries[1:-1]
        )
        split_mask[:-2] |= last_space
        split_mask[1:-1] &= ~(last_space & (char_codes[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((char_codes == ord("'")) & split_mask[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~text_boundaries[matches + offset]]
                matches = matches[char_codes[matches + offset] == ord(letter)]
            split_mask[matches + 1] = False
            split_mask[matches + 1 + len(suffix)] = True
        return split_mask
