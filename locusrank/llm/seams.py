"""Exact BPE encoding of long words, computed from short chunks.

Merging one pair at a time is quadratic in word length. However, a token sequence is the BPE encoding of its bytes if
and only if every adjacent pair is the encoding of its own bytes: the first merge across a token boundary would also
happen if that pair were encoded in isolation (Berglund and van der Merwe, 2023). A word can therefore be split
anywhere, even within a run of one character. Chunks are encoded separately, then a window of tokens around each
boundary is re-encoded until its outermost tokens are unchanged. This module does not use merge ranks; all tokens come
from the supplied encoder.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

CHUNK_BYTES = 48
_MAX_LOOKAHEAD_TOKENS = 8

Ids = list[int]


@dataclass
class _ChunkBoundary:
    """Merge state for two adjacent encoded chunks.

    ``left`` is the encoding of all bytes before ``right[taken:]``. It is extended until the boundary is stable.
    """

    left: Ids
    right: Ids
    taken: int = 0
    back: int = 2
    ahead: int = 2

    def is_open(self) -> bool:
        return self.taken < len(self.right)

    def around(self) -> Ids:
        return (
            self.left[-self.back :] + self.right[self.taken : self.taken + self.ahead]
        )

    def mend(self, reencoded: Ids) -> None:
        """Apply the re-encoded window from :meth:`around`, or widen the lookback if its first token changed."""
        original = self.around()
        if reencoded[0] != original[0] and self.back < len(self.left):
            self.back *= 2
            return
        self.left[-self.back :] = reencoded
        self.taken += self.ahead
        self.back, self.ahead = 2, min(2 * self.ahead, _MAX_LOOKAHEAD_TOKENS)
        if reencoded[-1] == original[-1]:
            self.left += self.right[self.taken :]
            self.taken = len(self.right)


def encode_in_chunks(
    words: Iterable[bytes],
    encode: Callable[[list[bytes]], list[Ids]],
    vocab: Mapping[int, bytes],
) -> list[Ids]:
    """Return the token ids that ``encode`` would produce for each whole word. ``vocab`` maps token ids to bytes.

    Adjacent chunks are merged pairwise, level by level, with ``encode`` calls batched across all boundaries in a level.
    Encodings are cached, so a repetitive word needs only a few.
    """
    cache: dict[bytes, Ids] = {}

    def encode_and_cache(segments: Iterable[bytes]) -> None:
        if uncached := list(set(segments).difference(cache)):
            cache.update(zip(uncached, encode(uncached)))

    def decode_window(boundary: _ChunkBoundary) -> bytes:
        return b"".join(map(vocab.__getitem__, boundary.around()))

    chunked = [
        [
            word[start : start + CHUNK_BYTES]
            for start in range(0, len(word), CHUNK_BYTES)
        ]
        for word in words
    ]
    encode_and_cache(chunk for chunks in chunked for chunk in chunks)
    encoded = [[list(cache[chunk]) for chunk in chunks] for chunks in chunked]
    while any(len(parts) > 1 for parts in encoded):
        boundaries = [
            _ChunkBoundary(*pair)
            for parts in encoded
            for pair in zip(parts[::2], parts[1::2])
        ]
        while boundaries := [boundary for boundary in boundaries if boundary.is_open()]:
            encode_and_cache(map(decode_window, boundaries))
            for boundary in boundaries:
                while boundary.is_open() and (
                    reencoded := cache.get(decode_window(boundary))
                ):
                    boundary.mend(reencoded)
        encoded = [parts[::2] for parts in encoded]
    return [token_ids for (token_ids,) in encoded]
