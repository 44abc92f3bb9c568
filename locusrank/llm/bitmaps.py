"""Build the prefix trie for one shard of conversations using vertical bitmaps.

A conversation is encoded as a *path*: the concatenated digests of its turns. An inverted index maps each (position,
turn) to an integer bitmap of the shard's matching conversations. A node's members are also a bitmap. Intersecting it
with the postings for the next position gives the node's children, and its popcount gives the number of members.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from os.path import commonprefix

import xxhash

DIGEST_BYTES = 16


@dataclass(slots=True)
class Node:
    """A shard's partial aggregate for a trie node. Merge by summing the counts and taking the minimum ``conv_id``."""

    node: bytes
    parent: bytes | None
    depth: int
    conv_id: int
    parent_conv_id: int | None
    n_convs: int
    ends: list[int]
    shared: bool
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0


class Shard:
    """A contiguous range of conversations sorted by path, lying between ``prev_path`` and ``next_path``.

    A node's members are contiguous in this order, so only nodes on the first or last path can be ``shared`` with other
    shards. The last shard containing a node *owns* it, and counts it towards the child, leaf and stored-text totals.
    If the node has children, the owner sees that it does, because a path sorts before its continuations.
    """

    def __init__(
        self,
        conversations: Sequence[tuple[int, bytes, list[int]]],
        prev_path: bytes | None,
        next_path: bytes | None,
    ) -> None:
        # Bits are assigned in id order, so a bitmap's lowest set bit corresponds to its smallest id.
        self._ids, self._paths, self._sizes = zip(*sorted(conversations))
        self._postings = defaultdict(int)
        self._ending = defaultdict(int)
        for bit, path in enumerate(self._paths):
            self._ending[len(path) // DIGEST_BYTES] |= 1 << bit
            for position in range(len(path) // DIGEST_BYTES):
                self._postings[position, _get_turn_digest(path, position)] |= 1 << bit
        self._borders = self._border(min(self._paths), prev_path), self._border(
            max(self._paths), next_path
        )

    def nodes(self) -> Iterator[Node]:
        """Yield nodes in post-order. The stack holds each open node and its members not yet assigned to a child."""
        all_members = (1 << len(self._ids)) - 1
        stack = [self._open(None, all_members, b"", 0)]
        while stack:
            node, unassigned = stack.pop()
            if unassigned:
                first = _lowest_bit(unassigned)
                turn = _get_turn_digest(self._paths[first], node.depth)
                child = unassigned & self._postings[node.depth, turn]
                stack += (node, unassigned ^ child), self._open(
                    node, child, turn, self._sizes[first][node.depth]
                )
                continue
            if stack:
                stack[-1][0].n_leaves += node.n_leaves
                stack[-1][0].saved_tokens += node.saved_tokens
            yield node

    def _open(
        self, parent: Node | None, members: int, turn: bytes, num_tokens: int
    ) -> tuple[Node, int]:
        depth = parent.depth + 1 if parent else 0
        in_prev_shard, in_next_shard = (
            depth <= prefix_len and bool(members & bit)
            for bit, prefix_len in self._borders
        )
        ending = members & self._ending[depth]
        is_owned = not in_next_shard
        node = Node(
            node=xxhash.xxh3_128_digest(parent.node + turn if parent else b""),
            parent=parent and parent.node,
            depth=depth,
            conv_id=self._ids[_lowest_bit(members)],
            parent_conv_id=parent.conv_id if parent and not parent.shared else None,
            n_convs=members.bit_count(),
            ends=[self._ids[bit] for bit in _bits(ending)],
            shared=in_prev_shard or in_next_shard,
            n_leaves=int(is_owned and ending == members),
            saved_tokens=(members.bit_count() - is_owned) * num_tokens,
        )
        if parent:
            parent.n_children += is_owned
        return node, members ^ ending

    def _border(self, path: bytes, adjacent: bytes | None) -> tuple[int, int]:
        """Return a boundary path's bitmask and the depth of its common prefix with ``adjacent`` (-1 if ``None``)."""
        return 1 << self._paths.index(path), (
            -1
            if adjacent is None
            else len(commonprefix([path, adjacent])) // DIGEST_BYTES
        )


def _get_turn_digest(path: bytes, position: int) -> bytes:
    return path[position * DIGEST_BYTES : (position + 1) * DIGEST_BYTES]


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest_bit(bits)
        bits &= bits - 1
