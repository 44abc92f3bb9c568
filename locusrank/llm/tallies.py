"""Corpus-wide counts of 64-bit hashes, looked up by each block of texts for its own keys.

Each block sends its distinct keys and local counts to *shards*, which range-partition the key space. A shard sums the
counts and responds with the totals. A block sends each key once regardless of its frequency, so there are no hot keys.
Keys are shuffled as packed arrays, one per block and shard. Responses omit the keys and preserve request order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from locusrank.llm import packets
from locusrank.llm.tiles import map_groups
from locusrank.llm.workers import sizes_to_offsets

REQUEST_SCHEMA = "block long, shard long, gaps binary, counts binary"
_RESPONSE_SCHEMA = "block long, shard long, counts binary, seen long, distinct long"


def build_count_requests(
    block_id: pa.Int64Scalar, keys: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Pack a block's distinct unsigned ``keys`` into ``REQUEST_SCHEMA`` rows, delta-encoded to save space."""
    sort_idx = keys.argsort()
    keys, counts = keys[sort_idx], counts[sort_idx]
    shard_ids, starts = np.unique((keys >> 32) * shards >> 32, return_index=True)
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[starts] = keys[starts]
    offsets = [*starts, len(keys)]
    packed = {
        "gaps": packets.cut(deltas, offsets),
        "counts": packets.cut(counts, offsets),
    }
    return pa.record_batch(
        {
            "block": pa.repeat(block_id, len(starts)),
            "shard": shard_ids.view("i8"),
            **packed,
        }
    )


def aggregate_count_requests(requests_df: DataFrame) -> DataFrame:
    """Return one response row per request, with its ``block``, ``shard`` and total ``counts``.

    Summed over all rows, ``seen`` gives the total count and ``distinct`` the number of keys with a nonzero count.
    """
    return map_groups(
        requests_df,
        "shard",
        lambda groups: map(_sum_shard_counts, groups),
        _RESPONSE_SCHEMA,
    )


def unpack_totals(keys: np.ndarray, responses: pa.RecordBatch) -> np.ndarray:
    """Return the total count for each of a block's ``keys`` from its responses. Rows with a null shard are ignored."""
    totals = np.empty(len(keys), np.int64)
    totals[keys.argsort()] = packets.join(
        responses.select(["shard", "counts"]).drop_null().sort_by("shard")["counts"]
    )
    return totals


def _sum_shard_counts(shard: pa.RecordBatch) -> pa.RecordBatch:
    keys = [np.cumsum(packets.unpack(deltas, np.uint64)) for deltas in shard["gaps"]]
    _, key_idx = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(key_idx, packets.join(shard["counts"])).astype(np.int64)
    is_first_row = np.arange(len(shard)) == 0
    shard_stats = {
        "seen": is_first_row * totals.sum(),
        "distinct": is_first_row * np.count_nonzero(totals),
    }
    counts = packets.cut(totals[key_idx], sizes_to_offsets(list(map(len, keys))))
    return pa.record_batch(
        {
            "block": shard["block"],
            "shard": shard["shard"],
            "counts": counts,
            **shard_stats,
        }
    )
