"""Prefix filtering for texts that signatures cannot separate, such as templated pages. No similar pair is missed.

With each set sorted by ascending shingle frequency, two similar sets must share a shingle in their prefixes: from
their first common shingle onward, each needs enough shingles to reach the required overlap (Xiao, Wang, Lin and Yu,
2008). Template shingles sort last in every page, so a shared template does not produce candidate pairs, while a page
and its duplicate match immediately.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from locusrank.llm import tallies
from locusrank.llm.tiles import map_groups
from locusrank.plans.joins import union_all

BLOCK_SHINGLES = 1 << 19
_RAREST_SCHEMA = "node long, key long, holders long, size long, reach long"


def find_rarest_shingles(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each set's prefix shingles, given materialized rows of ``node``, ``member`` and ``shingles``.

    Each output row has the ``node``, the shingle hash (``key``), its document frequency (``holders``), the set's
    ``size``, and the largest set size that can still match from that position (``reach``). Two sets with at least
    ``threshold_pct`` percent similarity share a key where each set's size is at most the other's ``reach``, so the
    smaller set's size is also at most its own ``reach``.

    Sets are processed in blocks of about ``BLOCK_SHINGLES`` shingles, which look up global frequencies through
    :mod:`.tallies`. This prevents shingles from templates or heavily duplicated texts from becoming hot keys.
    """
    n_blocks = (
        sets_df.agg(F.sum(F.size("shingles"))).first()[0] or 0
    ) // BLOCK_SHINGLES + 1

    def build_requests(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups:
            yield tallies.build_count_requests(
                block["block"][0],
                *np.unique(_flatten_shingles(block), return_counts=True),
                shards=n_blocks
            )

    sets_df = sets_df.select(
        pmod(xxhash64("member"), lit(n_blocks)).alias("block"), "node", "shingles"
    )
    responses_df = tallies.aggregate_count_requests(
        map_groups(sets_df, "block", build_requests, tallies.REQUEST_SCHEMA)
    )
    combined_df = union_all([sets_df, responses_df.select("block", "shard", "counts")])
    return map_groups(
        combined_df,
        "block",
        lambda groups: (
            _find_rarest_in_block(block, threshold_pct) for block in groups
        ),
        _RAREST_SCHEMA,
    )


def _flatten_shingles(sets: pa.RecordBatch) -> np.ndarray:
    return sets["shingles"].flatten().to_numpy().view(np.uint64)


def _find_rarest_in_block(block: pa.RecordBatch, threshold_pct: int) -> pa.RecordBatch:
    """Compute prefixes from a block's sets and count responses. Shingles unique to one set cannot match, so drop them."""
    sets = block.filter(block["shard"].is_null())
    unique_keys, key_idx = np.unique(_flatten_shingles(sets), return_inverse=True)
    totals = tallies.unpack_totals(unique_keys, block)
    is_shared = totals[key_idx] > 1
    key_idx = key_idx[is_shared]
    set_idx = pc.list_parent_indices(sets["shingles"]).to_numpy()[is_shared]
    key_idx = key_idx[np.lexsort([key_idx, totals[key_idx], set_idx])]
    keys = unique_keys[key_idx].view(np.int64)
    doc_freqs = totals[key_idx]

    size = sets["shingles"].value_lengths().to_numpy().astype(np.int64)[set_idx]
    n_remaining = np.searchsorted(set_idx, set_idx, "right") - np.arange(len(set_idx))
    max_size = n_remaining * (100 + threshold_pct) // threshold_pct - size
    columns = {
        "node": sets["node"].take(set_idx),
        "key": keys,
        "holders": doc_freqs,
        "size": size,
        "reach": max_size,
    }
    return pa.record_batch(columns).filter(100 * n_remaining >= threshold_pct * size)
