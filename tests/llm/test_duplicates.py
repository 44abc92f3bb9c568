"""Tests for text, vector and line deduplication against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count_if, lit, xxhash64

from locusrank.llm import balls, tiles
from locusrank.llm.bloom import BITS_PER_HASH, find_duplicate_candidates
from locusrank.llm.components import connected_components
from locusrank.llm.embedding_dedup import find_near_duplicate_vectors
from locusrank.llm.line_dedup import deduplicate_lines
from locusrank.llm.minhash import drop_near_duplicates, find_near_duplicate_texts
from locusrank.llm.rare_shingles import find_rarest_shingles
from locusrank.llm.signatures import NearDuplicateConfig
from locusrank.llm.stable_hash import StableHash, sketches
from locusrank.llm.workers import as_lists, as_matrix
from locusrank.plans.groups import MAX_GROUP_ROWS
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EMBEDDINGS,
    documents,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import assert_same_rows, make_df, settings


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the row count of each tile compared during the test."""
    sizes, original_map_tiles = [], tiles.map_tiles

    def spy_map_tiles(members_df, *args):
        sizes.extend(
            row["count"] for row in members_df.groupBy("tile").count().collect()
        )
        return original_map_tiles(members_df, *args)

    monkeypatch.setattr(tiles, "map_tiles", spy_map_tiles)
    return sizes


def test_connected_components_of_path_star_and_random_graphs(spark, either_plan):
    rng = random.Random(2)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(200, 300)),
        (7, 7),
        (-5, 2**62),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)]
    expected = plain.components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(make_df(spark, "one bigint, other bigint", edges))
    assert_same_rows(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )


@pytest.mark.parametrize(
    "scheme",
    [
        NearDuplicateConfig(),
        NearDuplicateConfig(3, 85),
        NearDuplicateConfig(chunk_errors=0),
        NearDuplicateConfig(chunk_errors=2),
    ],
)
def test_signatures_within_hamming_radius_share_a_key(scheme):
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 2**14, (500, scheme.symbols), dtype=np.int16)
    mutated = signatures.copy()
    for row in mutated[1:]:
        row[rng.choice(scheme.symbols, scheme.radius, replace=False)] += 1
    # Worst case: exceed each chunk's error tolerance in turn, using as few changes as possible.
    chunks = np.array_split(
        np.arange(scheme.symbols), scheme.radius // (scheme.chunk_errors + 1) + 1
    )
    mutated[
        0,
        np.concatenate([chunk[: scheme.chunk_errors + 1] for chunk in chunks])[
            : scheme.radius
        ],
    ] += 1
    original_keys, mutated_keys = (
        as_matrix(scheme.keys(as_lists(matrix))) for matrix in (signatures, mutated)
    )
    assert (original_keys == mutated_keys).any(axis=1).all()


def test_signature_distances_are_binomial():
    scheme = NearDuplicateConfig(shingle_words=1)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(start, start + 90))
        for pair in range(2000)
        for start in (0, 10)
    ]
    signatures = as_matrix(scheme.sketches(pa.array(texts)).field("signature"))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(128 * 0.2, rel=0.02)
    assert distances.var() == pytest.approx(128 * 0.2 * 0.8, rel=0.15)
    assert 0.02 < (distances > NearDuplicateConfig(miss_rate=0.05).radius).mean() < 0.06


def test_near_duplicate_texts_match_brute_force_in_bounded_tiles(
    spark, either_plan, tile_sizes
):
    rng = random.Random(3)
    base_text, mutated_text, shared_prefix = (
        generate_text(rng, n_words) for n_words in (150, 200, 60)
    )
    texts = [mutate_text(rng, base_text, rng.randrange(9)) for _ in range(150)]
    texts += [mutated_text := mutate_text(rng, mutated_text, 3) for _ in range(40)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(30))}" for _ in range(60)
    ] + [base_text.upper()] * 20
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result_df = find_near_duplicate_texts(
            documents(spark, texts.items()),
            NearDuplicateConfig(3, 85),
            block_shingles=20 * 512,
        )
    roots = plain.text_components(texts, 3, 85)
    assert_same_rows(
        result_df,
        [
            (doc_id, len(plain.shingles(texts[doc_id], 3)), root, doc_id == root)
            for doc_id, root in roots.items()
        ],
    )
    assert max(tile_sizes) < 70


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, tile_sizes):
    rng = random.Random(4)
    original = generate_text(rng, 300)
    result_df = find_near_duplicate_texts(
        documents(
            spark, [(doc_id, mutate_text(rng, original, 1)) for doc_id in range(1500)]
        )
    )
    assert result_df.select("component_id").distinct().collect() == [(0,)]
    assert not tile_sizes


def test_finds_near_duplicates_in_templated_pages_without_comparing_all_pairs(
    spark, tile_sizes
):
    rng = random.Random(14)
    template = generate_text(rng, 200)
    texts = [f"{template} {generate_text(rng, 60)}" for _ in range(1500)]
    result_df = find_near_duplicate_texts(
        documents(spark, enumerate([*texts, mutate_text(rng, texts[7], 1)]))
    )
    assert_same_rows(
        result_df.filter("NOT kept").select("doc_id", "component_id"), [(1500, 7)]
    )
    assert sum(tile_sizes) < 20


@pytest.mark.parametrize("own_words", [40, 60])
def test_deduplicating_recrawled_site_scales_linearly(spark, tile_sizes, own_words):
    rng, tile_row_counts = random.Random(15), []
    template = generate_text(rng, 200)
    for n_pages in (700, 1400):
        texts = [f"{template} {generate_text(rng, own_words)}" for _ in range(n_pages)]
        texts += [mutate_text(rng, text, rng.randint(1, 3)) for text in texts]
        result_df = find_near_duplicate_texts(
            documents(spark, enumerate(texts), clashing=False)
        )
        assert_same_rows(
            result_df.select("doc_id", "component_id"),
            [(doc_id, doc_id % n_pages) for doc_id in range(2 * n_pages)],
        )
        tile_row_counts.append(sum(tile_sizes) - sum(tile_row_counts))
    assert (
        tile_row_counts[1] <= 2.2 * tile_row_counts[0] + 20
        and tile_row_counts[1] < 1400
    )


def test_templated_pages_with_variable_length_suffixes_match_brute_force(
    spark, either_plan
):
    rng = random.Random(16)
    template = generate_text(rng, 100)
    texts = [
        f"{mutate_text(rng, template, index % 2)} {generate_text(rng, rng.randrange(45))}"
        for index in range(250)
    ]
    texts += [mutate_text(rng, text, rng.randrange(4)) for text in texts[:150]]
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    with settings(spark, {MAX_GROUP_ROWS: "400"}):
        result_df = find_near_duplicate_texts(documents(spark, texts.items()))
    assert_same_rows(
        result_df.select("doc_id", "component_id"),
        plain.text_components(texts, 5, 80).items(),
    )


@pytest.mark.parametrize("percent", [50, 85])
def test_similar_sets_share_a_rare_shingle_within_size_bounds(
    spark, monkeypatch, percent
):
    monkeypatch.setattr("locusrank.llm.rare_shingles.BLOCK_SHINGLES", 100)
    rng = random.Random(percent)
    shingle_sets = [set(rng.sample(range(24), rng.randint(1, 24))) for _ in range(150)]
    shingle_table = pa.table(
        {
            "node": range(150),
            "member": range(150),
            "shingles": list(map(list, shingle_sets)),
        }
    )
    result_df = find_rarest_shingles(spark.createDataFrame(shingle_table), percent)
    size_bounds = {(row.node, row.key): row.reach for row in result_df.collect()}
    for (id_a, a), (id_b, b) in combinations(enumerate(shingle_sets), 2):
        if 100 * len(a & b) >= percent * len(a | b):
            assert any(
                size_bounds.get((id_a, key), 0) >= len(b)
                and size_bounds.get((id_b, key), 0) >= len(a)
                for key in a
            )


def test_threshold_is_inclusive_and_edge_case_rows_are_not_merged(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{index}" for index in range(n_shingles + 4))

    rows = [
        (100, make_text("a", 100)),
        (101, make_text("a", 80)),
        (102, make_text("b", 100)),
        (103, make_text("b", 79)),
    ]
    rows += [
        *make_edge_case_rows(),
        (104, "TWO \n words"),
        (105, "É"),
        (106, "é"),
        (107, ""),
        (108, "a row without an id"),
    ]
    result_rows = find_near_duplicate_texts(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in result_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {row.doc_id: row.component_id for row in result_rows if not row.kept} == {
        101: 100,
        104: 5,
    }


def test_drop_near_duplicates_keeps_one_row_per_component(spark, either_plan):
    rows = [
        (3, "same text"),
        (2, "Same text"),
        (2, "Same text"),
        (4, None),
        (5, None),
        (None, "same text"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), rows[2:])


def exact_vector_groups(matrix: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    roots = np.arange(len(matrix))
    while not np.array_equal(
        roots, next_roots := np.array([roots[row].min() for row in adjacency])
    ):
        roots = next_roots
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots.tolist())
    ]


def test_near_duplicate_vectors_match_brute_force_in_bounded_tiles(
    spark, either_plan, tile_sizes, monkeypatch
):
    monkeypatch.setattr(balls, "LEAST_MEMBERS", 4)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))[np.minimum(rng.integers(0, 60, 300), 39)]
    noise = rng.normal(0, 0.25, centres.shape) * rng.choice([1, 1, 0.2], (300, 1))
    matrix = ((centres + noise) * rng.uniform(0.1, 9, (300, 1))).astype(np.float32)
    matrix[:40], labels = matrix[40], rng.integers(0, 2, 300)

    vectors_df = spark.createDataFrame(
        table(EMBEDDINGS, zip(range(300), matrix, labels))
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["vector", "space", "node", "fingerprint"], lit("extra"))
    )
    assert_same_rows(
        find_near_duplicate_vectors(vectors_df, block_rows=16),
        exact_vector_groups(matrix, labels),
    )
    assert max(tile_sizes) < 60


@pytest.mark.parametrize("noise, share_compared", [(0.05, 0.01), (0.2, 1.1)])
def test_vector_cluster_avoids_redundant_comparisons(
    spark, monkeypatch, noise, share_compared
):
    comparison_counts = []
    original_map_tiles = tiles.map_tiles

    def spy_map_tiles(members_df, *args):
        if "side" in members_df.columns:
            count_exprs = (
                count_if(col("side") == side)
                for side in (tiles.HOME, tiles.GUEST, tiles.PEER)
            )
            for _, n_left, n_right, n_self_join in (
                members_df.groupBy("tile").agg(*count_exprs).collect()
            ):
                comparison_counts.append(
                    n_left * n_right + n_self_join * (n_self_join - 1) // 2
                )
        return original_map_tiles(members_df, *args)

    monkeypatch.setattr(tiles, "map_tiles", spy_map_tiles)
    rng = np.random.default_rng(17)
    labels = np.zeros(5500, np.int32)
    cluster = rng.normal(size=64) + rng.normal(0, noise, (5000, 64))
    matrix = np.vstack([rng.normal(size=(500, 64)), cluster]).astype(np.float32)
    vectors_df = spark.createDataFrame(
        pa.table(
            {"vec_id": range(5500), "embedding": as_lists(matrix), "label": labels}
        )
    )
    assert_same_rows(
        find_near_duplicate_vectors(vectors_df), exact_vector_groups(matrix, labels)
    )
    assert sum(comparison_counts) <= share_compared * 5000 * 4999 / 2


def test_vector_dedup_handles_duplicate_rows_extreme_norms_and_null_ids(spark):
    columns = {
        "vec_id": [1, 1, 2, 3, None],
        "embedding": [[1.0, 1]] * 2 + [[1e300] * 2, [1e-310] * 2, [1, 1]],
    }
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(pa.table({**columns, "label": ["x"] * 5}))
    )
    assert_same_rows(
        result_df,
        [(1, 3, 1, True)] * 2
        + [(2, 3, 1, False), (3, 3, 1, False), (None, 0, None, True)],
    )


@pytest.mark.parametrize("rows", [100, 10**5, 10**8])
def test_recall_at_threshold_holds_across_dataset_sizes(rows):
    rng = np.random.default_rng(6)
    hash_family = StableHash.planned(0.93, 0.99, rows)
    bases = np.linalg.qr(rng.normal(size=(3000, 64, 2)))[0]
    left = bases[:, :, 0]
    right = bases @ [0.93, (1 - 0.93**2) ** 0.5]
    shares_bucket = (hash_family.buckets(left) == hash_family.buckets(right)).any(
        axis=1
    )
    passes_sketch_filter = (
        np.bitwise_count(sketches(left) ^ sketches(right)).sum(axis=1)
        <= hash_family.sketch_radius
    )
    assert (shares_bucket & passes_sketch_filter).mean() > 0.98


@pytest.mark.parametrize("capacities", [0.5, 10])
def test_bloom_filters_have_no_false_negatives_and_few_false_positives_at_any_size(
    spark, capacities
):
    max_bytes = 32 << 10
    n_distinct = int(capacities * max_bytes * 8 / BITS_PER_HASH)
    values_df = spark.range(0, n_distinct + 1000, 1, 7).select(
        (col("id") % n_distinct).alias("value")
    )
    candidates = (
        find_duplicate_candidates(
            values_df, xxhash64("value"), n_distinct + 1000, max_bytes
        )
        .toArrow()["value"]
        .to_numpy()
    )
    assert (candidates < 1000).sum() == 2000 and (
        candidates >= 1000
    ).sum() < 0.02 * n_distinct


@pytest.mark.parametrize("keep_first", [False, True])
def test_deduplicates_lines_across_documents(spark, either_plan, keep_first):
    rows = [
        (1, "own\n Footer\r\nfooter\n\nÉ\nab"),
        (2, "FOOTER\ntwice\ntwice\n\né\nab"),
        (3, "\tfooter \n\nÉ\nab\n"),
        (4, "twice"),
        (4, "twice"),
        (5, "footer"),
        (5, "other\nfooter"),
        (6, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = deduplicate_lines(
        docs_df, min_documents=3, min_length=3, keep_first=keep_first, with_counts=True
    )
    assert deduplicated_df.columns == [*docs_df.columns, "n_dropped"]
    assert (
        deduplicated_df.select("lines", "document").distinct().collect()
        == [("extra", "extra")]
        and "lines" in CONFLICTING_COLUMNS
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_lines", "n_dropped"),
        [
            (
                (1, "own\n Footer\r\n\nÉ\nab", 6, 1)
                if keep_first
                else (1, "own\n\nÉ\nab", 6, 2)
            ),
            (2, "twice\ntwice\n\né\nab", 6, 1),
            (3, "\nÉ\nab\n", 5, 1),
            *[(4, "twice", 1, 0)] * 2,
            (5, "", 1, 1),
            (5, "other", 2, 1),
            (6, "", 1, 0),
        ],
    )


def test_line_dedup_handles_documents_with_many_duplicate_lines(spark):
    shared_lines = [f"line {number}" for number in range(100_000)]
    rows = [
        (None, "\n".join(shared_lines)),
        (1, "\n".join([*shared_lines[::-1], "own"])),
    ]
    deduplicated_df = deduplicate_lines(documents(spark, rows), min_documents=2)
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [(None, ""), (1, "own")])
