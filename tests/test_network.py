"""Tests for building adjacency lists and counts from symbols and links, under the intended rules and each flaw."""

import random
from dataclasses import replace

import pytest

from locusrank import AS_WRITTEN, Rules
from locusrank.analysis.sensitivity import compute_changes_per_flaw
from locusrank.operators import network
from locusrank.operators.list_files import repair_lists
from locusrank.operators.mapping import map_identifiers
from locusrank.operators.network import (
    split_lists_into_chunks,
    map_links_to_genes,
    to_adjacency_lists,
)
from locusrank.operators.selection import find_contenders
from locusrank.operators.substrings import count_occurrences
from locusrank.operators.text_lists import (
    count_in_pairs,
    count_in_text,
    glued_items,
    glued_lists,
)
from locusrank.plans import groups
from locusrank.plans.scratch import materialize
from locusrank.workspace import Workspace
from tests import brute_force, small_study
from tests.odd_tables import make_edge_case_tables
from tests.small_study import link
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    make_df,
    settings,
    write_folder,
)


@pytest.fixture
def study(spark, tmp_path):
    def make_workspace(rules=Rules(), **tables):
        return Workspace(
            spark, write_folder(tmp_path, **small_study.tables(**tables)), rules
        )

    return make_workspace


def test_mapping_ignores_case_and_selects_smallest_id_for_species(spark):
    genes = make_df(
        spark, "gene_list", [("Aaα",), ("AAA ",), ("NA",), ("",), (None,), ("straße",)]
    )
    aliases = [
        ("AAΑ", "9606.P8"),
        ("aaα", "9606.P3"),
        ("aaα", "96061.P1"),
        ("AAA", "9606.P4"),
        ("NA", "9606.P5"),
    ]
    aliases = make_df(spark, "protein_aliases", [*aliases, ("STRASSE", "9606.P6")])
    assert_same_rows(
        map_identifiers(genes, aliases),
        [("Aaα", "9606.P3", 2), ("straße", "9606.P6", 1)],
    )
    assert_same_rows(
        map_identifiers(genes, aliases, Rules(species=96061)), [("Aaα", "96061.P1", 1)]
    )


def test_small_study_adjacency_lists_and_counts(study):
    data = study()
    assert_same_rows(
        to_adjacency_lists(data.network).select("gene", "interactors"),
        small_study.INTERACTOR_LISTS,
    )
    assert_same_rows(
        data.counts,
        [("SEED1", 2, 0, 2), ("SEED2", 1, 0, 1), ("AAA", 3, 2, 1), ("BBB", 2, 1, 1)],
    )


def test_builds_one_sorted_list_per_hub_or_raises_if_too_long(spark, monkeypatch):
    names = [f"G{i}" for i in range(100)]
    pairs = make_df(
        spark,
        "gene string, neighbour string",
        [*(("HUB", name) for name in names), ("G1", "HUB")],
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(
            to_adjacency_lists(pairs),
            [("HUB", ", ".join(sorted(names)), 100), ("G1", "HUB", 1)],
        )
        monkeypatch.setattr(groups, "MAX_TEXT_BYTES", 100)
        with pytest.raises(groups.TextTooLongError, match="HUB"):
            to_adjacency_lists(pairs)


def test_weak_link_breaks_tie_without_strength_threshold(study):
    decisions = study(Rules(min_strength=None)).decisions()
    assert_same_rows(
        decisions.filter("wins AND loci = 4").select("gene", "secondary_ppi_count"),
        [("CCC", 1)],
    )


def test_null_score_is_not_evidence_and_duplicate_links_are_kept(study):
    data = study(
        protein_links=[link("AAA", "BBB", 200, None, 0)] * 2
        + [link("AAA", "CCC", None, None, 0)]
    )
    edges = map_links_to_genes(data.links, data.mapping).select(
        "gene2", "has_evidence", "strength", "confident"
    )
    assert_same_rows(
        edges, [("BBB", True, None, False)] * 2 + [("CCC", False, None, False)]
    )


def test_concatenated_lists_and_counts(study):
    data = study()
    lists = glued_lists(data.links, data.mapping)
    expected = {
        "SEED1": ("AAA, BBB,AAA, BBB", 0, 3),
        "SEED2": ("AAA,AAA", 0, 1),
        "AAA": ("SEED1, SEED2, BBB,SEED1, BBB", 3, 1),
        "BBB": ("SEED1, AAA, CCC,SEED1, CCC", 2, 1),
        "CCC": ("BBB,BBB", 0, 0),
        **dict.fromkeys(["NOMAP", "LONE", "DDD"], (None, 0, 0)),
    }
    lists_with_counts = lists.join(count_in_text(data.scored, lists), "gene", "right")
    assert_same_rows(
        lists_with_counts, [(gene, *values) for gene, values in expected.items()]
    )


def test_one_way_link_leaves_na_placeholders_in_concatenated_lists(study):
    data = study(protein_links=[link("AAA", "BBB", 1, 0, 0)])
    assert_same_rows(
        glued_lists(data.links, data.mapping), [("AAA", "NA,BBB"), ("BBB", "AAA,NA")]
    )


def test_concatenated_list_keeps_duplicates_of_symbol_ending_in_na(spark):
    mapping = make_df(
        spark, "gene string, protein_id string", [("A", "1"), ("LMNA", "2"), ("B", "3")]
    )
    links = [
        {"protein1": "1", "protein2": target, "database": 5} for target in "2222233333"
    ]
    lists = glued_lists(make_df(spark, "protein_links", links), mapping)
    assert_same_rows(lists.filter("gene = 'A'"), [("A", "NA,LM LM LM LM LM B, B")])


def test_hub_concatenation_and_counts_are_unchanged_by_bounded_slicing(
    spark, monkeypatch
):
    rng = random.Random(0)
    names = [
        "HUB",
        *sorted(
            {
                "".join(rng.choices(["A", "B", "NA", ", ", ",", " "], k=3))
                for _ in range(200)
            }
        ),
    ]
    mapping = make_df(
        spark,
        "gene string, protein_id string",
        [(name, str(i)) for i, name in enumerate(names)],
    )
    edges = [rng.sample(["0", str(rng.randrange(len(names)))], 2) for _ in range(400)]
    links = make_df(
        spark,
        "protein_links",
        [{"protein1": a, "protein2": b, "database": 1} for a, b in edges],
    )
    scored = make_df(
        spark, "scored_genes", [(1, name, float(i % 4)) for i, name in enumerate(names)]
    )
    full_lists = materialize(glued_lists(links, mapping))
    counts = count_in_text(scored, full_lists).collect()
    assert_same_rows(
        count_in_pairs(
            scored, materialize(glued_items(links, mapping)), AS_WRITTEN, "position"
        ),
        counts,
    )
    monkeypatch.setattr(network, "STRETCH_CHARACTERS", 5)
    assert_same_rows(count_in_text(scored, full_lists), counts)

    slice_sizes = []
    original_in_slices = groups.in_slices

    def slice_and_record_sizes(*args):
        sliced = original_in_slices(*args)
        slice_sizes.extend(
            row["count"] for row in sliced.groupBy(groups.SLICE).count().collect()
        )
        return sliced

    monkeypatch.setattr(groups, "in_slices", slice_and_record_sizes)
    with settings(spark, {groups.MAX_GROUP_ROWS: "20"}):
        assert_same_rows(glued_lists(links, mapping), full_lists.collect())
    assert max(slice_sizes) <= 20


def test_splits_long_list_into_bounded_chunks_preserving_items(spark):
    items = [f"G{i}\U0001d400" if i % 5 else "" for i in range(20_001)]
    chunks = split_lists_into_chunks(
        make_df(spark, "interactor_lists", [("HUB", ", ".join(items))])
    ).collect()
    assert max(len(row.interactors) for row in chunks) < network.STRETCH_CHARACTERS + 10
    assert sorted(
        item for row in chunks for item in row.interactors.split(", ")
    ) == sorted(items)


@pytest.mark.parametrize(
    ("flaw", "expected"),
    [
        ("substring_matches", {"G": (3, 1), "BARE": (0, 0)}),
        ("null_matches", {"G": (1, 1), "BARE": (0, 1)}),
        ("count_repeats", {"G": (1, 2), "BARE": (0, 0)}),
        ("glued_lists", {"G": (1, 0), "BARE": (0, 0)}),
    ],
)
def test_counts_with_each_flaw_in_isolation(spark, flaw, expected):
    scored = make_df(
        spark,
        "scored_genes",
        [(1, "QX", 1.0), (1, "UNLISTED", 1.0), (1, "G"), (2, "G"), (2, "BARE")],
    )
    lists = make_df(
        spark, "interactor_lists", [("G", "QX2, BQX1, QX"), ("QX", "G,QX2")]
    )
    counts = count_in_text(scored, lists, Rules(**{flaw: True})).filter(
        "gene IN ('G', 'BARE')"
    )
    assert_same_rows(counts, [(gene, *values) for gene, values in expected.items()])


def test_padded_symbol_change_is_attributed_only_to_substring_matching(spark):
    mapping = make_df(
        spark,
        "gene string, protein_id string",
        [("A", "1"), ("K ", "2"), ("K", "3"), ("X", "4")],
    )
    strong_scores = {"coexpression": 900, "experiments": 0, "database": 0}
    links = make_df(
        spark,
        "protein_links",
        [{"protein1": a, "protein2": b, **strong_scores} for a, b in ("12", "34")],
    )
    scored = make_df(
        spark,
        "scored_genes",
        [(1, "A", None, 0.5), (1, "B", None, 0.5), (2, "K", 1.0, 0.5)],
    )
    changes = compute_changes_per_flaw(find_contenders(scored), scored, links, mapping)
    assert_same_rows(changes, [("substring_matches", 1, "B", "lost", 3)])


def test_counts_are_zero_without_known_genes(study):
    data = study()
    counts = count_in_text(
        data.scored, data.lists, replace(AS_WRITTEN, known_label=5.0)
    )
    assert_same_rows(counts, [(row[1], 0, 0) for row in small_study.SCORED_GENES])


@pytest.mark.parametrize("alphabet", ["AB", "AB, ", "A]^\\,\U0001d400"])
def test_substring_counts_match_regex_reference(spark, alphabet):
    rng = random.Random(alphabet)
    words = ["".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(10)]
    texts = [
        "".join(rng.choices([*alphabet, ", ", *words], k=rng.randint(0, 30)))
        for _ in range(300)
    ]
    actual = count_occurrences(
        make_df(spark, "id int, text string", enumerate(texts)),
        "id",
        "text",
        make_df(spark, "word string", zip(words)),
    )
    expected = [
        (index, brute_force.occurrences(text, words))
        for index, text in enumerate(texts)
    ]
    assert_same_rows(actual, [row for row in expected if row[1]])


def test_list_repair_is_idempotent(spark):
    repaired = repair_lists(
        make_df(spark, "interactor_lists", make_edge_case_tables()["interactor_lists"])
    )
    assert_same_rows(repaired.filter("gene = 'SELF'"), [("SELF", "SELF", 1, 0, 0, 1)])
    assert_same_rows(
        repair_lists(repaired),
        [(*row[:2], 0, 0, row.fused_symbols, 0) for row in repaired.collect()],
    )
