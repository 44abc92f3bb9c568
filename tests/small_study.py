"""A synthetic study small enough to verify by hand."""

from locusrank.rules import CHANNELS

GENES = ["SEED1", "SEED2", "AAA", "BBB", "CCC", "DDD", "LONE"]
PROTEIN = {
    **{gene: f"9606.P{number}" for number, gene in enumerate(GENES, start=1)},
    "UNLISTED": "9606.P9",
}

EVIDENCE = {
    ("SEED1", "AAA"): (0, 400, 0),
    ("SEED2", "AAA"): (200, 0, 0),
    ("SEED1", "BBB"): (0, 0, 900),
    ("AAA", "BBB"): (150, 0, 0),
    ("BBB", "CCC"): (149, 0, 0),
    ("CCC", "DDD"): (0, 0, 0),
    ("AAA", "UNLISTED"): (999, 0, 0),
}

SCORED_GENES = [
    (1, "SEED1", 1.0, 0.9),
    (2, "SEED2", 1.0, 0.7),
    (2, "NOMAP", None, 0.3),
    (3, "AAA", None, 0.8),
    (3, "BBB", None, 0.8),
    (3, "LONE", None, 0.2),
    (4, "CCC", None, 0.5),
    (4, "DDD", None, 0.5),
]

INTERACTOR_LISTS = [
    ("AAA", "BBB, SEED1, SEED2"),
    ("BBB", "AAA, SEED1"),
    ("SEED1", "AAA, BBB"),
    ("SEED2", "AAA"),
]
EXPECTED_SELECTED_GENES = [
    (1, "SEED1"),
    (2, "SEED2"),
    (3, "AAA"),
    (4, "CCC"),
    (4, "DDD"),
]


def link(gene1: str, gene2: str, *scores) -> dict:
    return {
        "protein1": PROTEIN[gene1],
        "protein2": PROTEIN[gene2],
        **dict(zip(CHANNELS, scores)),
    }


def tables(**overrides) -> dict[str, list]:
    return {
        "gene_list": [(gene,) for gene in [*GENES, "NOMAP"]],
        "protein_aliases": [
            (gene.lower(), protein) for gene, protein in PROTEIN.items()
        ],
        "protein_links": [
            link(*edge, *scores)
            for pair, scores in EVIDENCE.items()
            for edge in (pair, pair[::-1])
        ],
        "scored_genes": SCORED_GENES,
        "interactor_lists": INTERACTOR_LISTS,
        **overrides,
    }
