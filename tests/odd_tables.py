"""Small input tables covering edge cases. All symbols, IDs and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from itertools import combinations

from locusrank.rules import CHANNELS
from locusrank.sources.schemas import LINK_SCORES, SCORERS

NAN, INF = float("nan"), float("inf")

# Covers symbols that are prefixes of others, case variants, NA suffixes, whitespace padding, regex metacharacters,
# and two symbols that sort differently by code point than by UTF-16 code unit.
EDGE_CASE_SYMBOLS = [
    "QX",
    "QX2",
    "BQX1",
    "qx",
    "LMNA",
    "NANA",
    "PAD ",
    " PAD",
    "A.B",
    "A+B",
    "X,Y",
    "Tα",
]
WIDE_SYMBOLS = ["\uff21Z", "\U0001d400Z"]
SYMBOLS = [
    "HUB",
    *EDGE_CASE_SYMBOLS,
    *WIDE_SYMBOLS,
    *(f"G{number}" for number in range(45)),
]
PROTEINS = [f"9606.P{number * 37 % 101:03d}" for number in range(len(SYMBOLS))]
SCORES = [
    0.0,
    -0.0,
    0.1,
    0.1,
    0.2,
    0.25,
    0.3,
    0.5,
    0.5,
    0.75,
    0.9,
    0.9000000001,
    1.0,
    -0.4,
    12.5,
    None,
    NAN,
    INF,
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    links = _make_links(rng)
    scored = _make_scored_genes(rng)
    return {
        "gene_list": [
            (gene,)
            for gene in [
                *SYMBOLS[:-1],
                *SYMBOLS[:5],
                None,
                "",
                "NA",
                "UNMAPPED",
                "TWIN",
            ]
        ],
        "protein_aliases": _make_aliases(rng),
        "protein_links": links,
        "scored_genes": scored,
        "interactor_lists": _make_interactor_lists(rng),
        "link_lines": _make_link_lines(rng, links),
        "scored_lines": _make_scored_lines(rng, scored),
        "link_revisions": _make_link_revisions(rng, links),
        "score_revisions": _make_score_revisions(rng, scored),
    }


def _add_duplicates(rng, rows: list) -> list:
    rows = rows + rng.sample(rows, len(rows) // 8) + rows[:1] * 6
    rng.shuffle(rows)
    return rows


def _make_aliases(rng) -> list:
    rows = [
        (rng.choice([symbol, symbol.lower()]), protein)
        for symbol, protein in zip(SYMBOLS, PROTEINS)
    ]
    rows += [("TWIN", PROTEINS[20]), ("UNMAPPED", "96061.P001"), ("G1", "70001.P001")]
    rows += [("G2", f"9606.Z{number}") for number in range(7)]
    return _add_duplicates(
        rng, rows + [(alias, PROTEINS[3]) for alias in (None, "", "NA")]
    )


def _make_links(rng) -> list:
    def make_link(a: str, b: str, ensure_evidence: bool) -> dict:
        scores = {
            name: rng.choice([0, 0, 0, 0, 0, 0, -5, 1, 149, 150, 400, 700, 900, None])
            for name in LINK_SCORES
        }
        if ensure_evidence:
            scores |= dict.fromkeys(CHANNELS, 0) | {
                rng.choice(CHANNELS): rng.choice([150, 300, 400, 800, 950])
            }
        return {"protein1": a, "protein2": b, **scores}

    main = PROTEINS[:40]
    unmapped = ["9606.UNLISTED", "70001.P001", "96061.P001"]
    hub = [(PROTEINS[0], other) for other in PROTEINS[5:30]]
    chain = list(zip(PROTEINS[39:46], PROTEINS[40:47]))
    clique = list(combinations(PROTEINS[47:53], 2))
    isolated_and_self_links = [
        (PROTEINS[53], PROTEINS[54]),
        (PROTEINS[55], PROTEINS[55]),
        (PROTEINS[20], PROTEINS[20]),
    ]
    rows = [
        make_link(a, b, True) for a, b in hub + chain + clique + isolated_and_self_links
    ]
    rows += [
        make_link(rng.choice(main + unmapped), rng.choice(main + unmapped), False)
        for _ in range(90)
    ]
    rows += [make_link(PROTEINS[56], unmapped[1], True)]
    reversed_rows = [
        {**row, "protein1": row["protein2"], "protein2": row["protein1"]}
        for row in rows
        if rng.random() < 0.7
    ]
    return _add_duplicates(rng, rows + reversed_rows)


def _make_scored_genes(rng) -> list:
    def make_candidate(locus, gene, score) -> dict:
        can_be_known = gene not in SYMBOLS[38:]
        return {
            "loci": locus,
            "gene": gene,
            "training_score": rng.choice(
                [1.0 if can_be_known else None, 0.7, NAN, *[None] * 8]
            ),
            **{name: rng.choice(SCORES) for name in SCORERS},
            "rf_score": score,
            "source": rng.choice(
                ["alpha", "alpha", "alpha", "Alpha", "", None, "a/b, c=%"]
            ),
            "mintrait": rng.choice(["SBP", "SBP", "sbp", "PP ", None]),
            "min_pvalue": rng.choice([0.0, 1e-300, 2e-8, None, NAN]),
            "cp_leadsnp": rng.choice(
                [f"{rng.choice('1X')}:{rng.randrange(120) * 250_000}"] * 5
                + ["1:", "7", None]
            ),
            "cps": rng.choice(['1:5, 1:"9"', " NA", None]),
        }

    genes = [*SYMBOLS, None, None, "", "NA", "UNMAPPED", "UNLISTED"]
    locus_sizes = {
        1: 40,
        None: 7,
        0: 5,
        -3: 2,
        **{locus: rng.randint(1, 6) for locus in range(10, 40)},
    }
    loci = [locus for locus, size in locus_sizes.items() for _ in range(size)]
    rows = [
        make_candidate(locus, rng.choice(genes), rng.choice(SCORES)) for locus in loci
    ]
    boundary_scores = [
        [0.1] * 6,
        [0.75, 0.5, 0.25],
        [0.3, 0.2, 0.1],
        [0.75, 0.75, 0.5, 0.0],
    ]
    missing_scores = [[None, NAN], [None], [0.6, None]]
    for locus, scores in enumerate(boundary_scores + missing_scores, start=50):
        rows += [make_candidate(locus, rng.choice(genes), score) for score in scores]
    rows += [
        {**row, "curator_note": 'see "notes", p. 2'}
        for row in rng.sample(rows[:140], 12)
    ]
    rows += [{**row, "rf_score": 0.95} for row in rng.sample(rows[:140], 12)]
    return _add_duplicates(rng, rows)


def _make_interactor_lists(rng) -> list:
    def make_list_text(size: int) -> str:
        items = rng.choices([*SYMBOLS, "NA", "NA", "", "STRANGER"], k=size)
        return "".join(
            item + rng.choice([", "] * 8 + [",", " ", ",  "]) for item in items
        )[: rng.choice([-2, None])]

    genes = [*SYMBOLS[1:55], "", "NA"]
    rows = [
        (gene, rng.choice([None, "", "NA", *[make_list_text(rng.randint(1, 7))] * 12]))
        for gene in genes
    ]
    return [("HUB", make_list_text(80)), ("SELF", "SELF,SELF"), *rows]


def _number_lines(rng, files: list[list[str]]) -> list:
    rows = [
        (file_id, 2 * i + file_id, line)
        for file_id, lines in enumerate(files)
        for i, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _make_link_lines(rng, links: list) -> list:
    files = []
    for delimiter, line_ending, columns in [
        (" ", "", CHANNELS),
        ("\t", "\r", CHANNELS[::-1] * 2),
        (",", "", ("fusion", *CHANNELS)),
    ]:
        header = delimiter.join(["a", "b", *columns])
        lines = [
            delimiter.join(
                str(row[name]).replace("None", "NA")
                for name in ("protein1", "protein2", *columns)
            )
            for row in rng.sample(links, 70)
        ]
        edge_case_values = [
            "2147483648",
            "-2147483648",
            "+5",
            "1.0",
            "٣",
            "007",
            "",
            "-",
        ]
        lines += [
            delimiter.join([PROTEINS[1], PROTEINS[2], *[value] * len(columns)])
            for value in edge_case_values
        ]
        lines += [
            header,
            "",
            lines[0] + delimiter,
            "short",
            delimiter.join(["NA", "x", *["junk"] * len(columns)]),
        ]
        files.append([line + line_ending for line in ["\ufeff" + header, *lines]])
    files += [
        ["a b coexpression Experiments database", "x y 1 2 3"],
        ["only a header"],
        ["", "x"],
    ]
    return _number_lines(rng, files)


def _make_scored_lines(rng, scored: list) -> list:
    def format_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "NA" if value is None else repr(value)

    files = []
    reordered_columns = ("gene", "curator_note", "loci", "rf_score", "training_score")
    for delimiter, header, columns in [
        (
            ",",
            '"loci","Gene",Training_Score,any name,CPs',
            ("loci", "gene", "training_score", "rf_score", "cps"),
        ),
        ("\t", "Gene\tnote\t loci \tscore\tTraining_Score", reordered_columns),
    ]:
        lines = [
            delimiter.join(format_field(row.get(name)) for name in columns)
            for row in rng.sample(scored, 80)
        ]
        files.append(
            [
                "\ufeff" + header + "\r",
                *lines,
                header,
                "\r",
                lines[0] + delimiter,
                lines[1] + delimiter + '"open',
            ]
        )
    files[0] += [
        "9223372036854775808,A,1,1,",
        "1.0,A,1,1,",
        "7,A,1e999,1,",
        "7,A,1,1d,",
    ]
    files[0] += ['7, A ,+1.,.5e-1,"x""', "7,,,,"]
    files += [
        ["loci,gene,Training_Score,s", "1,A,1,1"],
        ["loci,Gene,Training_Score", "1,A,1"],
    ]
    return _number_lines(rng, files)


def _make_timestamps(rng) -> dict:
    issued_at = datetime(2024, rng.choice([1, 2, 2, 5]), 1, tzinfo=timezone.utc)
    issued_at += timedelta(microseconds=rng.choice([-1, 0, 9]))
    delay = rng.choice(
        [
            timedelta(0),
            timedelta(days=1),
            timedelta(days=1, microseconds=1),
            timedelta(days=200),
        ]
    )
    return {"issued_at": issued_at, "received_at": issued_at + delay}


def _make_link_revisions(rng, links: list) -> list:
    pairs = [(row["protein1"], row["protein2"]) for row in rng.sample(links, 40)]
    pairs += [pair[::-1] for pair in pairs[:25]] + [
        (PROTEINS[57], PROTEINS[1]),
        (PROTEINS[55], PROTEINS[55]),
    ] * 2
    rows = [
        {
            "revision_id": revision_id,
            **dict(zip(("protein1", "protein2"), rng.choice(pairs))),
            **{name: rng.choice([0, 0, 100, 500, 500, None]) for name in CHANNELS},
            "withdrawn": rng.random() < 0.3,
            **_make_timestamps(rng),
        }
        for revision_id in range(120)
    ]
    return _add_duplicates(rng, rows)


def _make_score_revisions(rng, scored: list) -> list:
    keys = [(row["loci"], row["gene"]) for row in rng.sample(scored, 60)]
    keys += [(99, "G3"), (99, "NEW"), (1, "NEW"), (5, None)]
    rows = [
        {
            "revision_id": revision_id,
            **dict(zip(("loci", "gene"), rng.choice(keys))),
            "rf_score": rng.choice(SCORES),
            **_make_timestamps(rng),
        }
        for revision_id in range(120)
    ]
    return _add_duplicates(rng, rows)
