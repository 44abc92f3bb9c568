"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDINGS = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "two words",
    "It's they're we've I'm he'll she'd don't 'S ''s  's\n't '",
    "  lead and trail \t\r\n\x0b\x0c",
    "a b   c\u0085d\x1ce\x00f",
    "İSTANBUL Ǆ ẞ ÉCOLE école é",
    "漢字かな 😀👩‍👩‍👧 𝒳𝒴 ١٢٣ ½ \U000323b0",
    "<|endoftext|>",
    "before <|endoftext|> after<|endoftext|><|endoftext|> <|endoftext",
    "12345 67,890.12 !!! ???",
    "=" * 3000,
    "ab" * 700 + " " + "a" * 255 + " " + "a" * 256,
]
# Column names used by the operators, for testing name collisions with input columns.
CONFLICTING_COLUMNS = (
    "score kept n_tokens token_ids decoded secrets lang_pred predicted failed_rule n_words key line lines document "
    "node digest signature leader size rate copies rows row identity weight target label tile sketch text_hash n_lines"
).split()


def table(schema: pa.Schema, rows) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, rows, clashing: bool = True):
    docs = table(DOCUMENTS, rows)
    for name in CONFLICTING_COLUMNS if clashing else ():
        docs = docs.append_column(name, pa.array(["extra"] * len(docs), pa.string()))
    return spark.createDataFrame(docs).repartition(3)


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Odd texts, a very long one, a repeated row and a row without an id."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(0), long_text_words)])
    )
    return [*rows, rows[6], (None, "a row without an id")]


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ta ri mon el sa ku den o li bra ne st",
) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))

    return "".join(
        generate_word() + rng.choices([" ", ", ", ".\n"], [30, 2, 1])[0]
        for _ in range(n_words)
    ).rstrip()


def mutate_text(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def write_corpus(folder: Path, docs=(), labels=(), vectors=()) -> Path:
    for name, schema, rows in (
        ("documents", DOCUMENTS, docs),
        ("labels", LABELS, labels),
        ("embeddings", EMBEDDINGS, vectors),
    ):
        pq.write_table(table(schema, rows), folder / f"{name}.parquet")
    return folder


def read_rows(folder: Path, table_name: str) -> list[dict]:
    return pq.read_table(folder / f"{table_name}.parquet").to_pylist()
