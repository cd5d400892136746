"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "start",
    "size",
    "score",
    "kept",
    "shard",
    "spans",
    "n_removed",
    "a.b",
)


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [
        f"w{rng.randrange(vocabulary)}{'é' * rng.randrange(2)}"
        for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"x{rng.random()}"[:12].replace(".", "")], ["extra", words[pos]]]
        )
    return words


def make_overlapping_rows(seed: int = 0) -> list[tuple]:
    """Generate documents with exact duplicates, near-duplicates and shared passages, followed by edge-case rows."""
    rng = random.Random(seed)
    base_texts = [random_words(rng, rng.randrange(5, 250)) for _ in range(12)]
    passage = random_words(rng, 90)
    texts = [
        *base_texts,
        *(
            apply_random_edits(rng, rng.choice(base_texts), rng.randrange(4))
            for _ in range(25)
        ),
    ]
    texts += [
        random_words(rng, rng.randrange(30))
        + passage
        + random_words(rng, rng.randrange(30))
        for _ in range(15)
    ]
    texts += [
        ["la"] * 300,
        random_words(rng, 80) * 3,
        random_words(rng, 30_000) + base_texts[0],
    ]
    rng.shuffle(texts)
    rows = [
        (3 * i - 20, rng.choice([" ", " ", "\t\n"]).join(words))
        for i, words in enumerate(texts)
    ]
    edge_cases = [
        (900, None),
        (901, ""),
        (902, " \n"),
        (None, rows[0][1]),
        (None, None),
        (903, "a\0b c " + "z" * 70),
    ]
    return [
        *rows,
        *edge_cases,
        rows[5],
        rows[5],
        (rows[7][0], rows[9][1] + " and more"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with each of ``CONFLICTING_COLUMNS`` set to ``"mine"``."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(
        [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in rows],
        f"{schema}, {extra_schema}",
    ).coalesce(3)


def assert_columns_preserved(rows: list, *overwritten_cols: str) -> None:
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_cols
    )
