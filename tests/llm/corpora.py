"""Small test corpora. All texts are synthetic, and some are deliberately garbled."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "tag",
        "shard",
        "key",
        "row",
        "copy",
        "times",
        "digest",
        "kept",
        "label",
        "score",
        "count",
    ),
    *(
        "n_tokens",
        "ids",
        "found",
        "word",
        "content",
        "start",
        "block",
        "epoch",
        "weight",
        "a.b",
    ),
)


def random_text(seed: object, length: int, vocabulary: int = 10_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def mutate_text(text: str, seed: object, num_edits: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[f"x{rng.random()}"], [], words[i : i + 1] * 2])
    return " ".join(words)


# Nulls, empty and very long texts, duplicate ids and rows, and ASCII and Unicode whitespace.
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "Ünïcode words\u3000中文 😀\x00 <|endoftext|>'ll  \x1c\x85"),
    (None, random_text(1, 60)),
    (None, random_text(2, 60)),
    (None, None),
    (5, random_text(2, 60)),
    (6, random_text(3, 70)),
    (6, random_text(3, 70)),
    (7, random_text(4, 50)),
    (7, random_text(5, 90)),
    (-8, "\n" + random_text(5, 90).upper().replace(" ", " \t") + " "),
    (2**63 - 1, random_text(6, 40_000) + " " + random_text(4, 50)),
    (-(2**63), "é" * 3000),
    (9, "ab " * 2000),
]

# Many exact duplicates, with and without an id, plus rows that share only an id or some text.
HEAVILY_DUPLICATED_DOCS = [
    *[(1, random_text("pile", 80))] * 150,
    *[(None, random_text("nameless", 80))] * 40,
    *[(None, None)] * 5,
    *[(2, random_text("thrice", 80))] * 3,
    *[(3, random_text("twice", 80))] * 2,
    (1, random_text("other", 80)),
    (0, random_text("pile", 80) + " more"),
    *((n, random_text(n, 80)) for n in range(10, 40)),
]


def documents(spark: SparkSession, rows: Sequence[tuple], parts: int = 3) -> DataFrame:
    """Build a DataFrame from (id, text[, lang[, source]]) tuples, adding conflicting columns."""
    padded = [(*row, None, None)[:4] for row in rows]
    types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = {
        name: pa.array([row[i] for row in padded], data_type)
        for i, (name, data_type) in enumerate(types.items())
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, pa.array(["extra"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(parts)


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort tuples with nulls last, matching the order of ``tests.builders.values``."""
    return sorted(rows, key=lambda row: [(cell is None, cell) for cell in row])
