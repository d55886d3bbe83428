"""Small made-up documents with the rows that break things."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, score string, node string, k1 string, row string"


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """Rows with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "own", None, "own", "own") for i, t in texts], SCHEMA)


def prose(words: int, seed: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("abcdefgh") for _ in range(chance.randint(2, 6))) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """NULLs, empty and white texts, repeated rows and ids, near copies, a shared passage, a repetitive and a long text."""
    base, passage = prose(120, 1), prose(60, 2)
    near = base.replace(base.split()[50], "changed", 1)
    return [
        (1, base), (2, base), (2, base), (3, near), (4, None), (None, None), (None, base), (5, ""), (5, " \n\t "), (6, "one"), (7, "one"),
        (8, f"{prose(80, 3)} {passage} {prose(20, 4)}"), (9, f"{passage} {prose(90, 5)}"), (10, "again and over " * 60), (11, prose(30_000, 6)), (12, "É ß 漢字 \x1c x"),
    ]
