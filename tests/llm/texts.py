"""Synthetic text data for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "ka": ("ka", "ki", "ku", "na", "mi", "to", "ra", "shi", "yo", "wa", "ne", "su"),
    "br": (
        "brau",
        "schl",
        "ein",
        "üb",
        "ger",
        "pf",
        "tz",
        "ach",
        "ö",
        "und",
        "ick",
        "wer",
    ),
    "ru": ("да", "ни", "ко", "ст", "ве", "лю", "жи", "ры", "по", "ще", "ом", "за"),
}


def words(seed: object, count: int, language: str = "ka") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def make_prose(seed: object, count: int, language: str = "ka") -> str:
    return " ".join(words(seed, count, language))


def documents(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return spark.createDataFrame(rows, "doc_id long, text string")


EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n",
        "a",
        "12 + 34",
        "\0\0 \0",
        "😀" * 30,
        "É́ İ ß ΟΔΟΣ  x  y",
        "x" * 3000,
        "ab " * 900,
    ),
    "<|endoftext|> it's all over.\n\n  Indented,twice",
    make_prose("very long", 120_000),
]

# Column names used by the operators themselves, which could collide with input columns.
CLASHING_NAMES = (
    "score",
    "label",
    "kept",
    "count",
    "row",
    "block",
    "group",
    "start",
    "spans",
    "leader",
    "item_id",
)
