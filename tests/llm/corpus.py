"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {"en": "the ing and ent ion shi thr".split(), "de": "sch ung kei der ver zü ich".split(),
             "fr": "eau oui é que eux ment la".split()}


def prose(lang: str, n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n_words)]
    return "".join(word + rng.choice([" ", " ", " ", " ", ", ", ".\n"]) for word in words)


def texts() -> list[str | None]:
    base = prose("en", 80, 1)
    return [
        None, "", " \n\t ", "one", "two words", "ONE Two three", "...", "²½ 12 ٣",
        base, base, base.upper(), base + " more", base.replace("the", "The", 1),
        *(prose(lang, 60 + seed, seed) for seed in range(2, 22) for lang in SYLLABLES),
        prose("de", 6000, 30), "x" * 30_000, "same line\n" * 90, "a b c a b c d " * 30,
        "emoji 🙂🙂 中文字符 ไทย end <|endoftext|> tail", "it's 'quoted' they'll  \n\n  go ",
        " ".join(f"#{word}$" for word in base.split()),
    ]


def documents(spark: SparkSession, rows: list[str | None] | None = None) -> DataFrame:
    """A documents table with further columns whose names operators use inside."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame(
        [(at, text, at, "w", [1], 0.5) for at, text in enumerate(rows)],
        "doc_id long, text string, n long, words string, hash array<int>, fp double")
