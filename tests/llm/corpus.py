"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string, node int"


def words(seed: int, count: int) -> str:
    """Invented words that no other seed is likely to repeat."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(count))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, wordless, one-word, non-ASCII and very long texts."""
    return [None, "", " \n\n ", "?!", "Wort", "ñandú — 漢字 😀", "x" * 5000, words(1, 4000), "la " * 3000]


def documents(spark, texts, first_id: int = 0, lang: str | None = None):
    """Documents with columns whose names the operators use inside, and a repeated row."""
    rows = [(first_id + n, text, lang, "made up", None if text is None else len(text), "extra", 1) for n, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:]] if rows else [], SCHEMA)
