"""Small invented tables for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "size long, bits long, line int, score double, bucket int, `row` string, label string")


def documents(spark, rows):
    """(doc_id, text, source) rows with further columns whose names operators also use inside."""
    full = [(i, text, "en", source, None if text is None else len(text), 1, 2, 3, 0.5, 4, "x", "y")
            for i, text, source in rows]
    return spark.createDataFrame(full, SCHEMA)


def prose(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    """Made-up words with a line break here and there."""
    made = ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words)]
    return "".join(w + ("\n" if rng.random() < 0.1 else " ") for w in made).strip()


def odd_rows(rng: random.Random) -> list[tuple]:
    """Null, empty, blank and very long texts, repeated rows, a missing id and a missing source."""
    shared = prose(rng, 60)
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, prose(rng, 30_000), "b"), (5, shared, "b"),
            (5, shared, "b"), (6, shared, "a"), (None, shared, "a"), (None, "one two", None), (7, "word", "b")]
    return rows + [(10 + i, prose(rng, rng.randint(1, 80)), "abc"[i % 3]) for i in range(20)]
