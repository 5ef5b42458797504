"""Small made-up corpora with the odd rows that every operator has to bear."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, digest string, spans int"


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choice(["ka", "lo", "mi", "ter", "un", "é"]) for _ in range(rng.randint(1, 4))) for _ in range(count)]


def texts(seed: int = 1) -> list[str | None]:
    """Copies, near copies, shared passages, a very long text, repeated words, blank, empty and null texts."""
    rng = random.Random(seed)
    base = [words(rng, n) for n in (300, 120, 60, 30, 5, 4, 1)]
    near = [list(base[0]) for _ in range(6)]
    for i, text in enumerate(near):
        for _ in range(2 * i + 1):
            text[rng.randrange(len(text))] = "changed"
    passage = " ".join(words(rng, 40))
    out = [" ".join(b) for b in base] + [" ".join(n) for n in near] + [" ".join(base[1])] * 3
    out += [" ".join(words(rng, 50)) + "\n" + passage + " " + " ".join(words(rng, n)) for n in (0, 9, 50)]
    return [*out, "a" * 500, "ab " * 400, " ".join(words(rng, 20_000)), "", " \t\n", "?!", None]


def documents(spark, seed: int = 1):
    """The texts as a table with columns whose names operators also use inside, a repeated row and a null id."""
    rows = [(i * 3, t, "xx" if i % 2 else None, "d", i) for i, t in enumerate(texts(seed))]
    return spark.createDataFrame([*rows, rows[1], (None, "a text without an id", None, None, None)], DOCUMENTS)
