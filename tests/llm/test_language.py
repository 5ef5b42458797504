"""Language profiles against plain sums over single trigrams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from eventlens.llm import language
from eventlens.llm.language import DIMENSIONS, Profiles


def plain_sum(profiles: Profiles, text: str) -> np.ndarray:
    total = np.zeros(DIMENSIONS, dtype=np.int64)
    for code in profiles.trigrams(text).tolist():
        a, b, c = (profiles._letters[code // 128**k % 128].astype(int) for k in (2, 1, 0))
        total += np.roll(a, 2) * np.roll(b, 1) * c
    return total


def test_bundles_are_sums_however_few_vectors_are_held(monkeypatch):
    texts = ["the quick brown fox jumps", "ein schöner Tag im Süden", "日本語 text", "the the the", "", "?!"]
    expected = [plain_sum(Profiles(), t) for t in texts]
    monkeypatch.setattr(language, "_STORED", 16)
    monkeypatch.setattr(language, "_AT_ONCE", 8)
    few = Profiles()
    for text, total in zip(texts * 2, expected * 2, strict=True):
        assert np.array_equal(few.bundle(few.trigrams(text)), total)


def test_languages_add_up_over_blocks(monkeypatch):
    monkeypatch.setattr(language, "_TRIGRAMS", 10)
    monkeypatch.setattr(language, "_ROWS", 2)
    rows = [("en", "good morning"), ("de", "guten Morgen"), ("en", "good night"), ("en", ""), ("de", "gute Nacht")]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["lang", "text"])
    (sums,) = language._bundles(iter([batch]))
    for lang, vector in zip(*sums.to_pydict().values(), strict=True):
        assert np.array_equal(vector, sum(plain_sum(Profiles(), t) for name, t in rows if name == lang))
