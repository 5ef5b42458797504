"""Fingerprints against exact similarities, and edited copies against a plain loop over sorted rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from eventlens.llm import fingerprints
from eventlens.llm.fingerprints import compare_with_edited, fingerprint_texts, likeness, text_fingerprints
from tests.llm.rows import documents


def jaccard(a: str, b: str) -> float:
    x, y = Counter(a.split()), Counter(b.split())
    return (x & y).total() / max((x | y).total(), 1)


def test_likeness_estimates_the_generalised_jaccard_similarity():
    rng = random.Random(4)
    pairs = []
    for share in (0, 0.2, 0.5, 0.8, 0.95, 1):
        for repeats in (1, 5):
            a = [f"w{rng.randrange(60)}" for _ in range(200)] * repeats
            b = [w if rng.random() < share else f"x{rng.randrange(60)}" for w in a]
            pairs.append((" ".join(a), " ".join(b)))
    found = [text_fingerprints(pa.array(side), 4096) for side in zip(*pairs, strict=True)]
    for (a, b), alike in zip(pairs, likeness(*found), strict=True):
        assert abs(alike - jaccard(a, b)) < 4.5 * np.sqrt(0.25 / 4096), (alike, jaccard(a, b))


def test_edited_copies(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "_BLOCK_BYTES", 4000)
    docs = documents(spark).repartition(3)
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect() if r.doc_id is not None), key=lambda r: (-r[0], r[1]))
    print_of = {r.doc_id: r.fingerprint for r in fingerprint_texts(docs).collect()}
    expected = []
    for i, (doc, text) in enumerate(rows):
        cut, following = len(text) // 3, rows[(i + 1) % len(rows)]
        edited = text[: len(text) - cut] + following[1][:cut]
        alike = np.mean([print_of[doc][k : k + 4] == print_of[following[0]][k : k + 4] for k in range(0, 512, 4)])
        expected.append((doc, len(text), hashlib.sha256(edited.encode()).hexdigest(), print_of[doc], float(alike)))
    got = compare_with_edited(docs).collect()
    known = [(r.doc_id, r.n_chars, r.edited_sha256, r.fingerprint, r.near_next) for r in got if r.doc_id is not None]
    assert sorted(known) == sorted(expected)
    stray = [r for r in got if r.doc_id is None]
    assert [(r.n_chars, r.near_next) for r in stray] == [(len("a text without an id"), 0.0)]
    assert all(r.near_edited == 1 for r in got if r.fingerprint == r.edited_fingerprint)
    assert compare_with_edited(docs.limit(0)).collect() == []


def test_one_document_follows_itself(spark):
    (row,) = compare_with_edited(spark.createDataFrame([(7, "abc def")], "doc_id long, text string")).collect()
    assert (row.near_next, row.edited_sha256) == (1.0, hashlib.sha256(b"abc dab").hexdigest())
