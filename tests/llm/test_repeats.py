"""Repeated passages against a look-up of every string of 100 bytes."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from eventlens.llm.repeats import blind_trie_order, deep_shallow_sort, remove_repeats, repeat_report
from tests.llm.rows import DOCUMENTS, documents


def brute_force(rows, length=100):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        covered = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if text[i : i + length] in seen:
                covered[i : i + length] = True
            seen.add(text[i : i + length])
        left = bytes(np.frombuffer(text, np.uint8)[~covered[:-1]])
        runs = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        out[doc] = (len(text), len(text) - len(left), runs, hashlib.sha256(left).hexdigest())
    return out


def test_removed_bytes_equal_brute_force(spark):
    docs = documents(spark)
    rows = {(r.doc_id, (r.text or "").encode()) for r in docs.collect() if r.doc_id is not None}
    expected = brute_force(rows)
    got = repeat_report(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is not None:
            assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == expected[r.doc_id], r.doc_id


def test_texts_stay_valid_and_other_columns_stay(spark):
    docs = documents(spark)
    cleaned = remove_repeats(docs)
    assert cleaned.schema == docs.schema
    before, after = ({r.doc_id: r for r in df.collect()} for df in (docs, cleaned))
    assert all(r.lang == before[i].lang and len(r.text or "") <= len(before[i].text or "") for i, r in after.items())
    assert after[0].text == before[0].text


def test_empty_table(spark):
    assert repeat_report(spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_sorting():
    rng = random.Random(3)
    strings = list({bytes(rng.choice(b"ab") for _ in range(24)) for _ in range(300)} | {b"a" * 24})
    assert [strings[i] for i in blind_trie_order(strings)] == sorted(strings)
    rows = np.frombuffer(b"".join(strings * 2), np.uint8).reshape(-1, 24)
    groups = np.arange(len(rows)) % 3
    order, shared = deep_shallow_sort(groups, rows)
    keys = [(groups[i], rows[i].tobytes()) for i in order]
    assert keys == sorted(keys)
    for (g, a), (h, b), n in zip(keys, keys[1:], shared[1:], strict=False):
        assert n == (-1 if g != h else next((i for i in range(24) if a[i] != b[i]), 24))
