"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re

import pytest

from eventlens.llm import near_duplicates
from eventlens.llm.near_duplicates import band_rows, keep_first_of_groups, near_duplicate_groups
from tests.llm.rows import DOCUMENTS, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    found = WORD.findall((text or "").translate(LOWER))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def smallest_reachable(ids, linked):
    root = {i: i for i in ids}
    while True:
        new = {a: min([root[a], *(root[b] for b in ids if linked(a, b))]) for a in ids}
        if new == root:
            return root
        root = new


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_those_of_all_pairs(spark, percent):
    docs = documents(spark)
    sets = {r.doc_id: shingles(r.text) for r in docs.collect() if r.doc_id is not None}

    def linked(a, b):
        common = len(sets[a] & sets[b])
        return common and 100 * common >= percent * len(sets[a] | sets[b])

    root = smallest_reachable(list(sets), linked)
    got = near_duplicate_groups(docs, percent / 100).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)
    kept = keep_first_of_groups(docs, percent / 100)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *root.values()}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_bands_miss_few_pairs():
    for similarity in (0.8, 0.85, 0.95):
        rows = band_rows(similarity)
        assert (1 - similarity**rows) ** (256 // rows) <= 1e-4


def test_links_beyond_the_best_partners_are_found(spark, monkeypatch):
    """Made-up texts in a chain, each alike enough only to its neighbours."""
    monkeypatch.setattr(near_duplicates, "CELL_ROWS", 4)
    base = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(24):  # text i has its first 4 * i words changed: only neighbours are alike enough
        rows.append((i * 7 % 24, " ".join([f"x{j}" for j in range(4 * i)] + base[4 * i :])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {i: shingles(t) for i, t in rows}

    def linked(a, b):
        return 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])

    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, 0.85).collect()}
    assert got == smallest_reachable(list(sets), linked)


def test_pairs_that_only_look_alike_are_not_written(spark, monkeypatch):
    """Made-up texts, each with six words of its own in another place: no two are alike enough."""
    written, store = [], near_duplicates.Workspace.store

    def stored(work, df, name):
        table = store(work, df, name)
        if {"a", "b"} <= set(table.columns):
            written.append(table.count())
        return table

    monkeypatch.setattr(near_duplicates.Workspace, "store", stored)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[: 16 * i] + [f"x{i}-{j}" for j in range(6)] + base[16 * i + 6 :])) for i in range(12)]
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 0.85)
    assert groups.where("kept").count() == 12
    assert written and max(written) == 0
