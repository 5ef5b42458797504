"""Language, toxicity, licences and benchmark leaks on made-up texts with known answers."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm.contamination import benchmark_leaks, tile, without_leaks
from eventlens.llm.language import identify_languages, keep_identified, learn_languages
from eventlens.llm.licenses import SIMILARITY, TEMPLATES, LicenseTemplates, scan_licenses
from eventlens.llm.toxicity import FuzzyLexicon, ToxicityModel, learn_toxicity, score_toxicity
from tests.llm.rows import DOCUMENTS, documents, words

SYLLABLES = {"aa": ["the", "ing", "wh", "er"], "bb": ["que", "eux", "oi", "ré"], "cc": ["sch", "ung", "ei", "ä"]}


def made_up(rng, lang, count=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(count))


def test_held_out_languages(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, lang), lang, None, None) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=200))]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    model = learn_languages(docs.where("doc_id < 150"))
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang, _, _ in rows)
    odd = {r.doc_id: r.lang_pred for r in identify_languages(documents(spark), model).collect()}
    assert sum(v == "und" for v in odd.values()) == 4
    assert keep_identified(docs, model).count() == 200
    assert learn_languages(docs.limit(0)).predict("text") == ("und", 0.0)


def test_short_texts_in_other_languages_go(spark):
    rng = random.Random(6)
    own = [(i, made_up(rng, lang, 4 + i % 20), lang, None, None) for i, lang in enumerate(list(SYLLABLES) * 40)]
    foreign = [
        "Вчера вечером мы долго гуляли по набережной и говорили о книгах, которые прочитали этим летом.",
        "Wczoraj wieczorem długo spacerowaliśmy nad rzeką i rozmawialiśmy o książkach, a potem o domu.",
    ]
    docs = spark.createDataFrame([*own, *((1000 + i, t, None, None, None) for i, t in enumerate(foreign))], DOCUMENTS)
    kept = keep_identified(docs, learn_languages(docs)).collect()
    assert sorted(r.doc_id for r in kept) == list(range(120))


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return a == b
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def test_automaton_accepts_what_is_one_edit_away():
    rng = random.Random(8)
    terms, near = ["abcab", "bbcaca", "cab", "aab*"], []
    lexicon = FuzzyLexicon(terms)
    for _ in range(3000):
        word = "".join(rng.choices("abcx", k=rng.randint(1, 8)))
        exact = word in terms or word.startswith("aab")
        close = any(one_edit(word, t) for t in terms[:2])
        text, kind, _ = lexicon.hits(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word)]))
        assert kind.tolist() == ([1] if exact else [0] if close else []), word
        near.append(close)
    assert any(near)


def test_toxicity_scores(spark):
    model = ToxicityModel(["grumbleface"])  # a made-up insult
    plain, typo, quoted, clean, null = model.scores(
        pa.array(["You GRUMBLEFACE!", "you grumblefce", 'they wrote "grumbleface" there', "you are kind", None])
    )
    assert plain > typo >= 0.5 > quoted > clean == null
    assert score_toxicity(documents(spark), model).where("predicted = 1").count() == 0


@pytest.mark.parametrize("marks", ['""', "“”", "„“", "””", "«»", "»«", "‹›", "‘’", "‚‘", ("«\u00a0", "\u00a0»")])
def test_reported_insults_in_any_quotation_marks(marks):
    opening, closing = marks
    model = ToxicityModel(["grumbleface"])  # a made-up insult
    scores = model.scores(
        pa.array([f"they wrote {opening}{said}{closing} there" for said in ("grumbleface", "you grumbleface, go")])
    )
    assert ((scores > 0.03) & (scores < 0.5)).all()


def test_apostrophes_do_not_quote():
    model = ToxicityModel(["grumbleface"])  # a made-up insult
    assert (model.scores(pa.array(["You don’t see it, grumbleface, it’s over", '"Yes". You grumbleface, it’s over'])) > 0.5).all()


def test_licences(spark):
    rows = [
        (1, "Some text.\nReleased under the MIT license", None, None, None),
        (2, "This work is licensed under the GNU General Public License, version 3.", None, None, None),
        (3, "The licence of the poet is great.", None, None, None),
        (4, None, None, None, None),
    ]
    got = {(r.doc_id, r.license) for r in scan_licenses(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert got == {(1, "MIT"), (2, "GPL-3.0"), (3, None), (4, None)}
    assert scan_licenses(documents(spark)).where("license is not null").count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
GNU = """This {} is free software; you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation; either version {} of the License, or
(at your option) any later version."""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution."""
BSD_3 = f"""{BSD_2}
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission."""
NOTICES = [
    ("MIT", MIT),
    ("GPL-2.0", GNU.format("program", "", "2")),
    ("GPL-3.0", GNU.format("program", "", "3")),
    ("LGPL-2.1", GNU.format("library", "Lesser ", "2.1")),
    ("LGPL-3.0", GNU.format("library", "Lesser ", "3")),
    ("AGPL-3.0", GNU.format("program", "Affero ", "3")),
    ("BSD-2-Clause", BSD_2),
    ("BSD-3-Clause", BSD_3),
]


@pytest.mark.parametrize(("name", "notice"), NOTICES)
def test_standard_notices_in_full(name, notice):
    found = LicenseTemplates(TEMPLATES, SIMILARITY).scan(f"Copyright (c) 2020 A. Writer\n\n{notice}\n\nMore text.")
    assert [f[0] for f in found] == [name]


APACHE = """# Copyright 2020 A. Writer. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#     http://www.apache.org/licenses/LICENSE-2.0
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS.
import os"""


@pytest.mark.parametrize(
    ("text", "names"),
    [
        (APACHE, ["Apache-2.0"]),
        ("The tool was Released under the MIT License. It reads tables and writes them again.", ["MIT"]),
        *((f"first line\n{notice}\nnext line".replace("\n", "\n// "), [name]) for name, notice in NOTICES),
        (f"{NOTICES[1][1]} And then:\n{NOTICES[2][1]}", ["GPL-2.0", "GPL-3.0"]),
        ("All rights reserved. " + "Some more words. " * 20 + "Licensed under CC BY 4.0.", ["CC-BY-4.0", "Proprietary"]),
        ("It was made available under the GNU Lesser General Public License, version 2.1, last year.", ["LGPL-2.1"]),
        ("An essay about the GNU Lesser General Public License, version 2.1, and others.", []),
        *((f"x = 1  # SPDX-License-Identifier: {name}\ny = 2", [name]) for name in ("MIT", "GPL-2.0", "BSD-3-Clause", "CC-BY-SA-4.0")),
        ("It is free and unencumbered software released into the public domain, they say.", ["Unlicense"]),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby\n"
         "granted, provided that the above copyright notice and this permission notice appear in all copies.", ["ISC"]),
        ("Permission is granted to anyone to use this software for any purpose, including commercial applications, and to\n"
         "alter it and redistribute it freely, subject to the following restrictions: none", ["Zlib"]),
        ("The accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available "
         "at https://www.eclipse.org/legal/epl-2.0/", ["EPL-2.0"]),
        ("This work is not licensed under the MIT License.", []),
        ("It isn't released under the Apache License 2.0. It is released under the MIT License.", ["MIT"]),
        ("This work is not licensed under the GNU General Public License, version 2.", []),
        ("The licence of the poet is under the general terms of the public.", []),
    ],
)
def test_notices_within_other_text(text, names):
    found = LicenseTemplates(TEMPLATES, SIMILARITY).scan(text)
    assert [f[0] for f in found] == names


def test_passage_of_a_notice():
    text = "İstanbul: the tool was released\n * under the MIT License, then sold."
    [(name, similarity, start, end)] = LicenseTemplates(TEMPLATES, SIMILARITY).scan(text)
    assert (name, similarity, text[start:end]) == ("MIT", 1.0, "released\n * under the MIT License")
    assert LicenseTemplates({"X": ["xyzzy"]}, SIMILARITY).scan("say xyzzy now") == [("X", 1.0, 4, 9)]


def test_reordered_benchmark_items_are_found(spark):
    rng = random.Random(2)
    item = [f"w{i}" for i in range(40)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    around = words(rng, 30)
    held = {
        1: [*around, *item, *around],
        2: [*item[25:], *around, *item[:12], "x", *item[12:25]],
        3: [*around, *item[:20]],
        4: [w for w in item[::-1]],
    }
    docs = spark.createDataFrame([(i, " ".join(w), None, None, None) for i, w in held.items()], DOCUMENTS)
    got = {(r.doc_id, r.item_id): (r.coverage, r.tiles) for r in benchmark_leaks(docs, benchmark).collect()}
    assert got == {(1, 7): (1.0, 1), (2, 7): (1.0, 3)}
    assert sorted(r.doc_id for r in without_leaks(docs, benchmark).collect()) == [3, 4]
    assert benchmark_leaks(documents(spark), benchmark).collect() == []


def greedy_tiles(document, item, least):
    """Greedy tiling by comparing every pair of places again for every tile."""
    document, item, tiles = list(document), list(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(document)):
                n = 0
                while i + n < len(item) and j + n < len(document) and item[i + n] is not None and item[i + n] == document[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return tiles
        item[i : i + n], document[j : j + n] = [None] * n, [None] * n
        tiles.append((i, j, n))


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_tiles_equal_a_comparison_of_all_places(letters):
    rng = np.random.default_rng(letters)
    for _ in range(20):
        a, b = (rng.integers(1, letters + 1, rng.integers(1, n)).astype(np.uint64) for n in (40, 25))
        assert tile(a, b) == greedy_tiles(a.tolist(), b.tolist(), 3)


def test_many_repeated_words_are_tiled_quickly():
    document, item = np.full(100_000, 5, np.uint64), np.full(400, 5, np.uint64)
    document[::97] = 6
    began = time.perf_counter()
    assert sum(t[2] for t in tile(document, item)) == 400
    assert time.perf_counter() - began < 1


def test_leaks_equal_tiling_of_every_pair(spark):
    """Every document is tiled with every item here; only those with a common run of five words may match."""
    rng = random.Random(5)
    items = {i: words(rng, rng.randint(5, 30)) for i in range(12)} | {12: ["ka", "lo"], 13: words(rng, 4)}
    texts = {100: items[12], 101: [*items[12], "mi"], 102: items[13]}
    for i in range(60):
        parts = [items[rng.randrange(12)] for _ in range(2)]
        cut = rng.randint(0, len(parts[0]))
        texts[i] = [*parts[0][cut:], *words(rng, rng.randint(0, 9)), *parts[0][:cut], *parts[1][: rng.randint(0, 30)]]
    number = {w: n for n, w in enumerate({w for text in [*items.values(), *texts.values()] for w in text})}
    expected = set()
    for doc_id, text in texts.items():
        for item_id, item in items.items():
            seeds = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (text, item)]
            tiles = greedy_tiles([number[w] for w in text], [number[w] for w in item], 3) if seeds[0] & seeds[1] else []
            if text == item or sum(t[2] for t in tiles) >= 0.8 * len(item):
                expected.add((doc_id, item_id, len(tiles) or 1))
    docs = spark.createDataFrame([(i, " ".join(t).encode().upper().decode(), None, None, None) for i, t in texts.items()], DOCUMENTS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] * 2, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.tiles) for r in benchmark_leaks(docs, benchmark).collect()) == sorted(expected)
    left = {r.doc_id for r in without_leaks(docs, benchmark).collect()}
    assert left == texts.keys() - {e[0] for e in expected} and left
    assert benchmark_leaks(docs.limit(0), benchmark).collect() == benchmark_leaks(docs, benchmark.limit(0)).collect() == []


def test_learned_terms_score_held_out_texts(spark):
    """The insults are made-up words; there are more of them than a small fixed lexicon would hold."""
    rng = random.Random(12)
    insults = sorted({"".join(rng.choices("bdfghjkpqrsvxyz", k=9)) for _ in range(260)})
    rows = []
    for i in range(2600):
        text = words(rng, 12)
        if i % 2:
            text[::2] = [insults[(i // 2 + 40 * k) % len(insults)] for k in range(6)]
        rows.append((" ".join(text), i % 2))
    learned = spark.createDataFrame([*rows, (None, 1), ("", 1), (rows[0][0], None)], "text string, toxic int")
    model = learn_toxicity(learned)
    assert len(model.terms) > 200
    held = [(i, " ".join([*words(rng, 9), *([insults[i]] if i % 2 else [])]), None, None, None) for i in range(200)]
    got = {r.doc_id: r.predicted for r in score_toxicity(spark.createDataFrame(held, DOCUMENTS), model).collect()}
    assert got == {i: i % 2 for i in range(200)}
    empty = learn_toxicity(learned.limit(0))
    assert not empty.terms and {r.predicted for r in score_toxicity(documents(spark), empty).collect()} == {0}
