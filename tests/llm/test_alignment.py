"""Tokenizer alignment against whole texts that are encoded in one go and compared token by token."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from eventlens.llm.alignment import link_tokens, token_groups
from tests.llm.rows import DOCUMENTS, documents

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SPACED = ["  a  b ", "foo ", " ", "\n", "a \n b\t\tc", "x\n y", "  q  r", "it's  'quoted'", "end.\r\n\r\n  Next", "a\x1c b"]
OTHER = ["日本語 と 😀𓀀 é é", "<|endoftext|> <s> <0x41>", "a▁b", "▁", "\x00 ﻿", "1 234,56 €", "​zero"]


def encoded(text):
    """Ids and bytes of both tokenizers for a whole text; None if they do not give the text back."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = {}
    for byte in range(256):  # the vocabulary's own spelling of each byte
        shown = byte if byte in {*range(33, 127), *range(161, 173), *range(174, 256)} else 256 + len([x for x in letters.values() if x[1]])
        letters[chr(shown)] = (byte, shown > 255)
    assert decoders.ByteLevel().decode(["Ġa"]) == " a"
    found = first.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(letters[c][0] for c in t)) for i, t in zip(found.ids, found.tokens, strict=True)]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    return (a, b) if text and all(b"".join(x[1] for x in t) == whole for t in (a, b)) else None


def brute_force(texts):
    links, out = {}, {}
    for doc, text in texts:
        both = encoded(text or "")
        links[doc] = []
        if both is None:
            out[doc] = (0, 0, 0, "")
            continue
        places = []
        for tokens in both:
            at, ranges = 0, []
            for i, piece in tokens:
                ranges.append((i, at, at + len(piece)))
                at += len(piece)
            places.append(ranges)
        cuts = sorted({e for _, _, e in places[0]} & {e for _, _, e in places[1]})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in places))
            start = cut
        links[doc] = [(a, b) for a, s, e in places[0] for b, t, f in places[1] if s < f and t < e]
        out[doc] = (*map(len, places), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    total = Counter(pair for found in links.values() for pair in found)
    most = Counter()
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    return {
        doc: (*out[doc][:3], len(x), sum(total[p] == most[p[1]] for p in x), sum(total[p] for p in x), out[doc][3])
        for doc, x in links.items()
    }


def test_links_equal_a_comparison_of_all_tokens(spark, monkeypatch):
    texts = [*enumerate([*SPACED, *OTHER, "", None]), (90, "the cat sat on the mat. " * 30), (91, "the cat’s naïve façade")]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    rows = link_tokens(table, *FILES).collect()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows}
    assert len(rows) == len(texts)
    assert got == brute_force(texts)


def test_groups_cover_every_byte(spark):
    texts = [*enumerate([*SPACED, *OTHER, "", None, "the cat’s naïve façade"])]
    for row in token_groups(spark.createDataFrame(texts, "doc_id long, text string"), *FILES).collect():
        both = encoded(texts[row.doc_id][1] or "")
        assert [g.start for g in row.groups] == [0, *(g.end for g in row.groups)][: len(row.groups)]
        if both is None:
            assert row.groups == []
            continue
        for side, name in zip(both, ("first", "second"), strict=True):
            assert [i for g in row.groups for i in g[name]] == [i for i, _ in side]
        assert row.groups[-1].end == sum(len(piece) for _, piece in both[0])


@pytest.mark.parametrize("empty", [False, True])
def test_odd_tables(spark, empty):
    docs = documents(spark)
    docs = docs.limit(0) if empty else docs
    rows = link_tokens(docs, *FILES).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in docs.collect())
    assert all(r.n_links == 0 for r in rows if r.groups_sha256 == "")
