"""Packed sequences: token ids as the tokenizer gives them, no gaps, nothing lost, few sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm.packing import WordTokens, pack_documents, plan_packing
from tests.llm.rows import DOCUMENTS, documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENS = WordTokens(FILE)


def ids_of(text):
    return TOKENS._tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t'.,É<|ae5"))))
def test_word_by_word_ids_equal_those_of_the_whole_text(text):
    assert np.frombuffer(TOKENS.text_ids(text), "<u4").tolist() == ids_of(text)


def test_special_tokens_and_contractions():
    for text in ("It's <|endoftext|> DON'T <|ENDOFTEXT|>x", "a...b ,. İÍ ẞ", "x'll're 'S"):
        assert np.frombuffer(TOKENS.text_ids(text), "<u4").tolist() == ids_of(text)


def test_every_piece_is_packed_once(spark):
    docs = documents(spark)
    rows = pack_documents(docs, FILE).collect()
    expected = sorted(
        (r.doc_id or -1, p, start, len(cut), zlib.crc32(np.array(cut, "<u4").tobytes()))
        for r in docs.collect()
        for ids in [[*ids_of(r.text or ""), 0]]
        for p, start in enumerate(range(0, len(ids), 2048))
        for cut in [ids[start : start + 2048]]
    )
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], DOCUMENTS), FILE).collect() == []


def fewest(lengths, capacity):
    """The fewest bins, by trying all ways."""
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for b in {x: k for k, x in enumerate(bins)}.values():
            if bins[b] + lengths[i] <= capacity:
                place(i + 1, [*bins[:b], bins[b] + lengths[i], *bins[b + 1 :]])
        place(i + 1, [*bins, lengths[i]])

    place(0, [])
    return best


def test_plan_is_near_the_fewest_sequences():
    rng, extra = random.Random(9), 0
    for _ in range(60):
        lengths = sorted((rng.randint(1, 20) for _ in range(8)), reverse=True)
        counts = {n: lengths.count(n) for n in lengths}
        runs = plan_packing(counts, 20)
        assert sum(r[2] for r in runs) == 8
        used = len({s for _, _, count, first, _ in runs for s in range(first, first + count)})
        extra += used - fewest(lengths, 20)
    assert extra <= 2
