"""Alignment of two tokenizers over the same texts.

Both tokenizers treat every word with the spaces before it on its own, so each different word is encoded
and aligned once per task, many new words at a time. The spans that the tokenizers report are coarse cuts:
where tokens share a character, the bytes they stand for place the cut within it. Which pairs of ids go
together is then counted over the corpus. Texts are dealt into chunks, which keep the numbers of their words
and each different word's links once; the corpus-wide counts then come back to the chunk by pair, so what is
shuffled grows with the different pairs of a chunk, not with its tokens.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.storage import Workspace, documents

CHUNK_BYTES = 16 << 20
CACHED_BYTES = 160 << 20
_ROWS = 256
_SPACE = "▁"  # how sentencepiece writes a space
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\s*\S)")
_PAIR = 1 << 32


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else one from U+0100 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ends(spans: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes. Spans are taken as they are, unless tokens share a character."""
    after = np.append(spans[1:, 0], spans[-1:, 1])
    whole = (spans[:, 0] < spans[:, 1]) & (after >= spans[:, 1])
    return np.where(whole, spans[:, 1], np.cumsum(lengths))


class Tokens:
    """Ids of a space and a text in both vocabularies, with the bytes at which they end."""

    def __init__(self, first: np.ndarray, second: np.ndarray, first_ends: np.ndarray, second_ends: np.ndarray):
        self.ids, self.ends = (first, second), (first_ends, second_ends)
        ends = np.sort(np.concatenate(self.ends), kind="stable")
        self.cuts = ends[1:][ends[1:] == ends[:-1]]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of tokens that share bytes, as one number, and where the shared bytes end.

        Each stretch between neighbouring ends of either kind lies in one token of both kinds.
        """
        ends = np.sort(np.concatenate(self.ends), kind="stable")
        ends = ends[np.append(True, ends[1:] != ends[:-1])]
        first, second = (i[np.searchsorted(e, ends)] for i, e in zip(self.ids, self.ends, strict=True))
        return first * _PAIR + second, ends


class Vocabularies:
    """A byte-level vocabulary of the tokenizers library and a sentencepiece model."""

    def __init__(self, first_file: str, second_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._first = Tokenizer.from_file(first_file)
        self._first.encode_special_tokens = True
        self._second = SentencePieceProcessor(model_file=second_file)
        letters, pieces = _byte_letters(), [self._second.id_to_piece(i) for i in range(self._second.get_piece_size())]
        first = {
            i: bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
            for token, i in self._first.get_vocab().items()
        }
        second = [
            bytes([int(p[3:5], 16)]) if self._second.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        self._bytes = [first.get(i, b"") for i in range(max(first) + 1)], second
        self._lengths = [np.array([len(x) for x in side]) for side in self._bytes]
        self.sizes = [len(side) for side in self._bytes]
        self.splits = not any(_SPACE in p.lstrip(_SPACE) for p in pieces)

    def encode(self, text: str) -> Tokens | None:
        """Encode a space and ``text``; None if a vocabulary does not give them back."""
        whole = " " + text
        raw = whole.encode()
        found = self._first.encode(whole, add_special_tokens=False)
        first = found.ids
        spans = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(first)).reshape(-1, 2)
        if b"".join(map(self._bytes[0].__getitem__, first)) != raw:
            return None
        if len(raw) != len(whole):  # spans count characters: find the bytes at which they start
            starts = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
            spans = np.append(starts, len(raw))[spans]
        pieces = self._second.encode(text, return_type="proto").pieces
        second = [p.id for p in pieces]
        if b"".join(map(self._bytes[1].__getitem__, second)) != raw:
            return None
        upto = np.array([p.end for p in pieces], dtype=np.int64) + 1  # these spans leave out the added space
        other = np.stack([np.append(0, upto[:-1]), upto], axis=1)
        first, second = np.array(first), np.array(second)
        return Tokens(first, second, _ends(spans, self._lengths[0][first]), _ends(other, self._lengths[1][second]))


class Words(dict):
    """Numbers for words, and for each number what aligning the word gives.

    ``groups`` are the ids of a word's groups as text. ``sizes`` has a row for each word: its ids of both kinds,
    groups and links; a word that a vocabulary does not give back has -1.
    """

    def __init__(self, vocabularies: Vocabularies):
        super().__init__()
        self._vocabularies = vocabularies
        ends = ",", "|", ";"  # what follows an id: another of its side, the other side, another group
        self._written = [f"{i}{end}" for end in ends for i in range(max(vocabularies.sizes))]
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.groups: list[str] = []
        self.sizes, self.links = np.empty((0, 4), dtype=np.int64), []
        self.held = 0
        self._new: list[str] = []

    def __missing__(self, word: str) -> int:
        if not word or word[-1].isspace():
            raise LookupError  # the next space belongs to this one's run
        self[word] = number = self._next(word)
        return number

    def _next(self, word: str) -> int:
        self._new.append(word)
        return len(self.groups) + len(self._new) - 1

    def _cut(self, text: str) -> list[int]:
        """The numbers of the words of a text, cut where both vocabularies always cut it."""
        if not self._vocabularies.splits:
            return [self._next(text)]
        try:
            return list(map(self.__getitem__, text.split(" ")))
        except LookupError:
            return [self[w] if not w[-1].isspace() else self._next(w) for w in _BETWEEN_WORDS.split(text)]

    def _add(self, words: list[str]) -> None:
        """Encode new words in one go; if the text is not given back, each on its own."""
        tokens = self._vocabularies.encode(" ".join(words))
        if tokens is None and len(words) > 1:
            for at in range(0, len(words), -(-len(words) // 8)):
                self._add(words[at : at + -(-len(words) // 8)])
            return
        if tokens is None:
            self.groups.append("")
            self.links.append((np.empty(0, np.int64), np.zeros(1, np.int64)))
            self.sizes = np.concatenate([self.sizes, np.full((1, 4), -1)])
            return
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        links, shared = tokens.links()
        edges = [np.searchsorted(e, ends, "right") for e in (*tokens.ends, tokens.cuts, shared)]
        group = [np.searchsorted(tokens.cuts, e) for e in tokens.ends]
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        ids, side = np.concatenate(tokens.ids)[order], np.concatenate([2 * group[0], 2 * group[1] + 1])[order]
        follows = np.where(np.diff(side, append=side[-1] + 1) == 0, 0, 1 + side % 2)
        written = list(map(self._written.__getitem__, (ids + follows * max(self._vocabularies.sizes)).tolist()))
        at = 0
        for end in (edges[0] + edges[1]).tolist():
            self.groups.append("".join(written[at:end]))
            at = end
        self.links.append((links, edges[3]))
        self.sizes = np.concatenate([self.sizes, np.diff(np.stack(edges, axis=1), axis=0, prepend=0)])
        self.held += 12 * len(links) + 8 * len(ids) + 300 * len(words) + 2 * int(ends[-1])

    def numbers(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text the numbers of its words; none for null and empty ones."""
        out = [np.array(self._cut(t) if t else [], dtype=np.int64) for t in texts]
        new, self._new = self._new, []
        for apart, run in groupby(new, lambda word: word[-1].isspace() or not self._vocabularies.splits):
            if apart:  # what came after such a word would change it
                for word in run:
                    self._add([word])
            else:
                self._add(list(run))
        return out

    def used(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The numbers with a count, how many links each has, and the links of all of them in a row."""
        codes = np.concatenate([np.empty(0, np.int64), *(c for c, _ in self.links)])
        numbers = np.flatnonzero(counts)
        lengths = np.maximum(self.sizes[:, 3], 0)
        return numbers, lengths[numbers], codes[np.repeat(counts > 0, lengths[: len(counts)])]


_LOADED: dict[tuple[str, str], Words] = {}


def _words(first_file: str, second_file: str) -> Words:
    key = (first_file, second_file)
    if key not in _LOADED:
        _LOADED[key] = Words(Vocabularies(*key))
    return _LOADED[key]


def token_groups(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """The smallest groups of tokens that cover the same bytes of a space and the text.

    Returns ``doc_id`` and ``groups``, an array of structs with the bytes ``start`` and ``end`` and the ids
    ``first`` and ``second`` of the two tokenizers. A text that is null or empty, or that a tokenizer does not
    reproduce, has no groups.
    """

    def grouped(vocabularies: Vocabularies, text: str | None) -> list[dict]:
        tokens = vocabularies.encode(text) if text else None
        if tokens is None:
            return []
        sides = [np.split(i, np.searchsorted(e, tokens.cuts[:-1], "right")) for i, e in zip(tokens.ids, tokens.ends, strict=True)]
        starts = [0, *tokens.cuts.tolist()]
        return [
            {"start": start, "end": end, "first": a.tolist(), "second": b.tolist()}
            for start, end, a, b in zip(starts, starts[1:], *sides, strict=False)
        ]

    kind = pa.list_(
        pa.struct([("start", pa.int64()), ("end", pa.int64()), ("first", pa.list_(pa.int32())), ("second", pa.list_(pa.int32()))])
    )

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = Vocabularies(first_file, second_file)
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                found = pa.array([grouped(vocabularies, t) for t in part.column(1).to_pylist()], kind)
                yield pa.RecordBatch.from_arrays([part.column(0), found], names=["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        groups, "doc_id long, groups array<struct<start: long, end: long, first: array<int>, second: array<int>>>"
    )


_ALIGNED = {
    "chunk": "long", "doc_id": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long",
    "groups_sha256": "string", "words": "binary", "lengths": "binary", "links": "binary", "place": "long", "a": "long",
    "b": "long", "n": "long",
}  # three kinds of rows: texts, the different words of a chunk, and its pairs
_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
_LINKED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _schema(kinds: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in kinds.items())


def _rows(size: int, **columns) -> pa.RecordBatch:
    """Rows of the shared table with the given columns; the others are null."""
    arrays = [pa.array(columns[n], _TYPES[k]) if n in columns else pa.nulls(size, _TYPES[k]) for n, k in _ALIGNED.items()]
    return pa.RecordBatch.from_arrays(arrays, names=list(_ALIGNED))


def _whole_chunk(chunk: int, words: Words, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The different words of a chunk with their links, and how often each pair is linked there."""
    numbers, lengths, links = words.used(counts)
    pairs, place = np.unique(links, return_inverse=True)
    n = np.bincount(place, np.repeat(counts[numbers], lengths), len(pairs)).astype(np.int64)
    packed = [x.astype(np.uint32).tobytes() for x in (numbers, lengths, place)]
    yield _rows(1, chunk=[chunk], words=[packed[0]], lengths=[packed[1]], links=[packed[2]])
    every = np.arange(len(pairs))
    yield _rows(len(pairs), chunk=np.full(len(pairs), chunk), place=every, a=pairs // _PAIR, b=pairs % _PAIR, n=n)


def _aligned(first_file: str, second_file: str):
    """Texts with their sizes and words, dealt into chunks; after each chunk comes what its words are."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(first_file, second_file)
        chunk, size, counts = TaskContext.get().partitionId() << 32, 0, np.zeros(0, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                texts = part.column(1).to_pylist()
                numbers = words.numbers(texts)
                found = []
                for own in numbers:
                    sizes = words.sizes[own]
                    if len(own) and sizes.min() >= 0:
                        groups = "".join(map(words.groups.__getitem__, own.tolist()))[:-1]
                        found.append((*sizes.sum(axis=0).tolist(), hashlib.sha256(groups.encode()).hexdigest(), own.astype(np.uint32).tobytes()))
                    else:
                        found.append((0, 0, 0, 0, "", None))
                used = [own for own, x in zip(numbers, found, strict=True) if x[5] is not None]
                seen = np.bincount(np.concatenate([np.empty(0, np.int64), *used]), minlength=len(words.groups))
                seen[: len(counts)] += counts
                counts = seen
                names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "words"]
                columns = dict(zip(names, zip(*found, strict=True), strict=True))
                yield _rows(len(part), chunk=np.full(len(part), chunk), doc_id=part.column(0), **columns)
                size += sum(len(t or "") for t in texts)
                if size > CHUNK_BYTES or words.held > CACHED_BYTES:
                    yield from _whole_chunk(chunk, words, counts)
                    chunk, size, counts = chunk + 1, 0, np.zeros(0, dtype=np.int64)
                    if words.held > CACHED_BYTES:
                        words.forget()
        if len(counts):
            yield from _whole_chunk(chunk, words, counts)

    return aligned


def _with_counts(rows: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up, for each text of a chunk, the corpus-wide counts of its links."""
    is_chunk = rows.column("lengths").is_valid()
    (known,), texts = rows.filter(is_chunk).to_pylist(), rows.filter(pc.invert(is_chunk))
    numbers, lengths, place = (np.frombuffer(known[k], np.uint32).astype(np.int64) for k in ("words", "lengths", "links"))
    counts = np.zeros((len(pairs), 2), dtype=np.int64)
    total = pairs.column("total").to_numpy()
    counts[pairs.column("place").to_numpy()] = np.stack([total == pairs.column("most").to_numpy(), total], axis=1)
    sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(counts[place], axis=0)])
    ends = np.cumsum(lengths)
    worth = np.zeros((int(numbers.max()) + 1, 2), dtype=np.int64)
    worth[numbers] = sums[ends] - sums[ends - lengths]
    found = [worth[np.frombuffer(w, np.uint32)].sum(axis=0) for w in texts.column("words").to_pylist()]
    found = np.array(found, dtype=np.int64).reshape(-1, 2)
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    columns = [*(texts.column(c) for c in kept), pa.array(found[:, 0]), pa.array(found[:, 1]), texts.column("groups_sha256")]
    return pa.table(columns, names=[*kept, "n_best", "count_sum", "groups_sha256"])


def link_tokens(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """Count which ids of two tokenizers cover the same bytes, and how usual each text's links are.

    ``first_file`` is a byte-level vocabulary of the tokenizers library, ``second_file`` a sentencepiece model.
    Both encode a space and the text; special tokens' names within a text are plain text. A link is a pair of
    tokens whose bytes overlap. Returns for every row ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), of
    groups between common cuts and of links, ``n_best`` (links whose pair is the second id's most frequent in
    the corpus, ties included), ``count_sum`` (the corpus-wide counts of the links' pairs added up) and the
    SHA-256 of the groups' ids. A text that is null or empty, or that a tokenizer does not reproduce, has no
    tokens: zeros and an empty string. Repeated rows each count.
    """
    work = Workspace(docs.sparkSession, "alignment")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    stored = work.store(texts.mapInArrow(_aligned(first_file, second_file), _schema(_ALIGNED)), "aligned")
    pairs = stored.where("a is not null").select(F.col("chunk").alias("holder"), "place", "a", "b", "n")
    totals = work.store(pairs.groupBy("a", "b").agg(F.sum("n").alias("total")), "totals")
    most = totals.groupBy("b").agg(F.max("total").alias("most"))  # a row for each id of the second vocabulary
    counts = pairs.join(totals, ["a", "b"]).join(F.broadcast(most), "b").select("holder", "place", "total", "most")
    linked = (
        stored.where("words is not null")
        .drop("place", "a", "b", "n")
        .groupBy("chunk")
        .cogroup(counts.groupBy("holder"))
        .applyInArrow(_with_counts, _LINKED)
    )
    without = stored.where("groups_sha256 = ''")
    none = [F.lit(0).cast("long").alias(name) for name in ("n_best", "count_sum")]
    return linked.unionByName(without.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *none, "groups_sha256"))


def corpus_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the byte-level and the sentencepiece vocabulary in ``TOKENIZER_DIR`` over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return link_tokens(documents(spark, tables_dir), *files)
