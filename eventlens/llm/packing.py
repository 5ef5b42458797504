"""Packing documents into fixed-length training sequences.

Only the number of pieces of each length decides how well they pack, and there are at most
``capacity`` lengths. So the driver packs a histogram: dominance reduction first fixes pairs of lengths
that no better packing could split, then best fit places the rest. The result is a list of runs ("the
next m pieces of this length go to these sequences at this offset"), and Spark numbers the pieces of
each length and looks up their run.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import Workspace, documents

SEQUENCE_TOKENS = 2048
CACHED_WORDS = 1_000_000
_MARKS = "!\"#$%&()*+,-./:;=?@[\\]^_`{|}~"
# Byte-level vocabularies write a byte that does not print as the next free letter from U+0100 on.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_UNPRINTED)}


class WordTokens(dict):
    """Token ids of words cut at spaces and line ends, as little-endian 32-bit bytes.

    The tokenizer splits at white space, and between letters and marks, before it merges anything, so a
    text's ids are its words' ids in a row. Each new word is encoded once; words of Latin letters go
    straight to the merge table, all others through the whole tokenizer.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._merge = self._tokenizer.model.tokenize
        self._normalize = self._tokenizer.normalizer.normalize_str

    def _letters(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return b"".join(token.id.to_bytes(4, "little") for token in self._merge(word))

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        if stem != word and stem.isalpha():
            ids = self[stem] + self[word[len(stem) :]]
        else:
            plain = word.lower() if word.isascii() else self._normalize(word)
            if plain.isalpha() and max(plain) < "\u0250":
                ids = self[plain] if plain != word else self._letters(word)
            else:
                found = self._tokenizer.encode(word, add_special_tokens=False).ids
                ids = b"".join(i.to_bytes(4, "little") for i in found)
        self[word] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_LOADED: dict[str, WordTokens] = {}


def _token_pieces(tokenizer_file: str, capacity: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _LOADED:
            _LOADED[tokenizer_file] = WordTokens(tokenizer_file)
        tokens = _LOADED[tokenizer_file]
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = tokens.text_ids(text or "") + b"\0\0\0\0"
                    for number, start in enumerate(range(0, len(ids) // 4, capacity)):
                        cut = ids[4 * start : 4 * (start + capacity)]
                        rows.append((doc, number, start, len(cut) // 4, zlib.crc32(cut)))
                columns = zip(*rows, strict=True)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return pieces


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of each text plus a closing id 0, cut into pieces of at most ``capacity`` ids.

    ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit numbers. A null text counts
    as empty and gives one piece of one id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(
        _token_pieces(tokenizer_file, capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long",
    )


class PackingPlan:
    """Packs a histogram of lengths into sequences of ``capacity``; see ``plan_packing``."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {n: c for n, c in counts.items() if c > 0}
        self.taken: dict[int, int] = defaultdict(int)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0

    def place(self, length: int, count: int, sequence: int, offset: int) -> None:
        """The next ``count`` pieces of ``length`` go to consecutive sequences, one each."""
        self.runs.append((length, self.taken[length], count, sequence, offset))
        self.taken[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]

    def reduce(self) -> None:
        """Fix every set that dominates all other sets its longest piece can be in (Martello and Toth).

        Let ``room`` be what the longest piece leaves free and ``mate`` the longest piece that fits there.
        If nothing fits, the longest piece stays alone. If no two or more pieces that fit together are
        longer than ``mate``, then whatever shares a sequence with the longest piece in some best packing
        can trade places with ``mate``, so the pair can be fixed.
        """
        for longest in sorted(self.left, reverse=True):
            while self.left.get(longest):
                room = self.capacity - longest
                lengths = sorted(self.left)
                fitting = [n for n in lengths if n <= room and (n != longest or self.left[n] > 1)]
                if not fitting:
                    count = self.left[longest]
                    self.place(longest, count, self.sequences, 0)
                    self.sequences += count
                    continue
                mate = fitting[-1]
                if mate < room and self._sums_between(fitting, mate, room):
                    break
                count = min(self.left[longest], self.left[mate]) if mate != longest else self.left[mate] // 2
                self.place(longest, count, self.sequences, 0)
                self.place(mate, count, self.sequences, longest)
                self.sequences += count

    @staticmethod
    def _sums_between(fitting: list[int], mate: int, room: int) -> bool:
        """Whether two or more pieces can have a total above ``mate`` and up to ``room``. Counts are not
        limited here, so a pair is fixed only if it dominates for certain."""
        if 2 * fitting[0] > room:
            return False
        sums, limit = 0, (1 << (room + 1)) - 1
        for n in fitting:
            sums |= 1 << n
        reached, wanted = sums, limit & ~((1 << (mate + 1)) - 1)
        for _ in range(room // fitting[0]):
            more = reached
            for n in fitting:
                more |= (reached << n) & limit
                if more & wanted:
                    return True
            if more == reached:
                return False
            reached = more
        return False

    def best_fit(self) -> None:
        """Place the remaining pieces, longest first, each where it leaves the least room."""
        free: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for length in sorted(self.left, reverse=True):
            while self.left.get(length):
                room = min((r for r in free if r >= length), default=None)
                if room is None:
                    count = self.left[length]
                    each = min(self.capacity // length, count)
                    full = count // each
                    first, self.sequences = self.sequences, self.sequences + full
                    for i in range(each):
                        self.place(length, full, first, i * length)
                    free[self.capacity - each * length].append((first, full))
                    continue
                first, size = free[room].pop()
                count = min(size, self.left[length])
                if count < size:
                    free[room].append((first + count, size - count))
                if not free[room]:
                    del free[room]
                self.place(length, count, first, self.capacity - room)
                if room > length:
                    free[room - length].append((first, count))


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, first rank, count, first sequence, offset)`` that place every piece."""
    plan = PackingPlan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return plan.runs


def _look_up(runs: list[tuple[int, int, int, int, int]]):
    table = np.array(runs, dtype=np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    keys = table[:, 0] << 44 | table[:, 1]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            run = table[np.searchsorted(keys, length << 44 | rank, "right") - 1]
            columns = [batch.column(i) for i in range(5)]
            columns += [pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])]
            names = [*batch.schema.names[:5], "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return placed


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there; sequences have no gaps.

    ``pieces`` must be a stored table, as it is read more than once. Pieces of one length are numbered
    in groups of a few thousand, so a very common length is not sorted in one task.
    """
    total = pieces.groupBy("length").count().collect()
    counts = {r["length"]: r["count"] for r in total}
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    slots = max(1, sum(counts.values()) // 4000)
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slots)).cast("int")
    grouped = pieces.withColumn("part", part)
    sizes = grouped.groupBy("part", "length").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("part", "length").orderBy("doc_id", "piece", "ids_crc32")
    ranked = grouped.join(starts, ["part", "length"]).withColumn("rank", F.col("before") + F.row_number().over(within) - 1)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*columns, "rank").mapInArrow(
        _look_up(plan_packing(counts, capacity)),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` ids.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row for each piece. Only
    documents longer than ``capacity`` are cut. Rows that repeat an id are packed one by one.
    """
    work = Workspace(docs.sparkSession, "packing")
    return pack_pieces(work.store(token_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the 49k word vocabulary in ``TOKENIZER_DIR``."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents(spark, tables_dir), file)
