"""Licence notices in documents.

The words of a text are compared with licence templates by the Dice coefficient of their word pairs. A notice may
stand anywhere: in a longer line, over several lines or behind comment marks. Each template is compared with every run
of words of a size at which the coefficient can reach the threshold, around pairs that such a run cannot do without.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.license_texts import TEMPLATES
from eventlens.llm.storage import documents

SIMILARITY = 0.8
RESERVED = "Proprietary"
HEADER_WORDS = 20
_STARTS = 1024  # passages compared at once begin at so many words

_GRANTS = {"licensed", "released", "distributed"}
_DENIALS = {"not", "never", "t"}  # "isn't" is read as two words

_WORD = re.compile(r"[A-Za-z0-9]+(?:\.[0-9]+)*")


def _words(text: str) -> list[str]:
    return " ".join(_WORD.findall(text)).lower().split()


def _denied(words: list[str], first: int, last: int) -> bool:
    """Whether a passage says that a work is not under a licence, as in "isn't licensed under"."""
    under = (k for k in range(max(first, 1), last) if words[k] in _GRANTS and words[k + 1] == "under")
    return any(words[k - 1] in _DENIALS for k in under)


class Template:
    """One wording of a notice. Its size, like a passage's, is the number of word pairs and a mark for either end."""

    def __init__(self, license_: str, words: list[str], similarity: float):
        self.license, self.words, self.similarity = license_, words, similarity
        self.pairs = Counter(zip(words, words[1:]))
        self.size = len(words) + 1
        self.longest = int(self.size * (2 - similarity) / similarity + 1e-9)
        self.least = math.ceil(self.size * similarity / (2 - similarity) - 1e-9)

    def signs(self) -> list[tuple[str, ...]]:
        """Pairs of which every similar passage has at least one, long words first: without them, too few are left."""
        if len(self.words) == 1:
            return [tuple(self.words)]
        spare, out = self.least - 3, []
        for pair in sorted(self.pairs, key=lambda p: (len(p[0]) + len(p[1]), p)):
            spare -= self.pairs[pair]
            if spare < 0:
                out.append(pair)
        return out

    def passages(self, words: list[str], places: list[int]) -> Iterator[tuple[int, float, int, int]]:
        """``(weight, similarity, first word, last word)`` of similar passages around these places, the best one for each
        first word. The weight is the number of shared pairs less those that only one side has."""
        low = high = 0
        for place in places:
            if place - self.longest > high:
                yield from self._compare(words, low, high)
                low = place - self.longest
            elif not high:
                low = max(place - self.longest, 0)
            high = min(place + self.longest, len(words))
        yield from self._compare(words, low, high)

    def _compare(self, words: list[str], low: int, high: int) -> Iterator[tuple[int, float, int, int]]:
        part = words[low:high]
        # A pair counts as often as the template has it: only in passages that begin after this earlier place.
        earlier = np.full(len(part) + self.longest, len(part))
        last = {pair: deque([-1] * count, count) for pair, count in self.pairs.items()}
        for k, pair in enumerate(zip(part, part[1:])):
            if pair in last:
                earlier[k] = last[pair][0]
                last[pair].append(k)
        if (earlier < len(part)).sum() < self.least - 2:
            return
        opens, shuts = np.zeros((2, len(earlier)), dtype=np.int64)
        opens[: len(part)] = [w == self.words[0] for w in part]
        shuts[: len(part)] = [w == self.words[-1] for w in part]
        starts, sizes = np.flatnonzero((earlier < len(part)) | (opens > 0)), np.arange(2, self.longest + 1)
        for i in range(0, len(starts), _STARTS):
            start = starts[i : i + _STARTS, None]
            ends = start + sizes - 2
            shared = opens[start] + shuts[ends]
            shared[:, 1:] += np.cumsum(earlier[ends[:, :-1]] < start, axis=1)
            alike = 2 * shared / (self.size + sizes)
            best = alike.argmax(axis=1)
            for row in np.flatnonzero(alike.max(axis=1) >= self.similarity - 1e-9):
                n = best[row]
                weight = 3 * shared[row, n] - self.size - sizes[n]
                yield int(weight), float(alike[row, n]), low + int(start[row, 0]), low + int(ends[row, n])


class LicenseTemplates:
    """Templates by the pairs that lead to them."""

    def __init__(self, templates: dict[str, list[str]], similarity: float):
        known = {(name, *_words(text)) for name, texts in templates.items() for text in texts}
        self.signs: dict[tuple[str, ...], list[Template]] = defaultdict(list)
        for name, *words in sorted(known):
            if words:
                template = Template(name, words, similarity)
                for sign in template.signs():
                    self.signs[sign].append(template)
        self.signs = dict(self.signs)
        self.single = any(len(sign) == 1 for sign in self.signs)

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(licence, similarity, start, end)`` of every licence's notice, the most similar one if it has several.

        Where passages overlap, the one with the greatest weight counts, so that a notice is not taken for another
        version's. A passage that denies a licence is no notice. A reservation of all rights next to a licence is part of that licence's header.
        """
        words, near = _words(text), defaultdict(list)
        places = [(k, pair) for k, pair in enumerate(zip(words, words[1:])) if pair in self.signs]
        if self.single:
            places += [(k, (w,)) for k, w in enumerate(words) if (w,) in self.signs]
        if not places:
            return []
        for k, sign in places:
            for template in self.signs[sign]:
                near[template].append(k)
        alike = [(*p, t.license) for t, at in near.items() for p in t.passages(words, at)]
        taken, notices = bytearray(len(words)), []
        for _, similarity, first, last, name in sorted(alike, key=lambda p: (-p[0], -p[1], p[2:])):
            if taken.find(1, first, last + 1) < 0:
                taken[first : last + 1] = b"\1" * (last + 1 - first)
                if not _denied(words, first, last):
                    notices.append((name, similarity, first, last))
        granted = [(first, last) for name, _, first, last in notices if name != RESERVED]
        found: dict[str, tuple[float, int, int]] = {}
        for name, similarity, first, last in sorted(notices, key=lambda p: p[2]):
            header = any(a - last <= HEADER_WORDS and first - b <= HEADER_WORDS for a, b in granted)
            if not (name == RESERVED and header) and (name not in found or similarity > found[name][0]):
                found[name] = (similarity, first, last)
        if not found:
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        return [(name, s, spans[first][0], spans[last][1]) for name, (s, first, last) in sorted(found.items())]


_SCHEMA = "doc_id long, license string, similarity double, start int, end int"


def scan_licenses(
    docs: DataFrame, templates: dict[str, list[str]] | None = None, similarity: float = SIMILARITY
) -> DataFrame:
    """Find licence notices in whole texts.

    Returns ``doc_id``, ``license``, ``similarity`` and the passage's ``start`` and ``end`` in characters:
    one row for each licence that a document names, and one row with nulls for a document that names none
    (null and empty texts too). Repeated rows are each scanned.
    """
    known = LicenseTemplates(TEMPLATES if templates is None else templates, similarity)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc, *found)
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                for found in known.scan(text or "") or [(None, None, None, None)]
            ]
            types = (pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32())
            columns = zip(*rows, strict=True) if rows else [()] * 5
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "license", "similarity", "start", "end"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scanned, _SCHEMA)


def corpus_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licenses(documents(spark, tables_dir))
