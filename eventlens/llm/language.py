"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector multiplies its letters' vectors, turned
by their place, and a text's vector adds those of its trigrams. A language's prototype adds up the
vectors of its labelled documents; a text gets the language whose prototype has the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.storage import documents, held_out

DIMENSIONS = 512
UNKNOWN = "und"
UNJUDGED_TRIGRAMS = 16
_CODES = 128  # letter codes; 0 stands for everything between words
_STORED = 1 << 15  # trigram vectors held at a time
_AT_ONCE = 1 << 12
_TRIGRAMS = 1 << 18
_ROWS = 256


def _letter_codes() -> np.ndarray:
    """Letters of the Latin blocks get a code of their own; the letters of other scripts share codes."""
    codes, own = np.zeros(1 << 16, dtype=np.int32), 0
    for point in range(1 << 16):
        letter = chr(point)
        if letter.isalpha():
            if point < 0x180 and letter.lower() == letter and own < _CODES - 2:
                own += 1
                codes[point] = own
            else:
                codes[point] = 1 + point % (_CODES - 1)
    return codes


class Profiles:
    """Trigram vectors, made when they are first needed. Only so many are held; then they are made anew."""

    def __init__(self):
        self._letters = np.random.default_rng(5).choice(np.array([-1, 1], np.int8), (_CODES, DIMENSIONS))
        self._codes = _letter_codes()
        self._row = np.full(_CODES**3, -1, dtype=np.int32)
        self._vectors = np.empty((_STORED, DIMENSIONS), dtype=np.float32)
        self._used = 0

    def trigrams(self, text: str) -> np.ndarray:
        """The codes of a text's trigrams in order; empty if the text has no letter."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = self._codes[np.minimum(points, 0xFFFF)]
        for i in np.flatnonzero(points > 0xFFFF):
            codes[i] = 1 + int(points[i]) % (_CODES - 1) if chr(points[i]).isalpha() else 0
        if not codes.any():
            return codes[:0]
        codes = np.concatenate([[0], codes, [0]])
        codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        return (codes[:-2] * _CODES + codes[1:-1]) * _CODES + codes[2:]

    def bundle(self, trigrams: np.ndarray) -> np.ndarray:
        """The sum of the vectors of these trigrams."""
        kinds, counts = np.unique(trigrams, return_counts=True)
        total = np.zeros(DIMENSIONS, dtype=np.float32)
        for at in range(0, len(kinds), _AT_ONCE):
            part = kinds[at : at + _AT_ONCE]
            self._hold(part[self._row[part] < 0], part)
            total += counts[at : at + _AT_ONCE].astype(np.float32) @ self._vectors[self._row[part]]
        return total

    def _hold(self, new: np.ndarray, needed: np.ndarray) -> None:
        if self._used + len(new) > _STORED:
            self._row[:] = -1
            self._used, new = 0, needed
        if len(new):
            a, b, c = new // _CODES**2, new // _CODES % _CODES, new % _CODES
            bound = np.roll(self._letters[a], 2, axis=1) * np.roll(self._letters[b], 1, axis=1) * self._letters[c]
            self._vectors[self._used : self._used + len(new)] = bound
            self._row[new] = np.arange(self._used, self._used + len(new))
            self._used += len(new)


_SHARED: list[Profiles] = []


def _profiles() -> Profiles:
    if not _SHARED:
        _SHARED.append(Profiles())
    return _SHARED[0]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, _ROWS) for at in range(0, len(batch), _ROWS))


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One vector for each language of a task. Trigrams are added up in blocks, so that no batch is held whole."""
    profiles, sums, waiting = _profiles(), {}, {}

    def add(lang: str) -> None:
        trigrams = np.concatenate(waiting.pop(lang))
        sums[lang] = sums.get(lang, 0) + profiles.bundle(trigrams).astype(np.float64)

    for batch in batches:
        for part in _slices(batch):
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                waiting.setdefault(lang, []).append(profiles.trigrams(text))
            for lang in [k for k, v in waiting.items() if sum(map(len, v)) > _TRIGRAMS]:
                add(lang)
    for lang in list(waiting):
        add(lang)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
        names=["lang", "vector"],
    )


class LanguageModel:
    """A prototype for each language."""

    def __init__(self, languages: list[str], prototypes: np.ndarray):
        self.languages = languages
        norms = np.linalg.norm(prototypes, axis=1, keepdims=True)
        self.prototypes = (prototypes / np.where(norms == 0, 1, norms)).astype(np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        return self._nearest(_profiles().trigrams(text or ""))

    def knows(self, text: str | None, least: float) -> bool:
        """Whether a text is in one of the languages: its cosine reaches ``least``, or less if the text is short.

        The fewer trigrams a text has, the lower its cosine with its own language. The limit is at ``least`` from
        176 trigrams on and falls to 0 at ``UNJUDGED_TRIGRAMS``, where texts of any language score alike.
        """
        trigrams = _profiles().trigrams(text or "")
        language, score = self._nearest(trigrams)
        return language != UNKNOWN and score >= least * min(1.0, 1.1 * (1 - UNJUDGED_TRIGRAMS / len(trigrams)))

    def _nearest(self, trigrams: np.ndarray) -> tuple[str, float]:
        if not len(trigrams) or not self.languages:
            return UNKNOWN, 0.0
        vector = _profiles().bundle(trigrams)
        alike = self.prototypes @ vector / max(float(np.linalg.norm(vector)), 1e-9)
        best = int(np.argmax(alike))
        return self.languages[best], min(max(float(alike[best]), 0.0), 1.0)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn a prototype for each value of ``lang`` from all rows with a text and a language."""
    rows = labelled.where("text is not null and lang is not null").select("lang", "text")
    sums = (
        rows.mapInArrow(_bundles, "lang string, vector array<double>")
        .select("lang", F.posexplode("vector").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    languages = sorted({r["lang"] for r in sums})
    prototypes = np.zeros((len(languages), DIMENSIONS))
    for r in sums:
        prototypes[languages.index(r["lang"]), r["place"]] = r["value"]
    return LanguageModel(languages, prototypes)


def _predictions(model: LanguageModel):
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole)):
            found = [model.predict(text) for text in batch.column(2).to_pylist()]
            arrays = [
                *batch.columns[:2],
                pa.array([x[0] for x in found], pa.string()),
                pa.array([x[1] for x in found], pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "held_out", "lang_pred", "score"])

    return predicted


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (the cosine, 0 to 1) for every row.

    Only ``text`` is looked at. A null text or one without letters is ``und`` with score 0.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text")
    return rows.mapInArrow(_predictions(model), "doc_id long, held_out boolean, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.2) -> DataFrame:
    """Keep the rows of ``docs`` whose text is in one of the learned languages.

    Texts without letters go, and so do texts whose cosine is too low for their length (``LanguageModel.knows``).
    """
    place = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole)):
            keep = [model.knows(text, least) for text in batch.column(place).to_pylist()]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out fifth."""
    docs = documents(spark, tables_dir)
    return identify_languages(docs, learn_languages(docs.where(~held_out())))
