"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words that labelled toxic documents use and others don't. Its trie is intersected with
Levenshtein automata into one transition table, which reads all words of a block of texts in step. Each
hit counts by how exact it is and by its context: inside quotation marks it may only report an insult.
What a hit of each kind is worth is learned from the labelled documents too.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.near_duplicates import signature
from eventlens.llm.storage import Workspace, documents, held_out
from eventlens.llm.words import text_blocks, text_shingles
from eventlens.tables import table_path

LEARNED_DOCUMENTS = 10_000
FUZZY_LETTERS = 5
CONTEXT_BYTES = 60
STEM_LETTERS = range(4, 9)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
# Marks that open and close a quotation in each style. A curly apostrophe closes only what a single mark opened.
_QUOTES = (('"', '"'), ("“”„‟", "“”„‟"), ("«»‹›", "«»‹›"), ("‘‚", "’‘"))
_FIXED_SPACES = "\u00a0\u202f"  # between French quotation marks and the words
_MARKS = sorted({mark for style in _QUOTES for marks in style for mark in marks} | set(_FIXED_SPACES))
EXACT, MISSPELLED, QUOTED = 2, 1, 2
KINDS = ("misspelled", "exact", "misspelled in quotes", "exact in quotes")
_PRIOR = np.array([0.7, 0.9, 0.3, 0.4])


def _mark_places(data: np.ndarray) -> dict[str, np.ndarray]:
    """Where each quotation mark and fixed space begins in UTF-8 text."""
    leads = {lead: np.flatnonzero(data == lead) for lead in {mark.encode()[0] for mark in _MARKS}}
    out = {}
    for mark in _MARKS:
        lead, *rest = mark.encode()
        places = leads[lead][leads[lead] < len(data) - len(rest)]
        for i, byte in enumerate(rest, 1):
            places = places[data[places + i] == byte]
        out[mark] = places
    return out


def _any_between(places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.searchsorted(places, high) > np.searchsorted(places, low)


class FuzzyLexicon:
    """Recognises words within one edit of a term, and words that begin with a stem.

    A term that ends in ``*`` is a stem. Stems, terms under ``FUZZY_LETTERS`` bytes and those in ``strict``
    are matched exactly.
    """

    def __init__(self, terms: list[str], strict: Collection[str] = ()):
        children: list[dict[int, int]] = [{}]
        fuzzy, term, close_term, stem = [False], [False], [False], [False]
        spelled: dict[int, str] = {}
        words = sorted({t.lower().encode() for t in terms if t.strip("*")})
        as_written = {t.lower().encode() for t in strict}
        for word in words:
            node, letters = 0, word.rstrip(b"*")
            edits = letters == word and len(word) >= FUZZY_LETTERS and word not in as_written
            fuzzy[0] |= edits
            for byte in letters:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    for flags in (fuzzy, term, close_term, stem):
                        flags.append(False)
                node = children[node][byte]
                fuzzy[node] |= edits
            term[node] = True
            close_term[node] |= edits
            spelled[node] = word.decode()
            stem[node] |= letters != word

        def with_skips(states: set[tuple[int, int]]) -> frozenset:
            """A letter of the term that the text leaves out costs an edit and reads nothing."""
            skips = {(c, 1) for n, e in states if not e for c in children[n].values() if fuzzy[c]}
            return frozenset(s for s in states | skips if s[1] == 0 or (s[0], 0) not in states)

        def step(states: frozenset, byte: int) -> frozenset:
            out = set()
            for node, edits in states:
                if byte in children[node] and (not edits or fuzzy[children[node][byte]]):
                    out.add((children[node][byte], edits))
                if not edits and fuzzy[node]:
                    out.add((node, 1))
                    out.update((c, 1) for c in children[node].values() if fuzzy[c])
            return with_skips(out)

        alphabet = sorted({b for w in words for b in w.rstrip(b"*")})
        self.symbol = np.zeros(256, dtype=np.int64)
        self.symbol[alphabet] = np.arange(1, len(alphabet) + 1)
        other = next(b for b in range(256) if b not in alphabet)
        queue = [frozenset(), with_skips({(0, 0)})]
        numbers = {states: i for i, states in enumerate(queue)}
        table = []
        for states in queue:
            row = []
            for byte in [other, *alphabet]:
                to = step(states, byte)
                if to not in numbers:
                    numbers[to] = len(numbers)
                    queue.append(to)
                row.append(numbers[to])
            table.append(row)
        self.table = np.array(table, dtype=np.int64)
        exact = [any(term[n] and not e for n, e in s) for s in queue]
        close = [any(close_term[n] and e for n, e in s) for s in queue]
        self.accept = np.where(exact, EXACT, np.where(close, MISSPELLED, 0))
        self.meant = [next((spelled[n] for n, e in sorted(s) if e and close_term[n]), None) for s in queue]
        self.begun = np.array([any(stem[n] and not e for n, e in s) for s in queue])
        self.longest = max(map(len, words), default=0) + 1

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, the kind (a place in ``KINDS``) and the final state of every hit in a block."""
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = _IN_WORD[data]
        marks = _mark_places(data)
        for mark, places in marks.items():
            for i in range(len(mark.encode())):
                inside[1 + places + i] = False
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts], ends[cuts - 1] = inside[1:-1][cuts], inside[1:-1][cuts - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        symbols = self.symbol[_LOWER[data]]
        state, alive, found = np.ones(len(start), dtype=np.int64), np.arange(len(start)), []
        for i in range(self.longest + 1):
            begun, over = self.begun[state[alive]], end[alive] == start[alive] + i
            found.append(alive[begun | (over & (self.accept[state[alive]] > 0))])
            alive = alive[~begun & ~over]
            state[alive] = self.table[state[alive], symbols[start[alive] + i]]
            alive = alive[state[alive] > 0]
        hit = np.sort(np.concatenate(found))
        text = np.searchsorted(offsets, start[hit], "right") - 1
        before = np.maximum(start[hit] - CONTEXT_BYTES, offsets[text])
        after = np.minimum(end[hit] + CONTEXT_BYTES, offsets[text + 1])
        quoted = np.zeros(len(hit), dtype=bool)
        for opening, closing in _QUOTES:
            opened = np.any([_any_between(marks[m], before, start[hit]) for m in opening], axis=0)
            quoted |= opened & np.any([_any_between(marks[m], end[hit], after) for m in closing], axis=0)
        return text, self.accept[state[hit]] - 1 + QUOTED * quoted, state[hit]


def _hit_counts(lexicon: FuzzyLexicon, column: pa.Array) -> np.ndarray:
    """For each text the number of hits of each kind."""
    out = np.zeros((len(column), len(KINDS)), dtype=np.int64)
    for row, data, offsets in text_blocks(column):
        text, kind, _ = lexicon.hits(data, offsets)
        np.add.at(out, (row + text, kind), 1)
    return out


class ToxicityModel:
    """Scores a text by the chance that none of its hits makes it toxic."""

    def __init__(self, terms: list[str], base: float = 0.03, worth: np.ndarray = _PRIOR, strict: Collection[str] = ()):
        self.terms, self.base, self.worth = terms, base, np.clip(worth, 0.0, 0.999)
        self.lexicon = FuzzyLexicon(terms, strict)

    def scores(self, column: pa.Array) -> np.ndarray:
        hits = _hit_counts(self.lexicon, column)
        return 1 - (1 - self.base) * np.exp(hits @ np.log(1 - self.worth))


def _without_copies(rows: DataFrame) -> DataFrame:
    """Drop near copies from a bounded sample, as a copied document's words would look like insults.

    Documents that agree on two coordinates of a MinHash signature, in one of four places, are copies.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [signature(s)[:8].view(np.int64) if len(s) else [] for s in text_shingles(batch.column(1), 5)]
            found = pa.array([list(p) for p in pairs], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["id", "pairs"])

    known = rows.select(F.xxhash64("text").alias("id"), "text").mapInArrow(keys, "id long, pairs array<long>")
    places = known.select("id", F.posexplode("pairs").alias("place", "pair"))
    later = places.groupBy("place", "pair").agg(F.min("id").alias("first"), F.collect_set("id").alias("ids"))
    later = later.select("first", F.explode("ids").alias("id")).where("id <> first").select("id").distinct()
    return rows.join(later, F.xxhash64("text") == F.col("id"), "left_anti")


def _choose_terms(counts: dict[str, int]) -> list[str]:
    """Words and stems, the most frequent first. A stem is a term of its own only if no single longer stem or
    word accounts for most of its documents, and words that a chosen stem covers are left out."""
    longest_share: dict[str, int] = {}
    for term, count in counts.items():
        letters = term.rstrip("*")
        shorter = [letters[:n] + "*" for n in STEM_LETTERS if n < len(letters) or (n == len(letters) and term == letters)]
        for stem in shorter:
            longest_share[stem] = max(longest_share.get(stem, 0), count)
    own = {t: c for t, c in counts.items() if not t.endswith("*") or longest_share.get(t, 0) < 0.8 * c}
    covered = {t for t in own if any(t != (s := t[:n] + "*") and s in own for n in STEM_LETTERS)}
    return sorted(own.keys() - covered, key=lambda t: (-own[t], t))


def _common_neighbours(harmless: DataFrame, lexicon: FuzzyLexicon) -> list[str]:
    """Terms that are one edit from an ordinary word: in over one of a thousand harmless documents."""

    def meant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = set()
            for row, data, offsets in text_blocks(batch.column(0)):
                text, kind, state = lexicon.hits(data, offsets)
                close = kind % QUOTED == MISSPELLED - 1
                pairs |= {(row + t, lexicon.meant[s]) for t, s in zip(text[close], state[close], strict=True)}
            yield pa.RecordBatch.from_arrays([pa.array([term for _, term in pairs], pa.string())], names=["term"])

    found = harmless.select("text").mapInArrow(meant, "term string").groupBy("term").count()
    return [r["term"] for r in found.where(F.col("count") > harmless.count() / 1000).collect()]


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn the lexicon and the worth of hits from rows with ``text`` and ``toxic`` (0 or 1).

    A term, a word or the stem of several, is in at least five toxic documents and one in a hundred of
    them, and next to never in others. Copies, null texts and other labels teach nothing; without any toxic
    document the lexicon is empty.
    """
    rows = labelled.where("text is not null and toxic in (0, 1)").select("text", "toxic").distinct()
    rows = Workspace(labelled.sparkSession, "toxicity").store(_without_copies(rows), "labelled")
    bad = rows.where("toxic = 1").count()
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word")
    stems = [F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEM_LETTERS]
    seen = rows.select(F.xxhash64("text").alias("id"), "toxic", word)
    seen = seen.select("id", "toxic", F.explode(F.array("word", *stems)).alias("term")).where("length(term) > 2")
    often = seen.where("toxic = 1").groupBy("term").agg(F.countDistinct("id").alias("bad"))
    often = {r["term"]: r["bad"] for r in often.where(F.col("bad") >= max(5, bad // 100)).collect()}
    candidates = labelled.sparkSession.createDataFrame([(t,) for t in often], "term string")
    elsewhere = seen.where("toxic = 0").join(F.broadcast(candidates), "term").groupBy("term")
    for r in elsewhere.agg(F.countDistinct("id").alias("good")).collect():
        if r["good"] > 0.02 * often[r["term"]]:
            del often[r["term"]]
    found = _choose_terms(often)
    strict = _common_neighbours(rows.where("toxic = 0"), FuzzyLexicon(found))
    lexicon = FuzzyLexicon(found, strict)

    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = _hit_counts(lexicon, batch.column(0)) > 0
            kind = np.where(hits.any(axis=1), hits.argmax(axis=1), -1)
            kind[hits[:, EXACT - 1]] = EXACT - 1
            yield pa.RecordBatch.from_arrays([pa.array(kind), batch.column(1)], names=["kind", "toxic"])

    worth, base = _PRIOR.copy(), 0.03
    by_kind = rows.mapInArrow(kinds, "kind long, toxic int").groupBy("kind").agg(F.sum("toxic"), F.count("*"))
    for kind, toxic, total in by_kind.collect():
        if kind < 0:
            base = min(toxic / total, 0.4)
        else:
            worth[kind] = (toxic + 2 * _PRIOR[kind]) / (total + 2)
    return ToxicityModel(found, base, worth, strict)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on) for
    every row. Only ``text`` is looked at; null and empty texts get the score of a text without hits."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.scores(batch.column(2))
            columns = [*batch.columns[:2], pa.array(score), pa.array((score >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text")
    return rows.mapInArrow(scored, "doc_id long, held_out boolean, score double, predicted int")


def learned_sample(docs: DataFrame, labels: DataFrame, size: int = LEARNED_DOCUMENTS) -> DataFrame:
    """Texts and labels of at most ``size`` labelled documents outside the held-out fifth, picked by a hash
    of their ids. The bound lets the ids go to every task, so no text is shuffled to find them."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from a bounded sample of the labelled ones."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return score_toxicity(docs, learn_toxicity(learned_sample(docs, labels)))
