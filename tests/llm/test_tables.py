"""Chat transcripts, shards and embedding links."""

from __future__ import annotations

import numpy as np

from eventlens.llm.chat import CORPUS_CONVERSATIONS_SQL, corpus_conversations, format_conversations
from eventlens.llm.embedding_links import link_embeddings
from eventlens.llm.sharding import assign_shards, write_shards
from tests.conftest import duck, rows_of, sql_rows
from tests.llm.rows import DOCUMENTS, documents

TURNS = "conv_id long, turn long, role string, text string, n int"


def test_only_the_longest_snapshot_stays(spark):
    # Made-up chat turns.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye")]
    rows = [(1, i, *t, 0) for i, t in enumerate(talk[:2])] + [(2, i, *t, 0) for i, t in enumerate(talk)]
    rows += [(3, i, *t, 0) for i, t in enumerate(talk)] + [(4, 0, "user", "hi", 0), (4, 1, "assistant", "other", 0)]
    rows += [rows[0], (None, 0, "user", "hi", 0), (5, None, "user", "hi", 0)]
    rows += [(6, i, "user", str(i), 0) for i in range(600)]
    got = {(r.conv_id, r.part): r for r in format_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(got) == {(2, 0), (4, 0), (6, 0), (6, 1), (6, 2)}
    assert got[2, 0].text == (
        "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\n<|end|>\n<|user|>\nbye<|end|>\n"
    )
    whole = "".join(got[6, part].text for part in range(3))
    assert whole == "".join(f"<|user|>\n{i}<|end|>\n" for i in range(600))


def test_conversations_equal_sql(spark, odd_tables):
    con = duck(odd_tables)
    con.execute(f"CREATE VIEW conversations AS SELECT * FROM read_parquet('{odd_tables}/conversations.parquet')")
    assert rows_of(corpus_conversations(spark, odd_tables)) == sql_rows(con, CORPUS_CONVERSATIONS_SQL)


def test_shards_fit_and_hold_everything(spark):
    docs = documents(spark).union(spark.createDataFrame([(9, "x" * 900, None, None, None)] * 20, DOCUMENTS))
    rows = assign_shards(docs, 2000).collect()
    size = {}
    for r in rows:
        size.setdefault(r.shard, []).append(r.bytes)
    assert sorted(r.doc_id or -1 for r in rows) == sorted(r.doc_id or -1 for r in docs.collect())
    assert all(sum(s) <= 2000 or len(s) == 1 for s in size.values())
    assert all(r.shard_bytes == sum(size[r.shard]) and len(r.shard) == r.depth + 1 for r in rows)
    assert not any(a != b and b.startswith(a) for a in size for b in size)
    assert assign_shards(docs.limit(0)).collect() == []


def test_written_shards_hold_every_document(spark, tmp_path):
    docs = spark.createDataFrame([(i or None, f"{i} " * 40, 7) for i in range(30)], "doc_id long, text string, shard int")
    assigned = assign_shards(docs, 500)
    write_shards(docs, assigned, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert rows_of(stored.select("doc_id", "text")) == rows_of(docs.select("doc_id", "text"))
    assert len(list((tmp_path / "shards").glob("shard=*"))) == assigned.select("shard").distinct().count() > 1


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 24))
    rows = [(centres[i % 12] + rng.normal(size=24) * rng.uniform(0.05, 0.6)).tolist() for i in range(300)]
    rows += [rows[0], rows[0], [2 * x for x in rows[5]]]
    tiny = [[x * 1e-200 for x in rows[7]], [x * 1e200 for x in rows[7]]]
    rows += [rows[7], rows[7]]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    root = np.arange(len(rows))
    while (new := np.array([root[x].min() for x in linked])).tolist() != root.tolist():
        root = new
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [1.0]]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate([*rows[:-2], *tiny, *odd])], "vec_id long, embedding array<double>, home int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_embeddings(table).collect()}
    expected = {i: (int(linked[i].sum()) - 1, int(root[i]), bool(root[i] == i)) for i in range(len(rows))}
    assert got == expected | {len(rows) + i: (0, len(rows) + i, True) for i in range(len(odd))}
    assert link_embeddings(table.limit(0)).collect() == []
