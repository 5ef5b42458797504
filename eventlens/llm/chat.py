"""Chat transcripts for training, from a log that stores growing snapshots of the same conversation.

Each turn gets a hash of all turns up to it. A conversation whose last hash is a prefix hash of a longer one
is a snapshot of it and goes; the others are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import Workspace
from eventlens.tables import table_path

TURNS_TOGETHER = 256


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add the number of turns so far, ``n``, and two hashes of them, ``h1`` and ``h2``.

    A prefix hash combines its turns' hashes, each taken with its turn number, by exclusive or. So runs of
    turns are hashed apart and put together after, and a very long conversation is no single task.
    """
    chunk = F.floor(F.col("turn") / TURNS_TOGETHER).alias("chunk")
    content = [F.col("turn"), F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))]
    hashed = turns.select(
        "*", chunk, F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(17), *reversed(content)).alias("b")
    )
    chunks = hashed.groupBy("conv_id", "chunk").agg(
        F.count("*").alias("n0"), F.bit_xor("a").alias("a0"), F.bit_xor("b").alias("b0")
    )
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.select(
        "conv_id",
        "chunk",
        F.coalesce(F.sum("n0").over(earlier), F.lit(0)).alias("n0"),
        F.coalesce(F.bit_xor("a0").over(earlier), F.lit(0)).alias("a0"),
        F.coalesce(F.bit_xor("b0").over(earlier), F.lit(0)).alias("b0"),
    )
    so_far = Window.partitionBy("conv_id", "chunk").orderBy("turn", "role", "text")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hashed.join(before, ["conv_id", "chunk"]).select(
        *turns.columns,
        "chunk",
        (F.col("n0") + F.count("*").over(so_far)).alias("n"),
        F.col("a0").bitwiseXOR(F.bit_xor("a").over(so_far)).alias("h1"),
        F.col("b0").bitwiseXOR(F.bit_xor("b").over(so_far)).alias("h2"),
    )


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """The ids of the conversations that no other one continues; of equal ones the smallest id.

    Equal conversations and equal prefixes are grouped before the join, so a very common opening is one row.
    """
    whole = hashed.groupBy("conv_id").agg(F.max(F.struct("n", "h1", "h2")).alias("last"))
    ends = whole.groupBy("last.n", "last.h1", "last.h2").agg(F.min("conv_id").alias("conv_id"))
    length = whole.select("conv_id", F.col("last.n").alias("turns"))
    prefixes = hashed.join(length, "conv_id").where("n < turns").select("n", "h1", "h2").distinct()
    return ends.join(prefixes, ["n", "h1", "h2"], "left_anti").select("conv_id", F.col("n").alias("turns"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Keep maximal conversations and render them.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns ``conv_id``,
    ``turns`` (of the whole conversation), ``part`` and ``text``: each turn as
    ``<|role|>``, a line end, its text and ``<|end|>``. A part holds the turns of one run of 256 turn
    numbers; nearly all conversations have one part, and the parts of a long one follow each other.

    Rows without ``conv_id`` or ``turn`` are left out, repeated rows count once. A null role is rendered as
    ``user`` and a null text as empty. Turns with the same number are ordered by role and text.
    """
    turns = conversations.where("conv_id is not null and turn is not null")
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    hashed = Workspace(conversations.sparkSession, "chat").store(prefix_hashes(turns), "hashed")
    turn = F.concat(
        F.lit("<|"), F.coalesce("role", F.lit("user")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("<|end|>\n")
    )
    parts = (
        hashed.join(maximal_conversations(hashed), "conv_id")
        .groupBy("conv_id", "turns", F.col("chunk").alias("part"))
        .agg(F.array_sort(F.collect_list(F.struct("n", turn.alias("turn")))).alias("turn_texts"))
    )
    return parts.select("conv_id", "turns", "part", F.array_join("turn_texts.turn", "").alias("text"))


def corpus_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All maximal conversations, rendered."""
    return format_conversations(spark.read.parquet(table_path(tables_dir, "conversations")))


CORPUS_CONVERSATIONS_SQL = """
with turns as (select distinct conv_id, turn, role, text from conversations
               where conv_id is not null and turn is not null),
whole as (select conv_id, count(*) as turns,
                 list({'turn': turn, 'role': role, 'text': text} order by turn, role nulls first, text nulls first) as content
          from turns group by conv_id),
ends as (select min(conv_id) as conv_id, turns, content from whole group by turns, content),
maximal as (select conv_id, turns from ends a where not exists (
              select 1 from whole b where b.turns > a.turns and b.content[1:a.turns] = a.content))
select m.conv_id, m.turns, t.turn // 256 as part,
       string_agg('<|' || coalesce(role, 'user') || '|>' || chr(10) || coalesce(text, '') || '<|end|>' || chr(10), ''
                  order by turn, role nulls first, text nulls first) as text
from maximal m join turns t using (conv_id) group by all
"""
