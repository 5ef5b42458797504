"""Word analyses over ``text_lines`` (seq, line, arrival_ms).

Lines split on the single space character only, with JVM ``split`` rules: leading and inner
empty tokens are words, trailing ones are dropped, an empty line is one empty word and a line of
only spaces has none. Words compare by exact code points (no case folding or normalisation).
Arrival order is the line's ``seq``, then the token position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import transforms, windows
from eventlens.operators.ordered import ordered_scan
from eventlens.tables import read_table, table_path


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def words(spark: SparkSession, tables_dir: str, keep=("seq",)) -> DataFrame:
    return transforms.tokenize(lines(spark, tables_dir), "line", keep=keep)


def count_words(text: DataFrame, column: str = "value") -> DataFrame:
    """Batch word count over a one-column text DataFrame."""
    toks = text.select(F.explode(transforms.tokens(F.col(column))).alias("word"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word over all lines.

    The line column is read as plain text values; tokens are exploded and counted with a
    partial aggregate, so frequent words are combined before the shuffle.
    """
    text = spark.read.parquet(table_path(tables_dir, "text_lines")).select(F.col("line").alias("value"))
    return count_words(text)


def count_words_in_files(spark: SparkSession, path: str) -> DataFrame:
    """Word count over plain text files (one line per record)."""
    return count_words(spark.read.text(path))


# DuckDB keeps trailing empty strings and splits '' into [''], so the trailing spaces are
# stripped first and blank-only lines give no words.
_TOKENS_SQL = """
SELECT seq, CAST(pos - 1 AS INTEGER) AS pos, word FROM (
  SELECT seq, unnest(toks) AS word, unnest(range(1, len(toks) + 1)) AS pos FROM (
    SELECT seq, CASE WHEN regexp_matches(line, '^ +$') THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM text_lines))
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_TOKENS_SQL}) GROUP BY word"
TOKENIZE_LINES_SQL = _TOKENS_SQL


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token: line seq, 0-based position and word."""
    return words(spark, tables_dir).select("seq", F.col("pos").cast("int"), "word")


def word_count_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every token in arrival order, the occurrences of its word so far."""
    toks = words(spark, tables_dir)
    counted = ordered_scan(toks, ["word"], ["seq", "pos"], running={"count": ("count", F.lit(1))})
    return counted.select("seq", F.col("pos").cast("int"), "word", "count")


WORD_COUNT_RUNNING_SQL = f"""
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM ({_TOKENS_SQL})
"""


def word_count_window_3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A word's count each time it completes another group of three occurrences."""
    toks = words(spark, tables_dir)
    numbered = windows.count_window_numbers(toks, ["word"], ["seq", "pos"])
    return (
        numbered.where(F.col("n") % 3 == 0)
        .select(
            "word",
            (F.col("n") / 3 - 1).cast("bigint").alias("group_no"),
            F.col("seq").alias("last_seq"),
            F.col("pos").cast("int").alias("last_pos"),
            F.lit(3).cast("bigint").alias("count"),
        )
    )


WORD_COUNT_WINDOW_3_SQL = f"""
SELECT word, CAST(n / 3 - 1 AS BIGINT) AS group_no, seq AS last_seq, pos AS last_pos, CAST(3 AS BIGINT) AS count FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS n FROM ({_TOKENS_SQL}))
WHERE n % 3 = 0
"""


def word_session_counts(spark: SparkSession, tables_dir: str, gap_ms: int = 3000) -> DataFrame:
    """Count each word per burst of activity; a word's session closes after ``gap_ms`` idle."""
    toks = words(spark, tables_dir, keep=("seq", "arrival_ms"))
    tagged = windows.gap_sessions(toks, ["word"], "arrival_ms", gap_ms, tiebreak=["seq", "pos"])
    return tagged.groupBy("word", F.col("session_start").alias("session_start_ms")).agg(
        (F.max("arrival_ms") + F.lit(gap_ms)).alias("session_end_ms"), F.count(F.lit(1)).alias("count")
    )


WORD_SESSION_COUNTS_SQL = f"""
WITH t AS (
  SELECT k.word, l.arrival_ms AS t FROM ({_TOKENS_SQL}) k JOIN text_lines l USING (seq)
), s AS (
  SELECT word, t, CASE WHEN lag(t) OVER (PARTITION BY word ORDER BY t) IS NULL
                         OR t - lag(t) OVER (PARTITION BY word ORDER BY t) > 3000 THEN 1 ELSE 0 END AS new FROM t
), g AS (
  SELECT word, t, sum(new) OVER (PARTITION BY word ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s
)
SELECT word, min(t) AS session_start_ms, max(t) + 3000 AS session_end_ms, count(*) AS count FROM g GROUP BY word, sid
"""
