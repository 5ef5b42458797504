"""Per-key event-time deadlines ("timers") in batch form.

Rising-level alarm: a reading is rising when its level is strictly above the key's previous
reading (0 before the first). The first row of a run of rising rows arms a deadline five
seconds later; the first non-rising row after the run cancels it if it comes no later than the
deadline. Otherwise -- including a run that reaches the end of input -- the alarm fires once at
the deadline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.runs import runs


def rising_alarms(
    df: DataFrame, keys: Sequence[str], ts: str, seq: str, value: str, hold_s: int = 5
) -> DataFrame:
    """One row per alarm: keys, ``run_start_seq``, ``run_start_ts``, ``alarm_ts``."""
    values = {"seq": F.col(seq), "ts": F.col(ts), "level": F.col(value)}
    rising = runs(
        df, keys, [ts, seq], values, lambda before, row: row["level"] > before["level"], F.col(value),
        inner=lambda first, second: second.isNotNull(),
    )
    # the row before the rise belongs to the run, unless the key begins with a level above 0
    start = F.when(F.col("opening") & (F.col("first.level") > 0), F.col("first")).otherwise(F.col("second"))
    deadline = (F.col("start.ts") + hold_s).cast("bigint")
    fired = rising.withColumn("start", start).where(F.col("start").isNotNull())
    fired = fired.where(F.col("after").isNull() | (F.col("after.ts") > deadline))
    return fired.select(
        *keys, F.col("start.seq").alias("run_start_seq"), F.col("start.ts").alias("run_start_ts"), deadline.alias("alarm_ts")
    )


def runs_above(df: DataFrame, keys: Sequence[str], ts: str, seq: str, value: str, level: int) -> DataFrame:
    """Each unbroken run of rows with a value of ``level`` or more: keys, ``run_start_seq``, ``run_start_ts``,
    ``run_end_ts`` and ``peak``."""
    values = {"seq": F.col(seq), "ts": F.col(ts), "high": F.col(value) >= level}
    found = runs(
        df, keys, [ts, seq], values, lambda before, row: row["high"] == before["high"], F.col(value),
        inner=lambda first, second: first["high"],
    )
    return found.where("first.high").select(
        *keys, F.col("first.seq").alias("run_start_seq"), F.col("first.ts").alias("run_start_ts"),
        F.col("last.ts").alias("run_end_ts"), "peak",
    )
