"""Runs of neighbouring rows against a row-by-row model, for keys cut into different numbers of ranges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.alarms import runs_above
from eventlens.operators.runs import runs

ROWS = "id string, ts bigint, seq bigint, vc int"


def rising_runs(rows):
    """(key, first, second, last, after, peak, opening) with rows told by their seq."""
    out = []
    for key in {r[0] for r in rows}:
        found, held = [], sorted((r for r in rows if r[0] == key), key=lambda r: r[1:3])
        for row in held:
            if found and row[3] > found[-1][-1][3]:
                found[-1].append(row)
            else:
                found.append([row])
        for i, run in enumerate(found):
            second = run[1][2] if len(run) > 1 else None
            after = found[i + 1][0][2] if i + 1 < len(found) else None
            out.append((key, run[0][2], second, run[-1][2], after, run[-1][3], i == 0))
    return sorted(out, key=str)


@pytest.mark.parametrize("n_buckets", [1, 3, 16, 60])
def test_runs_equal_a_walk_over_the_rows(spark, n_buckets):
    rng = random.Random(n_buckets)
    rows = [(rng.choice("gggh"), rng.randint(0, 70), i, i % 40 if i < 80 else rng.randint(0, 5)) for i in range(150)]
    rows += [("one", 3, 1000, 7)] + [("steady", 2 * i, 2000 + i, i) for i in range(50)]
    values = {"seq": F.col("seq"), "vc": F.col("vc")}
    got = runs(
        spark.createDataFrame(rows, ROWS), ["id"], ["ts", "seq"], values, lambda a, b: b["vc"] > a["vc"], F.col("vc"), n_buckets=n_buckets
    )
    got = got.select("id", "first.seq", "second.seq", "last.seq", "after.seq", "peak", "opening")
    assert sorted((tuple(r) for r in got.collect()), key=str) == rising_runs(rows)


def test_runs_above_a_level(spark):
    """Equal times are ordered by arrival; a run may be open at the end or have a single row."""
    rows = [("a", 5, 2, 90), ("a", 5, 1, 80), ("a", 9000, 3, 85), ("a", 9001, 4, 79), ("a", 9002, 5, 80), ("a ", 9001, 6, 100), ("b", 1, 7, 3)]
    got = runs_above(spark.createDataFrame(rows, ROWS), ["id"], "ts", "seq", "vc", 80)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1, 5, 9000, 90), ("a", 5, 9002, 9002, 80), ("a ", 6, 9001, 9001, 100)]
    assert runs_above(spark.createDataFrame([], ROWS), ["id"], "ts", "seq", "vc", 80).collect() == []
