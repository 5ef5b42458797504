"""Stateful processors for ``transformWithStateInPandas``.

Each keeps only what its rule needs per key (a running value, a pending partial group, one
waiting row, an armed deadline), stored in the checkpointed state store, so results survive
restarts and do not depend on how the input is cut into micro-batches. Inside a micro-batch a
key's rows are sorted by their arrival position before they are applied.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle


def _rows(batches: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = [b for b in batches if len(b)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable").reset_index(drop=True)


def _by_key(df: pd.DataFrame, key: str, columns: list[str]):
    """(key value, rows as tuples of ``columns``) per key of a frame sorted by key."""
    from itertools import groupby

    rows = zip(df[key].tolist(), *[df[c].tolist() for c in columns])
    for k, group in groupby(rows, key=lambda r: r[0]):
        yield k, [r[1:] for r in group]


class _PerGaugeState(StatefulProcessor):
    """Base for gauge processors grouped by a fixed hash bucket of the gauge id: each gauge's
    state is its own map-state entry, so the per-group cost is paid once per bucket and
    micro-batch; a gauge's rows are applied in seq order."""

    STATE = ""
    COLUMNS: list[str] = []

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.gauges = handle.getMapState("gauges", "id string", self.STATE)

    def step(self, gauge: str, state, rows) -> tuple[tuple, list[tuple]]:
        raise NotImplementedError

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _rows(rows, ["id", "seq"])
        if df.empty:
            return
        out = []
        for gauge, gauge_rows in _by_key(df, "id", ["seq", "ts", "vc"]):
            state = self.gauges.getValue((gauge,)) if self.gauges.containsKey((gauge,)) else None
            new_state, emitted = self.step(gauge, state, gauge_rows)
            self.gauges.updateValue((gauge,), new_state)
            out.extend(emitted)
        if out:
            yield pd.DataFrame(out, columns=self.COLUMNS)


class RunningLevels(_PerGaugeState):
    """Per gauge, every running level aggregate at once, one output per reading in seq order:
    first reading time, sum, minimum, maximum and the earliest reading holding the minimum."""

    OUTPUT = (
        "seq bigint, id string, ts bigint, first_ts bigint, vc_sum bigint, vc_min int, vc_max int, "
        "min_seq bigint, min_ts bigint, min_vc int"
    )
    COLUMNS = ["seq", "id", "ts", "first_ts", "vc_sum", "vc_min", "vc_max", "min_seq", "min_ts", "min_vc"]
    STATE = "first_ts bigint, total bigint, lo int, hi int, min_seq bigint, min_ts bigint"

    def step(self, gauge, state, rows):
        if state is None:
            first_ts, total, lo, hi, min_seq, min_ts = int(rows[0][1]), 0, None, None, None, None
        else:
            first_ts, total, lo, hi, min_seq, min_ts = state
        out = []
        for seq, ts, vc in rows:
            seq, ts, vc = int(seq), int(ts), int(vc)
            total += vc
            if lo is None or vc < lo:
                lo, min_seq, min_ts = vc, seq, ts
            hi = vc if hi is None else max(hi, vc)
            out.append((seq, gauge, ts, first_ts, total, lo, hi, min_seq, min_ts, lo))
        return (first_ts, total, lo, hi, min_seq, min_ts), out


class RunningSum(RunningLevels):
    """Per gauge: running level sum with the gauge's first reading time, one row per reading."""

    OUTPUT = "seq bigint, id string, ts bigint, vc_sum bigint"
    COLUMNS = ["seq", "id", "ts", "vc_sum"]

    def step(self, gauge, state, rows):
        new_state, out = super().step(gauge, state, rows)
        return new_state, [(r[0], r[1], r[3], r[4]) for r in out]


class CountWindow(_PerGaugeState):
    """Per gauge: complete groups of three consecutive readings; the partial group (at most
    two readings) waits in state."""

    OUTPUT = "id string, window_no bigint, first_seq bigint, last_seq bigint, vc_sum bigint"
    COLUMNS = ["id", "window_no", "first_seq", "last_seq", "vc_sum"]
    STATE = "n bigint, seq1 bigint, vc1 bigint, seq2 bigint, vc2 bigint"

    def step(self, gauge, state, rows):
        n, s1, v1, s2, v2 = state if state is not None else (0, None, None, None, None)
        pending = [(s, v) for s, v in ((s1, v1), (s2, v2)) if s is not None]
        out = []
        for seq, _ts, vc in rows:
            pending.append((int(seq), int(vc)))
            n += 1
            if len(pending) == 3:
                out.append((gauge, n // 3 - 1, pending[0][0], pending[-1][0], sum(v for _, v in pending)))
                pending = []
        pending += [(None, None)] * (2 - len(pending))
        return (n, pending[0][0], pending[0][1], pending[1][0], pending[1][1]), out


class SlidingCountWindow(_PerGaugeState):
    """Per gauge, at every second reading, the level sum of its last three readings."""

    OUTPUT = "id string, n bigint, last_seq bigint, readings bigint, vc_sum bigint"
    COLUMNS = ["id", "n", "last_seq", "readings", "vc_sum"]
    STATE = "n bigint, vc1 bigint, vc2 bigint"

    def step(self, gauge, state, rows):
        n, v1, v2 = state if state is not None else (0, None, None)
        recent = [v for v in (v1, v2) if v is not None]
        out = []
        for seq, _ts, vc in rows:
            n += 1
            recent = (recent + [int(vc)])[-3:]
            if n % 2 == 0:
                out.append((gauge, n, int(seq), len(recent), sum(recent)))
        last_two = ([None, None] + recent)[-2:]
        return (n, last_two[0], last_two[1]), out


class RisingAlarm(StatefulProcessor):
    """Per gauge: arm a deadline at the first rising reading, cancel on a non-rising one at or
    before it, fire an event-time timer otherwise (at most once per run).

    State: last level, whether the last reading was rising, and the armed run (start seq, start
    ts, deadline in ms). Readings are applied in (ts, seq) order; a reading later than an armed
    deadline fires that alarm first, so output never depends on timer and batch timing.
    """

    OUTPUT = "id string, run_start_seq bigint, run_start_ts bigint, alarm_ts bigint"
    HOLD_MS = 5000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "vc bigint, rising boolean")
        self.armed = handle.getValueState("armed", "seq bigint, ts bigint, deadline_ms bigint")

    def _alarm(self, key, armed):
        return (key[0], armed[0], armed[1], armed[2] // 1000)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _rows(rows, ["ts", "seq"])
        if df.empty:
            return
        last_vc, was_rising = self.last.get() if self.last.exists() else (0, False)
        armed = self.armed.get() if self.armed.exists() else None
        stored_deadline = armed[2] if armed is not None else None
        out = []
        for ts, seq, vc in zip(df["ts"].tolist(), df["seq"].tolist(), df["vc"].tolist()):
            t_ms = int(ts) * 1000
            if armed is not None and t_ms > armed[2]:
                out.append(self._alarm(key, armed))
                armed = None
            rising = int(vc) > int(last_vc)
            if rising and not was_rising:
                armed = (int(seq), int(ts), t_ms + self.HOLD_MS)
            elif not rising:
                armed = None
            last_vc, was_rising = int(vc), rising
        self.last.update((last_vc, was_rising))
        # timers are reconciled once per batch: only the deadline still armed needs one
        new_deadline = armed[2] if armed is not None else None
        if stored_deadline is not None and stored_deadline != new_deadline:
            self.handle.deleteTimer(stored_deadline)
        if new_deadline is not None and new_deadline != stored_deadline:
            self.handle.registerTimer(new_deadline)
        if armed is None:
            self.armed.clear()
        else:
            self.armed.update(armed)
        if out:
            yield pd.DataFrame(out, columns=["id", "run_start_seq", "run_start_ts", "alarm_ts"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.armed.exists():
            armed = self.armed.get()
            if armed[2] == expiredTimerInfo.getExpiryTimeInMs():
                self.armed.clear()
                yield pd.DataFrame([self._alarm(key, armed)], columns=["id", "run_start_seq", "run_start_ts", "alarm_ts"])



class BucketedMatchOnce(StatefulProcessor):
    """Match once per transaction id: a row matches the other side's waiting row, else waits
    (replacing an earlier waiting row of its side); rows are applied in (ts, side, seq) order.

    Rows are grouped by a fixed hash bucket of the id and each id's waiting row is its own
    map-state entry, so the per-group overhead is paid once per bucket and micro-batch instead
    of once per id.
    """

    OUTPUT = (
        "tx_id string, order_id bigint, order_seq bigint, receipt_seq bigint, pay_ts bigint, receipt_ts bigint, "
        "pay_channel string"
    )

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.waiting = handle.getMapState(
            "waiting", "tx_id string", "side int, seq bigint, ts bigint, order_id bigint, pay_channel string"
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _rows(rows, ["tx_id", "ts", "side", "seq"])
        if df.empty:
            return
        out = []
        cols = zip(df["tx_id"].tolist(), df["side"].tolist(), df["seq"].tolist(), df["ts"].tolist(), df["order_id"].tolist(), df["pay_channel"].tolist())
        current, waiting, touched = None, None, False
        for tx, side, seq, ts, order_id, channel in cols:
            if tx != current:
                if current is not None and touched:
                    self._store(current, waiting)
                current, touched = tx, True
                waiting = self.waiting.getValue((tx,)) if self.waiting.containsKey((tx,)) else None
            row = (int(side), int(seq), int(ts), None if pd.isna(order_id) else int(order_id), None if pd.isna(channel) else channel)
            if waiting is not None and waiting[0] != row[0]:
                pay, rec = (waiting, row) if waiting[0] == 0 else (row, waiting)
                out.append((tx, pay[3], pay[1], rec[1], pay[2], rec[2], rec[4]))
                waiting = None
            else:
                waiting = row
        if current is not None:
            self._store(current, waiting)
        if out:
            yield pd.DataFrame(out, columns=["tx_id", "order_id", "order_seq", "receipt_seq", "pay_ts", "receipt_ts", "pay_channel"])

    def _store(self, tx, waiting) -> None:
        if waiting is None:
            if self.waiting.containsKey((tx,)):
                self.waiting.removeKey((tx,))
        else:
            self.waiting.updateValue((tx,), tuple(waiting))
