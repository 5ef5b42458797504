"""Aggregates and folds that the caller writes in Python.

``aggregate_by`` takes the four parts of an aggregate and builds accumulators where the rows are, so that a
key sends one accumulator from each task, not its rows. ``running_fold`` and ``reduce_in_order`` take a merge
function for neighbouring stretches of rows that need not be commutative. Keys are cut into ranges of their
order (``operators.ordered``), each range is folded in its own task, and one value for each range is carried
on to the next, so that a hot key is spread over many tasks.

Accumulators are tuples of plain Python values, described by a column list such as ``"n bigint, total bigint"``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.operators.ordered import BUCKET, Cut, bucketing
from eventlens.session import materialize

HELD_KEYS = 100_000
_ROWS_OUT = 8192

Merge = Callable[[tuple, tuple], tuple]


@dataclass(frozen=True)
class Aggregate:
    """An aggregate in four parts, and the columns of its accumulator and of its result.

    ``add(accumulator, *values)`` takes one row's values. The order in which rows are added and accumulators
    merged must not matter.
    """

    create: Callable[[], tuple]
    add: Callable[..., tuple]
    merge: Merge
    result: Callable[[tuple], tuple]
    state: str
    output: str


def _tuples(batch: pa.RecordBatch, columns: Sequence[int]) -> Iterator[tuple]:
    return zip(*(batch.column(i).to_pylist() for i in columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches; none at all gives no batch."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS_OUT:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _schema(df: DataFrame, columns: Sequence[str], *more: str) -> StructType:
    """The schema of some columns of ``df`` followed by described ones."""
    fields = [df.schema[c] for c in columns]
    for described in more:
        fields += StructType.fromDDL(described).fields
    return StructType(fields)


def _merged_runs(keys: int, merge: Merge, finish: Callable[[tuple], tuple], schema: pa.Schema):
    """Merge the accumulators of rows that lie together and share their first ``keys`` columns."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _tuples(batch, range(batch.num_columns)))

        def results() -> Iterator[tuple]:
            for key, run in groupby(rows, key=lambda row: row[:keys]):
                total = next(run)[keys:]
                for row in run:
                    total = merge(total, row[keys:])
                yield (*key, *finish(total))

        yield from _batches(results(), schema)

    return merged


def aggregate_by(df: DataFrame, keys: Sequence[str], values: Sequence[str], aggregate: Aggregate) -> DataFrame:
    """One row for each key with the aggregate of its rows' ``values``.

    Each task adds its rows to an accumulator for each key and passes the accumulators on, at the latest when
    it holds ``HELD_KEYS`` keys. Null keys form a key of their own; null values reach ``add`` as None.
    """
    keys, size = list(keys), len(keys)
    state = _schema(df, keys, aggregate.state)
    arrow = to_arrow_schema(state)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple] = {}
        for batch in batches:
            for row in _tuples(batch, range(batch.num_columns)):
                key = row[:size]
                accumulator = held[key] if key in held else aggregate.create()
                held[key] = aggregate.add(accumulator, *row[size:])
            if len(held) > HELD_KEYS:
                yield from _batches(((*k, *v) for k, v in held.items()), arrow)
                held = {}
        yield from _batches(((*k, *v) for k, v in held.items()), arrow)

    output = _schema(df, keys, aggregate.output)
    parts = df.select(*keys, *values).mapInArrow(partial, state)
    together = parts.repartition(*keys) if keys else parts.repartition(1)
    sorted_parts = together.sortWithinPartitions(*keys) if keys else together
    return sorted_parts.mapInArrow(_merged_runs(size, aggregate.merge, aggregate.result, to_arrow_schema(output)), output)


def _folded_ranges(df, keys, order, start, state, merge, cut):
    """Fold every range of a key on its own.

    Returns the rows with the fold up to each of them within its range, and one row for each range with the
    fold of all ranges of the key before it (null for the first) and of the range itself.
    """
    names = StructType.fromDDL(state).names
    clash = set(names) & set(df.columns)
    if clash:
        raise ValueError(f"accumulator columns {sorted(clash)} are columns of the rows too")
    rows = cut.apply(df, order[0], BUCKET).select(*df.columns, BUCKET, *[c.alias(n) for c, n in zip(start, names, strict=True)])
    rows = rows.select(*df.columns, BUCKET, *[F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(state)])
    arrow, width = to_arrow_schema(rows.schema), len(names)
    key_places = [rows.columns.index(c) for c in (*keys, BUCKET)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, None
        for batch in batches:
            folded = []
            places = range(batch.num_columns - width, batch.num_columns)
            for found, element in zip(_tuples(batch, key_places), _tuples(batch, places), strict=True):
                total = merge(total, element) if found == key else element
                key = found
                folded.append(total)
            if folded:
                columns = [pa.array(c, arrow.field(p).type) for c, p in zip(zip(*folded, strict=True), places, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-width], *columns], schema=arrow)

    dealt = rows.repartition(*keys, BUCKET).sortWithinPartitions(*keys, BUCKET, *order)
    scanned = materialize(dealt.mapInArrow(scan, rows.schema), "fold")

    last = F.max_by(F.struct(*names), F.struct(*order)).alias("_total")
    totals = scanned.groupBy(*keys, BUCKET).agg(last).select(*keys, BUCKET, *[F.col("_total")[n].alias(n) for n in names])
    before = [f"_before_{n}" for n in names]
    carried = _schema(totals, totals.columns, ", ".join(f"{b} {f.dataType.simpleString()}" for b, f in zip(before, StructType.fromDDL(state), strict=True)))
    carried_arrow, size = to_arrow_schema(carried), len(keys)

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> Iterator[tuple]:
            key, total = None, None
            for batch in batches:
                for row in _tuples(batch, range(batch.num_columns)):
                    if row[:size] != key:
                        key, total = row[:size], None
                    yield (*row, *(total or (None,) * width))
                    total = merge(total, row[size + 1 :]) if total else row[size + 1 :]

        yield from _batches(passed_on(), carried_arrow)

    by_key = totals.repartition(*keys) if keys else totals.repartition(1)  # as many rows as a key has ranges
    return scanned, by_key.sortWithinPartitions(*keys, BUCKET).mapInArrow(carry, carried), names, before


def running_fold(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], start: Sequence[Column], state: str, merge: Merge,
    n_buckets: int | None = None, cut: Cut | None = None,
) -> DataFrame:
    """Add to each row the fold of it and all earlier rows of its key.

    ``start`` are expressions for the accumulator of a single row, with the columns that ``state`` describes.
    ``merge(earlier, later)`` joins the accumulators of two neighbouring stretches of rows. It must be
    associative; it need not be commutative. ``order`` must be without nulls and tell the rows of a key apart;
    its first column must be numeric. Keys are compared as they are and must not be null.
    """
    keys, order = list(keys), list(order)
    cut = cut or bucketing(df, order[0], n_buckets)
    scanned, carried, names, before = _folded_ranges(df, keys, order, start, state, merge, cut)
    joined = scanned.join(carried.select(*keys, BUCKET, *before), [*keys, BUCKET]).select(*df.columns, *names, *before)
    output = joined.drop(*before).schema
    arrow, width = to_arrow_schema(output), len(names)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.num_columns - 2 * width
            inside, earlier = (_tuples(batch, range(kept + i * width, kept + (i + 1) * width)) for i in (0, 1))
            first = (None,) * width
            folded = [own if prior == first else merge(prior, own) for own, prior in zip(inside, earlier, strict=True)]
            if folded:
                columns = [pa.array(c, arrow.field(kept + i).type) for i, c in enumerate(zip(*folded, strict=True))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *columns], schema=arrow)

    return joined.mapInArrow(finish, output)


def reduce_in_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], start: Sequence[Column], state: str, merge: Merge,
    n_buckets: int | None = None,
) -> DataFrame:
    """One row for each key with the fold of all its rows in ``order``; see ``running_fold``."""
    keys, order = list(keys), list(order)
    _, carried, names, before = _folded_ranges(df, keys, order, start, state, merge, bucketing(df, order[0], n_buckets))
    rows = carried.groupBy(*keys).agg(F.max_by(F.struct(*names, *before), BUCKET).alias("_last")).select(*keys, "_last.*")
    output = rows.drop(*before).schema
    arrow, width, size = to_arrow_schema(output), len(names), len(keys)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in _tuples(batch, range(batch.num_columns)):
                own, prior = row[size : size + width], row[size + width :]
                found.append((*row[:size], *(own if prior == (None,) * width else merge(prior, own))))
            yield from _batches(iter(found), arrow)

    return rows.mapInArrow(finish, output)
