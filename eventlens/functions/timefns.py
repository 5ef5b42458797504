"""Event-time helpers. Windows are epoch-aligned and half-open: ``[start, start + size)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tumbling_start(t: Column, size: int) -> Column:
    """Start of the tumbling window of ``size`` units holding ``t`` (same unit as ``t``)."""
    return (F.floor(t / F.lit(size)) * F.lit(size)).cast("bigint")


def epoch_seconds(ts: Column) -> Column:
    """Epoch seconds of a timestamp column."""
    return F.unix_seconds(ts)
