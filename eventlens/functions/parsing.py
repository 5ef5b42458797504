"""Parsing comma-separated records into typed fields.

Fields split on ``,`` with JVM ``split`` rules (trailing empty fields dropped, inner ones kept).
A number is valid when, after trimming surrounding spaces, it is an optional sign followed by
ASCII digits and fits the target width; anything else makes the record invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.text import split_like_java

_INTEGER = r"^[+-]?[0-9]+\z"


def record_fields(record: Column) -> Column:
    return split_like_java(record, ",")


def _parse_integral(text: Column, type_name: str) -> Column:
    trimmed = F.trim(text)
    return F.when(F.regexp_like(trimmed, F.lit(_INTEGER)), trimmed.try_cast(type_name))


def parse_long(text: Column) -> Column:
    """64-bit integer or null."""
    return _parse_integral(text, "bigint")


def parse_int(text: Column) -> Column:
    """32-bit integer or null."""
    return _parse_integral(text, "int")
