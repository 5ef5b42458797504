"""Tokenizing text the way a JVM ``String.split`` on a single character does.

``String.split`` keeps leading and inner empty tokens but drops trailing ones; an empty string
gives one empty token and a string made only of separators gives none. Spark's ``split`` keeps
trailing empty tokens, so the separator run at the end is stripped first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_like_java(text: Column, sep: str) -> Column:
    """Split ``text`` on the single character ``sep`` with JVM ``split`` rules."""
    if len(sep) != 1:
        raise ValueError("sep must be one character")
    esc = re.escape(sep)
    stripped = F.regexp_replace(text, rf"{esc}+\z", "")
    only_separators = F.regexp_like(text, F.lit(rf"^({esc})+\z"))
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(F.split(stripped, esc, -1))


def tokens(line: Column) -> Column:
    """Words of a line split on the space character only; tabs stay inside words."""
    return split_like_java(line, " ")
