"""Column expressions shared by the operators and analyses."""

from eventlens.functions.labels import level_label, level_labels
from eventlens.functions.parsing import parse_int, parse_long, record_fields
from eventlens.functions.text import split_like_java, tokens
from eventlens.functions.timefns import epoch_seconds, tumbling_start

__all__ = [
    "level_label",
    "level_labels",
    "parse_int",
    "parse_long",
    "record_fields",
    "split_like_java",
    "tokens",
    "epoch_seconds",
    "tumbling_start",
]
