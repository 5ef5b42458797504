"""The message landing zone: raw records of a message bus as they landed.

Each row is one message at a (topic, partition, offset) position; a message delivered twice
lands twice with the same position, so positions are de-duplicated before use. A message value
may carry several records separated by newlines. Every record is parsed by its topic's field
list; records that do not parse are kept with status ``bad`` so they can be quarantined with
their source position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.parsing import parse_int, parse_long, record_fields

POSITION = ["topic", "partition", "offset"]


def distinct_messages(landing: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are identical, any one is kept."""
    return landing.dropDuplicates(POSITION)


def topic_messages(landing: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic, each position once: partition, offset, msg_key, value, ingest_time."""
    msgs = landing.where(F.col("topic") == topic)
    return distinct_messages(msgs).select("partition", "offset", "msg_key", "value", "ingest_time")


def flatten_records(messages: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """One row per newline-separated record (empty pieces included), numbered from 0."""
    return messages.select(
        *keep, F.posexplode(F.split(F.col("value"), "\n", -1)).alias("record_no", "record")
    ).withColumn("record_no", F.col("record_no").cast("int"))


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "string", "long" or "int"

    def parse(self, text: Column) -> Column:
        if self.kind == "long":
            return parse_long(text)
        if self.kind == "int":
            return parse_int(text)
        return text


# Field order of each topic's comma-separated records.
TOPIC_FIELDS: dict[str, list[Field]] = {
    "sensor": [Field("id", "string"), Field("ts", "long"), Field("vc", "int")],
    "user_behavior": [
        Field("user_id", "long"),
        Field("item_id", "long"),
        Field("category_id", "int"),
        Field("behavior", "string"),
        Field("ts", "long"),
    ],
    "ad_click": [
        Field("user_id", "long"),
        Field("ad_id", "long"),
        Field("province", "string"),
        Field("city", "string"),
        Field("ts", "long"),
    ],
    "order": [Field("order_id", "long"), Field("event_type", "string"), Field("tx_id", "string"), Field("ts", "long")],
    "receipt": [Field("tx_id", "string"), Field("pay_channel", "string"), Field("ts", "long")],
}


def parse_records(records: DataFrame, topic: str) -> DataFrame:
    """Typed fields plus ``status`` ('ok' or 'bad'); a bad record has every typed field null.

    Fields split on ',' with trailing empty fields dropped; fields beyond the topic's list are
    ignored; numbers are trimmed of surrounding spaces and must parse at their width.
    """
    fields = TOPIC_FIELDS[topic]
    parts = record_fields(F.col("record"))
    staged = records.withColumn("_f", parts)
    parsed = [f.parse(F.get(F.col("_f"), i)).alias(f.name) for i, f in enumerate(fields)]
    staged = staged.select("*", *parsed)
    valid = F.size("_f") >= len(fields)
    for f in fields:
        if f.kind != "string":
            valid = valid & F.col(f.name).isNotNull()
    status = F.when(valid, "ok").otherwise("bad")
    typed = [F.when(valid, F.col(f.name)).alias(f.name) for f in fields]
    return staged.select(*[c for c in records.columns], status.alias("status"), *typed)


def parse_topic(landing: DataFrame, topic: str) -> DataFrame:
    """partition, offset, record_no, record, status and the topic's typed fields."""
    msgs = topic_messages(landing, topic)
    recs = flatten_records(msgs, keep=["partition", "offset"])
    return parse_records(recs, topic)


def judge_records(msgs: DataFrame) -> DataFrame:
    """The records of all topics in one pass: position, ``record_no``, ``record``, ``status`` and ``fields``.

    ``fields`` is a struct with the typed fields of every topic; those of other topics are null, and all are
    if the record is bad. A message of an unknown topic is one bad record with its whole value.
    """
    known = F.col("topic").isin(*TOPIC_FIELDS)
    pieces = F.when(known, F.split("value", "\n", -1)).otherwise(F.array("value"))
    records = msgs.select(*POSITION, F.posexplode(pieces).alias("record_no", "record"))
    records = records.withColumn("f", record_fields(F.col("record")))
    valid, places = F.lit(False), {}
    for topic, fields in TOPIC_FIELDS.items():
        own = F.size("f") >= len(fields)
        for i, field in enumerate(fields):
            text = F.get("f", i)
            places.setdefault((field.name, field.kind), {})[topic] = i
            own = own & field.parse(text).isNotNull()
        valid = F.when(F.col("topic") == topic, own).otherwise(valid)
    records = records.withColumn("valid", F.coalesce(valid, F.lit(False)))
    typed = []
    for (name, kind), at in places.items():
        place = F.coalesce(*[F.when(F.col("topic") == topic, F.lit(i)) for topic, i in at.items()])
        typed.append(F.when(F.col("valid"), Field(name, kind).parse(F.get("f", place))).alias(name))
    status = F.when(F.col("valid"), "ok").otherwise("bad").alias("status")
    return records.select(*POSITION, F.col("record_no").cast("int").alias("record_no"), "record", status, F.struct(*typed).alias("fields"))
