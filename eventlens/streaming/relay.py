"""Pass raw messages on to cleaned topics: usable records as plain values, the rest to a dead-letter topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.sources.messages import POSITION, TOPIC_FIELDS, judge_records
from eventlens.sources.topic_log import TopicLog

DEAD_LETTER = "dead_letter"
_ORIGIN = ["partition", "offset", "record_no", "topic"]  # the topic comes last: its name may hold the separator


def _clean_topic(topic: str) -> str:
    return f"{topic}_clean"


def _clean_value() -> Column:
    """The typed fields of a record's topic, joined by commas."""
    values = [
        F.when(F.col("topic") == topic, F.concat_ws(",", *[F.col("fields")[f.name].cast("string") for f in fields]))
        for topic, fields in TOPIC_FIELDS.items()
    ]
    return F.coalesce(*values)


def relay(landing: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Publish every record of a stream of messages once, in topics stored below the folder ``root``.

    A position that is delivered again is passed over, also after a restart. A message's key tells where it
    came from. Bad records and whole messages of unknown topics go unchanged to the topic ``dead_letter``.
    """
    spark, root = landing.sparkSession, root.rstrip("/")
    records = judge_records(landing.dropDuplicates(POSITION))
    ok = F.col("status") == "ok"
    records = records.select(
        F.when(ok, F.concat(F.col("topic"), F.lit(_clean_topic("")))).otherwise(DEAD_LETTER).alias("out_topic"),
        F.concat_ws(":", *_ORIGIN).alias("origin"), "offset", F.when(ok, _clean_value()).otherwise(F.col("record")).alias("value"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for log in _topics(spark, root):
            rows = batch.where(F.col("out_topic") == log.topic)
            log.publish(rows, F.col("value"), "offset", key=F.col("origin"), batch_id=batch_id)
        batch.unpersist()

    writer = records.writeStream.foreachBatch(publish).option("checkpointLocation", f"{root}/_checkpoint/relay")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def _topics(spark: SparkSession, root: str) -> list[TopicLog]:
    return [TopicLog(spark, root, name) for name in [*map(_clean_topic, TOPIC_FIELDS), DEAD_LETTER]]


def relayed(spark: SparkSession, root: str) -> DataFrame:
    """All messages published so far with the topic, partition, offset and record number of their source."""
    found = None
    for log in _topics(spark, root.rstrip("/")):
        found = log.read() if found is None else found.unionByName(log.read())
    origin = F.split("msg_key", ":", len(_ORIGIN))
    return found.select(
        F.col("topic").alias("out_topic"), origin[3].alias("topic"), origin[0].cast("int").alias("partition"),
        origin[1].cast("bigint").alias("offset"), origin[2].cast("int").alias("record_no"), "value",
    )
