"""Kafka topics as sources and sinks (needs the Spark Kafka connector on the classpath).

Values are read and written as text. Readers start from the earliest offsets when the query has
no checkpoint yet and resume from the checkpointed offsets afterwards; writers deliver at least
once. Broker addresses are always supplied by the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def source_options(servers: str, topic: str, extra: Mapping[str, str] | None = None) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest", **(extra or {})}


def sink_options(servers: str, topic: str, checkpoint: str | None = None, extra: Mapping[str, str] | None = None) -> dict[str, str]:
    opts = {"kafka.bootstrap.servers": servers, "topic": topic, **(extra or {})}
    if checkpoint:
        opts["checkpointLocation"] = checkpoint
    return opts


def as_text_values(df: DataFrame) -> DataFrame:
    """Kafka records to text: partition, offset, msg_key, value, ingest_time."""
    return df.select(
        F.col("partition"),
        F.col("offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ingest_time"),
    )


def read_topic_stream(spark: SparkSession, servers: str, topic: str, extra: Mapping[str, str] | None = None) -> DataFrame:
    reader = spark.readStream.format("kafka")
    for k, v in source_options(servers, topic, extra).items():
        reader = reader.option(k, v)
    return as_text_values(reader.load())


def write_values(df: DataFrame, servers: str, topic: str, extra: Mapping[str, str] | None = None) -> None:
    """Batch write: each row's ``value`` column becomes one message."""
    writer = df.select(F.col("value").cast("string")).write.format("kafka")
    for k, v in sink_options(servers, topic, extra=extra).items():
        writer = writer.option(k, v)
    writer.save()


def write_values_stream(df: DataFrame, servers: str, topic: str, checkpoint: str, extra: Mapping[str, str] | None = None):
    writer = df.select(F.col("value").cast("string")).writeStream.format("kafka")
    for k, v in sink_options(servers, topic, checkpoint, extra).items():
        writer = writer.option(k, v)
    return writer.start()
