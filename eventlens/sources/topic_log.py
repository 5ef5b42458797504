"""Message topics stored as Parquet, in the layout of the landing zone.

A topic has numbered partitions, and each partition numbers its messages from 0 without gaps. Messages are
published in batches. A batch that is published again after a failure replaces its own messages and gives them
the same range of offsets, so a reader sees every message once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.ordered import ordered_scan
from eventlens.streaming.keyed import KeyedTable

MESSAGES = "topic string, partition int, offset bigint, msg_key string, value string, ingest_time timestamp"


class TopicLog:
    """One topic below the folder ``root``; every publisher must use the same number of ``partitions``.

    Only one publisher may write a topic at a time.
    """

    def __init__(self, spark: SparkSession, root: str, topic: str, partitions: int = 8):
        self.spark, self.topic, self.partitions = spark, topic, partitions
        self.folder = f"{root.rstrip('/')}/{topic}"
        self._ends = KeyedTable(spark, f"{self.folder}/ends", ["partition"], "partition int, next_offset bigint")

    def publish(self, rows: DataFrame, value: Column, order: str, key: Column | None = None, batch_id: int | None = None) -> None:
        """Write one message for each row, in ``order`` within its partition.

        Rows with equal keys go to one partition; without a key they are dealt by ``order``. ``order`` is a
        numeric column without nulls. ``batch_id`` follows the last complete one if not given.
        """
        if batch_id is None:
            batch_id = max(self._ends.versions(), default=-1) + 1
        dealt = F.xxhash64(F.col(order) if key is None else key)
        rows = rows.select(
            F.pmod(dealt, F.lit(self.partitions)).cast("int").alias("partition"),
            F.col(order).alias("place"),
            (F.lit(None) if key is None else key).cast("string").alias("msg_key"),
            value.cast("string").alias("value"),
        )
        ends = self._ends.read(before=batch_id)
        numbered = ordered_scan(rows, ["partition"], ["place"], running={"n": ("count", F.lit(1))})
        offset = F.col("n") - 1 + F.coalesce("next_offset", F.lit(0))
        written = numbered.join(F.broadcast(ends), "partition", "left").select(  # a row for each partition of the topic
            F.lit(self.topic).alias("topic"), "partition", offset.alias("offset"), "msg_key", "value",
            F.current_timestamp().alias("ingest_time"),
        )
        path = f"{self.folder}/messages/batch_id={batch_id}"
        written.write.mode("overwrite").parquet(path)
        stored = self.spark.read.schema(MESSAGES).parquet(path)
        self._ends.write(batch_id, stored.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")))

    def publish_stream(
        self, rows: DataFrame, value: Column, order: str, checkpoint: str, key: Column | None = None, available_now: bool = True
    ) -> StreamingQuery:
        """Publish a stream, one batch for each micro-batch. A topic takes either streams of one checkpoint or
        batches without an id, not both."""
        writer = rows.writeStream.foreachBatch(lambda batch, batch_id: self.publish(batch, value, order, key, batch_id))
        writer = writer.option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()

    def read(self) -> DataFrame:
        """All messages of complete batches."""
        paths = [f"{self.folder}/messages/batch_id={v}" for v in self._ends.versions()]
        return self.spark.read.schema(MESSAGES).parquet(*paths) if paths else self.spark.createDataFrame([], MESSAGES)
