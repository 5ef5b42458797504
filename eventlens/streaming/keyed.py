"""Streams with a row of state for each key, worked out by the batch operators.

Each micro-batch is joined with the stored rows of its own keys and goes through the same ordered scans as a
whole table would, so nothing runs in Python workers and a hot key is spread over tasks. Results and changed
rows are stored under the batch id: a batch that is replayed after a failure starts from the same earlier state
and overwrites only what it wrote itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from eventlens.operators.matching import SIDE, annotate_match_once
from eventlens.operators.ordered import ordered_scan
from eventlens.plans.payments import matches

MERGE_EVERY = 16
GONE = "gone"
_EARLIER = -(1 << 62)


class KeyedTable:
    """A table with one row for each key, kept in folders named ``v=<batch id>`` under ``root``.

    A batch stores only the rows that it changes. Every ``merge_every``-th batch stores the whole table, so that
    what is read depends on the number of keys and not of batches. Folders that no reader needs any more are
    removed if this object wrote them. A changed row whose column ``gone`` is true deletes its key.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: str | StructType, merge_every: int = MERGE_EVERY):
        self.spark, self.root, self.keys, self.merge_every = spark, root.rstrip("/"), list(keys), merge_every
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._written: set[int] = set()

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def versions(self) -> list[int]:
        """Batch ids of the complete folders."""
        root, conf = self._path(""), self.spark.sparkContext._jsc.hadoopConfiguration()
        files = root.getFileSystem(conf)
        if not files.exists(root):
            return []
        names = [status.getPath().getName() for status in files.listStatus(root)]
        return sorted(int(n[2:]) for n in names if n.startswith("v=") and files.exists(self._path(f"{n}/_SUCCESS")))

    def read(self, before: int | None = None) -> DataFrame:
        """The rows as they are now, or as they were when batch ``before`` started."""
        known = [v for v in self.versions() if before is None or v < before]
        whole = max((v for v in known if v % self.merge_every == 0), default=None)
        paths = [f"{self.root}/v={v}" for v in known if whole is None or v >= whole]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        stored = StructType([*self.schema.fields, StructField(GONE, BooleanType()), StructField("v", LongType())])
        rows = self.spark.read.schema(stored).option("basePath", self.root).parquet(*paths)
        return self._newest(rows) if len(paths) > 1 else rows.where(~F.col(GONE)).select(*self.schema.names)

    def _newest(self, rows: DataFrame) -> DataFrame:
        """For each key the row of the latest version, unless that deletes it."""
        newest = F.max_by(F.struct(*self.schema.names, GONE), "v").alias("row")
        return rows.groupBy(*self.keys).agg(newest).where("not row.gone").select(*[f"row.{c}" for c in self.schema.names])

    def write(self, batch_id: int, changes: DataFrame) -> None:
        """Store the rows that a batch changes."""
        if GONE not in changes.columns:
            changes = changes.withColumn(GONE, F.lit(False))
        changes = changes.select(*self.schema.names, GONE)
        merges = batch_id % self.merge_every == 0
        if merges and batch_id:
            earlier = self.read(before=batch_id).withColumn(GONE, F.lit(False)).withColumn("v", F.lit(0))
            changes = self._newest(earlier.unionByName(changes.withColumn("v", F.lit(1)))).withColumn(GONE, F.lit(False))
        changes.write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")
        self._written.add(batch_id)
        if merges:
            self._remove(batch_id - self.merge_every)

    def _remove(self, before: int) -> None:
        """Remove this object's folders of batches before the last whole table but one."""
        files = self._path("").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for v in [v for v in self._written if v < before]:
            files.delete(self._path(f"v={v}"), True)
            self._written.remove(v)


Step = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


def start(rows: DataFrame, out: str, keys: Sequence[str], state: str, step: Step, available_now: bool = True) -> StreamingQuery:
    """Run ``step(batch, state)`` on every micro-batch.

    ``step`` gets the stored rows of the batch's keys and returns results and changed rows. Results go to
    ``<out>/output/batch_id=<id>``, see ``results``.
    """
    root = out.rstrip("/")
    table = KeyedTable(rows.sparkSession, f"{root}/state", keys, state)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        known = table.read(before=batch_id).join(batch.select(*keys).distinct(), list(keys), "left_semi").persist()
        found, changes = step(batch, known)
        found.write.mode("overwrite").parquet(f"{root}/output/batch_id={batch_id}")
        table.write(batch_id, changes)
        known.unpersist()
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", f"{root}/_checkpoint/keyed")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def results(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All results of a job started by ``start``; none if it never had input."""
    names = StructType.fromDDL(schema).names
    root = f"{out.rstrip('/')}/output"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(root).select(*names)


def _levels(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("vc").isNotNull()).select("seq", "id", "ts", "vc")


# --- running sums ---------------------------------------------------------------------------

SUMS = "seq bigint, id string, ts bigint, vc_sum bigint"


def _add_sums(batch: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    running = {"vc_sum": ("sum", F.col("vc")), "began": ("first", F.col("ts"))}
    since = F.coalesce("first_ts", "began")
    sums = ordered_scan(batch, ["id"], ["seq"], running=running).join(known, "id", "left")
    found = sums.select("seq", "id", since.alias("ts"), (F.col("vc_sum") + F.coalesce("total", F.lit(0))).alias("vc_sum"))
    own = batch.groupBy("id").agg(F.min_by("ts", "seq").alias("began"), F.sum("vc").alias("added")).join(known, "id", "left")
    return found, own.select("id", since.alias("first_ts"), (F.col("added") + F.coalesce("total", F.lit(0))).alias("total"))


def running_sums(readings: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """One running level sum for each reading; ``ts`` is the gauge's first. Results have the columns ``SUMS``."""
    return start(_levels(readings), out, ["id"], "id string, first_ts bigint, total bigint", _add_sums, available_now)


# --- count windows --------------------------------------------------------------------------

COUNT_WINDOWS = "id string, window_no bigint, first_seq bigint, last_seq bigint, vc_sum bigint"


def _complete_windows(size: int) -> Step:
    def step(batch: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
        waiting = known.select("id", F.posexplode("waiting").alias("place", "row"))
        waiting = waiting.select("id", (F.col("place") + F.lit(_EARLIER)).alias("at"), "row.seq", "row.vc")
        rows = waiting.unionByName(batch.select("id", F.col("seq").alias("at"), "seq", "vc"))
        numbered = ordered_scan(rows, ["id"], ["at"], running={"n": ("count", F.lit(1))})
        groups = (
            numbered.groupBy("id", F.floor((F.col("n") - 1) / size).alias("group"))
            .agg(F.count("*").alias("held"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.sum("vc").alias("vc_sum"), F.sort_array(F.collect_list(F.struct("at", "seq", "vc"))).alias("rows"))
            .persist()
        )  # no group has more than ``size`` rows
        done = F.coalesce("windows", F.lit(0))
        full = groups.where(F.col("held") == size).join(known, "id", "left")
        found = full.select("id", (F.col("group") + done).alias("window_no"), "first_seq", "last_seq", "vc_sum")
        left = F.max(F.when(F.col("held") < size, F.transform("rows", lambda r: F.struct(r["seq"].alias("seq"), r["vc"].alias("vc")))))
        own = groups.groupBy("id").agg(F.count_if(F.col("held") == size).alias("more"), left.alias("left")).join(known, "id", "left")
        changes = own.select("id", (F.col("more") + done).alias("windows"), F.coalesce("left", F.array()).alias("waiting"))
        return found, changes

    return step


def count_windows(readings: DataFrame, out: str, size: int = 3, available_now: bool = True) -> StreamingQuery:
    """Each complete group of ``size`` readings of a gauge. Results have the columns ``COUNT_WINDOWS``.

    Readings that wait for a group's last one come before those of later micro-batches.
    """
    state = "id string, windows bigint, waiting array<struct<seq: bigint, vc: int>>"
    return start(_levels(readings), out, ["id"], state, _complete_windows(size), available_now)


# --- match once -----------------------------------------------------------------------------

MATCHES = (
    "tx_id string, order_id bigint, order_seq bigint, receipt_seq bigint, pay_ts bigint, receipt_ts bigint, pay_channel string"
)
_WAITING = f"tx_id string, {SIDE} int, seq bigint, ts bigint, order_id bigint, pay_channel string"


def _match(batch: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    events = known.withColumn("at", F.lit(_EARLIER)).unionByName(batch.withColumn("at", F.col("ts")))
    carry = ["seq", "ts", "order_id", "pay_channel"]
    walked = annotate_match_once(events, ["tx_id"], ["at", SIDE, "seq"], carry).persist()
    waiting = walked.where("reason = 'waiting'").select(*known.columns).withColumn(GONE, F.lit(False))
    served = known.join(waiting.select("tx_id"), "tx_id", "left_anti").withColumn(GONE, F.lit(True))
    return matches(walked), waiting.unionByName(served)


def matched_payments(orders: DataFrame, receipts: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Match payments and receipts of two live streams once each. Results have the columns ``MATCHES``.

    In a micro-batch, rows are taken by time, then payments first, then by arrival. A row without a partner
    waits for a later micro-batch, however long, unless a newer row of its side takes its place.
    """
    channel, order = F.lit(None).cast("string").alias("pay_channel"), F.lit(None).cast("bigint").alias("order_id")
    sides = [
        rows.where(F.col("tx_id") != "").select("tx_id", F.lit(side).alias(SIDE), "seq", "ts", *more)
        for side, rows, more in ((0, orders, ["order_id", channel]), (1, receipts, [order, "pay_channel"]))
    ]
    return start(sides[0].unionByName(sides[1]), out, ["tx_id"], _WAITING, _match, available_now)


# --- aggregates -----------------------------------------------------------------------------


def publish(counts: DataFrame, keys: Sequence[str], out: str, available_now: bool = True) -> StreamingQuery:
    """Keep the newest row of a streaming aggregate for each key; read them with ``published``."""
    table = KeyedTable(counts.sparkSession, f"{out.rstrip('/')}/published", keys, counts.schema)
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: table.write(batch_id, batch))
    writer = writer.option("checkpointLocation", f"{out.rstrip('/')}/_checkpoint/published")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def published(spark: SparkSession, out: str, keys: Sequence[str], schema: str | StructType) -> DataFrame:
    return KeyedTable(spark, f"{out.rstrip('/')}/published", keys, schema).read()
