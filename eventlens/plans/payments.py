"""Payment reconciliation over ``order_log`` and ``receipt_log``.

Payments are order-log rows with a transaction id; an empty id ('' on order creation rows) never
takes part. Per transaction id both logs are merged into one sequence ordered by time, then
payments before receipts at equal time, then arrival; the match-once walk pairs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.matching import SIDE, annotate_match_once
from eventlens.tables import read_table

_COLS = ["tx_id", "ts", "seq", "order_id", "pay_channel"]


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_log").where(F.col("tx_id") != "")


def receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receipt_log").where(F.col("tx_id") != "")


def reconcile(orders: DataFrame, receipts_df: DataFrame) -> DataFrame:
    """Annotated match-once walk over both logs (see ``operators.matching``)."""
    o = orders.select("tx_id", "ts", "seq", "order_id", F.lit(None).cast("string").alias("pay_channel"), F.lit(0).alias(SIDE))
    r = receipts_df.select("tx_id", "ts", "seq", F.lit(None).cast("bigint").alias("order_id"), "pay_channel", F.lit(1).alias(SIDE))
    return annotate_match_once(o.unionByName(r), ["tx_id"], ["ts", SIDE, "seq"], carry=["seq", "ts", "order_id", "pay_channel"])


def matches(annotated: DataFrame) -> DataFrame:
    """One row per match. The later row of the pair is the annotated one; its partner is ``prev_*``."""
    m = annotated.where("matched")
    is_order = F.col(SIDE) == 0

    def pick(order_side, receipt_side):
        return F.when(is_order, F.col(order_side)).otherwise(F.col(receipt_side))

    return m.select(
        "tx_id",
        pick("order_id", "prev_order_id").alias("order_id"),
        pick("seq", "prev_seq").alias("order_seq"),
        pick("prev_seq", "seq").alias("receipt_seq"),
        pick("ts", "prev_ts").alias("pay_ts"),
        pick("prev_ts", "ts").alias("receipt_ts"),
        pick("prev_pay_channel", "pay_channel").alias("pay_channel"),
    )


def order_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments matched with receipts by transaction id, each row matching at most once."""
    return matches(reconcile(payments(spark, tables_dir), receipts(spark, tables_dir)))


_EVENTS_SQL = """
SELECT tx_id, ts, seq, order_id, CAST(NULL AS VARCHAR) AS pay_channel, 0 AS side FROM order_log WHERE tx_id <> ''
UNION ALL
SELECT tx_id, ts, seq, CAST(NULL AS BIGINT), pay_channel, 1 FROM receipt_log WHERE tx_id <> ''
"""

_WALK_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
o AS (SELECT *, row_number() OVER w AS i, lag(side) OVER w AS prev_side, lead(side) OVER w AS next_side,
             lag(seq) OVER w AS prev_seq, lag(ts) OVER w AS prev_ts, lag(order_id) OVER w AS prev_order_id,
             lag(pay_channel) OVER w AS prev_pay_channel
      FROM e WINDOW w AS (PARTITION BY tx_id ORDER BY ts, side, seq)),
g AS (SELECT *, max(CASE WHEN prev_side IS NULL OR prev_side = side THEN i END)
             OVER (PARTITION BY tx_id ORDER BY ts, side, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM o)
SELECT *, (i - g) % 2 = 1 AS matched,
       (i - g) % 2 = 1 OR NOT (next_side IS NULL OR next_side = side) AS consumed FROM g
"""

ORDER_RECONCILIATION_SQL = f"""
WITH a AS ({_WALK_SQL})
SELECT tx_id,
       CASE WHEN side = 0 THEN order_id ELSE prev_order_id END AS order_id,
       CASE WHEN side = 0 THEN seq ELSE prev_seq END AS order_seq,
       CASE WHEN side = 0 THEN prev_seq ELSE seq END AS receipt_seq,
       CASE WHEN side = 0 THEN ts ELSE prev_ts END AS pay_ts,
       CASE WHEN side = 0 THEN prev_ts ELSE ts END AS receipt_ts,
       CASE WHEN side = 0 THEN prev_pay_channel ELSE pay_channel END AS pay_channel
FROM a WHERE matched
"""


def reconciliation_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and receipts the match-once walk leaves without a partner, with the reason."""
    ann = reconcile(payments(spark, tables_dir), receipts(spark, tables_dir))
    left = ann.where(~F.col("consumed"))
    side = F.when(F.col(SIDE) == 0, "order").otherwise("receipt")
    return left.select(side.alias("side"), "seq", "tx_id", "ts", "reason")


RECONCILIATION_UNMATCHED_SQL = f"""
WITH a AS ({_WALK_SQL})
SELECT CASE WHEN side = 0 THEN 'order' ELSE 'receipt' END AS side, seq, tx_id, ts,
       CASE WHEN next_side IS NULL THEN 'waiting' ELSE 'replaced' END AS reason
FROM a WHERE NOT consumed
"""


def reconciliation_summary_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per payment channel with receipt-minus-payment delay range (seconds)."""
    m = order_reconciliation(spark, tables_dir)
    delay = F.col("receipt_ts") - F.col("pay_ts")
    return m.groupBy("pay_channel").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min(delay).alias("min_delay_s"),
        F.max(delay).alias("max_delay_s"),
        F.count(F.when(delay < 0, 1)).alias("receipts_first"),
    )


RECONCILIATION_SUMMARY_BY_CHANNEL_SQL = f"""
SELECT pay_channel, count(*) AS matches, min(receipt_ts - pay_ts) AS min_delay_s, max(receipt_ts - pay_ts) AS max_delay_s,
       count(*) FILTER (WHERE receipt_ts < pay_ts) AS receipts_first
FROM ({ORDER_RECONCILIATION_SQL}) GROUP BY pay_channel
"""


def order_receipt_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment row paired with every receipt row of the same transaction id."""
    o = payments(spark, tables_dir).select("tx_id", F.col("seq").alias("order_seq"), "order_id", F.col("ts").alias("pay_ts"))
    r = receipts(spark, tables_dir).select("tx_id", F.col("seq").alias("receipt_seq"), F.col("ts").alias("receipt_ts"), "pay_channel")
    return o.join(r, on="tx_id", how="inner").select(
        "order_seq", "receipt_seq", "tx_id", "order_id", "pay_ts", "receipt_ts", "pay_channel"
    )


ORDER_RECEIPT_INNER_JOIN_SQL = """
SELECT o.seq AS order_seq, r.seq AS receipt_seq, o.tx_id, o.order_id, o.ts AS pay_ts, r.ts AS receipt_ts, r.pay_channel
FROM order_log o JOIN receipt_log r ON o.tx_id = r.tx_id WHERE o.tx_id <> ''
"""


def order_settlement_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every order when it was created, paid and confirmed by the payment provider.

    ``status`` is ``unpaid``, ``unconfirmed`` (paid, but no receipt has the transaction id) or ``settled``. A
    receipt confirms every order with its transaction id.
    """
    log = read_table(spark, tables_dir, "order_log")
    paid = F.col("event_type") == "pay"
    orders = log.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("created_ts"), F.min(F.when(paid, F.col("ts"))).alias("paid_ts")
    )
    first = receipts(spark, tables_dir).groupBy("tx_id").agg(F.min("ts").alias("ts"))
    payments_of = log.where(paid & (F.col("tx_id") != "")).select("order_id", "tx_id").distinct()
    confirmed = payments_of.join(first, "tx_id").groupBy("order_id").agg(F.min("ts").alias("receipt_ts"))
    status = F.when(F.col("paid_ts").isNull(), "unpaid").when(F.col("receipt_ts").isNull(), "unconfirmed").otherwise("settled")
    return orders.join(confirmed, "order_id", "left").select("order_id", "created_ts", "paid_ts", "receipt_ts", status.alias("status"))


ORDER_SETTLEMENT_STATUS_SQL = """
SELECT o.order_id, min(o.ts) FILTER (WHERE event_type = 'create') AS created_ts, min(o.ts) FILTER (WHERE event_type = 'pay') AS paid_ts,
       min(r.ts) AS receipt_ts,
       CASE WHEN count(*) FILTER (WHERE event_type = 'pay') = 0 THEN 'unpaid' WHEN min(r.ts) IS NULL THEN 'unconfirmed' ELSE 'settled' END AS status
FROM order_log o LEFT JOIN receipt_log r ON event_type = 'pay' AND o.tx_id = r.tx_id AND o.tx_id <> '' GROUP BY o.order_id
"""
