"""Shop click-stream analyses over ``user_behavior``.

A page view is a row whose behaviour is exactly ``pv`` (case-sensitive and untrimmed). Event
time is ``ts`` in epoch seconds; hourly windows are epoch-aligned and half-open, and late rows
count in their own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.timefns import tumbling_start
from eventlens.operators import running, sketches, windows
from eventlens.operators.matching import annotate_match_once, tag_sides
from eventlens.tables import read_table


def clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_behavior")


def page_view_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clicks(spark, tables_dir).where(F.col("behavior") == "pv")


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of page-view rows (re-sent copies included)."""
    return page_view_rows(spark, tables_dir).agg(F.count(F.lit(1)).alias("pv"))


PAGE_VIEWS_SQL = "SELECT count(*) AS pv FROM user_behavior WHERE behavior = 'pv'"


def unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct users with a page view."""
    return page_view_rows(spark, tables_dir).agg(F.count_distinct("user_id").alias("uv"))


UNIQUE_VISITORS_SQL = "SELECT count(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv'"


def hourly_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per event-time hour."""
    df = windows.tumbling(page_view_rows(spark, tables_dir), "ts", 3600)
    return df.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("pv"))


HOURLY_PAGE_VIEWS_SQL = """
SELECT CAST(floor(ts / 3600) * 3600 AS BIGINT) AS window_start, CAST(floor(ts / 3600) * 3600 + 3600 AS BIGINT) AS window_end,
       count(*) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""


def hourly_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visitors and page views per event-time hour."""
    df = windows.tumbling(page_view_rows(spark, tables_dir), "ts", 3600)
    return df.groupBy("window_start", "window_end").agg(
        F.count_distinct("user_id").alias("uv"), F.count(F.lit(1)).alias("pv")
    )


HOURLY_UNIQUE_VISITORS_SQL = """
SELECT CAST(floor(ts / 3600) * 3600 AS BIGINT) AS window_start, CAST(floor(ts / 3600) * 3600 + 3600 AS BIGINT) AS window_end,
       count(DISTINCT user_id) AS uv, count(*) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
"""


def hourly_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per event-time hour and behaviour (as written)."""
    df = windows.tumbling(clicks(spark, tables_dir), "ts", 3600)
    return df.groupBy("window_start", "window_end", "behavior").agg(F.count(F.lit(1)).alias("events"))


HOURLY_BEHAVIOR_COUNTS_SQL = """
SELECT CAST(floor(ts / 3600) * 3600 AS BIGINT) AS window_start, CAST(floor(ts / 3600) * 3600 + 3600 AS BIGINT) AS window_end,
       behavior, count(*) AS events
FROM user_behavior GROUP BY ALL
"""


def page_views_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of page views in arrival order, one row per page view."""
    df = running.global_running_count(page_view_rows(spark, tables_dir).select("seq"), "seq", "pv")
    return df.select("seq", "pv")


PAGE_VIEWS_RUNNING_SQL = "SELECT seq, row_number() OVER (ORDER BY seq) AS pv FROM user_behavior WHERE behavior = 'pv'"


def unique_visitors_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running exact distinct visitors in arrival order, one row per page view."""
    pv = page_view_rows(spark, tables_dir).select("seq", "user_id")
    return running.running_distinct_count(pv, "seq", "user_id", "uv")


UNIQUE_VISITORS_RUNNING_SQL = """
WITH p AS (SELECT seq, user_id FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT seq, user_id, CASE WHEN seq = min(seq) OVER (PARTITION BY user_id) THEN 1 ELSE 0 END AS first FROM p)
SELECT seq, user_id, CAST(sum(first) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS uv FROM f
"""


def approx_hourly_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per hour (HyperLogLog sketch per hour), exact page views."""
    df = windows.tumbling(page_view_rows(spark, tables_dir), "ts", 3600)
    return df.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("pv"), sketches.estimate(sketches.sketch(F.col("user_id"))).alias("uv_estimate")
    )


def approx_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors over the whole stream.

    Sketches are kept per hour and merged, which is how estimates over any union of inputs
    (days, sources, partitions) are formed without holding user ids.
    """
    df = windows.tumbling(page_view_rows(spark, tables_dir), "ts", 3600)
    per_hour = sketches.sketches_by(df, ["window_start"], "user_id")
    return sketches.merged_estimate(per_hour, [], out="uv_estimate")


def user_behavior_sessions(spark: SparkSession, tables_dir: str, gap_s: int = 1800) -> DataFrame:
    """Sessions per user: rows at most ``gap_s`` apart share one; all behaviours count."""
    df = clicks(spark, tables_dir).select("seq", "user_id", "behavior", "ts")
    tagged = windows.gap_sessions(df, ["user_id"], "ts", gap_s, tiebreak=["seq"])
    return tagged.groupBy("user_id", "session_start").agg(
        (F.max("ts") + F.lit(gap_s)).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("behavior") == "pv", 1)).alias("page_views"),
    )


USER_BEHAVIOR_SESSIONS_SQL = """
WITH s AS (
  SELECT user_id, ts, behavior,
         CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) IS NULL
                OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) > 1800 THEN 1 ELSE 0 END AS new, seq
  FROM user_behavior
), g AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s
)
SELECT user_id, min(ts) AS session_start, max(ts) + 1800 AS session_end, count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS page_views
FROM g GROUP BY user_id, sid
"""


def cart_buy_match_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair each purchase with a waiting cart addition of the same user and item (match once)."""
    df = clicks(spark, tables_dir)
    carts = df.where(F.col("behavior") == "cart")
    buys = df.where(F.col("behavior") == "buy")
    events = tag_sides(carts, buys, ["user_id", "item_id", "seq"])
    ann = annotate_match_once(events, ["user_id", "item_id"], ["seq"], carry=["seq", "_side"])
    matched = ann.where("matched")
    cart_seq = F.when(F.col("_side") == 0, F.col("seq")).otherwise(F.col("prev_seq"))
    buy_seq = F.when(F.col("_side") == 1, F.col("seq")).otherwise(F.col("prev_seq"))
    return matched.select("user_id", "item_id", cart_seq.alias("cart_seq"), buy_seq.alias("buy_seq"))


def _match_once_sql(events_sql: str, keys: str, order: str, cols: str) -> str:
    return f"""
WITH e AS ({events_sql}),
o AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS i,
             lag(side) OVER (PARTITION BY {keys} ORDER BY {order}) AS prev_side,
             lead(side) OVER (PARTITION BY {keys} ORDER BY {order}) AS next_side FROM e),
g AS (SELECT *, max(CASE WHEN prev_side IS NULL OR prev_side = side THEN i END)
             OVER (PARTITION BY {keys} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM o),
p AS (SELECT *, (i - g) % 2 = 1 AS matched, {cols} FROM g)
SELECT * FROM p
"""


CART_BUY_MATCH_ONCE_SQL = f"""
WITH a AS ({_match_once_sql(
    "SELECT user_id, item_id, seq, CASE behavior WHEN 'cart' THEN 0 ELSE 1 END AS side FROM user_behavior WHERE behavior IN ('cart', 'buy')",
    "user_id, item_id", "seq", "lag(seq) OVER (PARTITION BY user_id, item_id ORDER BY seq) AS prev_seq")})
SELECT user_id, item_id, CASE WHEN side = 0 THEN seq ELSE prev_seq END AS cart_seq,
       CASE WHEN side = 1 THEN seq ELSE prev_seq END AS buy_seq
FROM a WHERE matched
"""


DAY = 86_400


def trending_items(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """The most viewed items of the past hour, refreshed every five minutes.

    Of items with equal views the lower id comes first. An item's views stay the same over several refreshes. Only the
    ``top`` items of those that share such a stretch can be among the ``top`` of its hours, so only these are
    copied to every hour.
    """
    views = windows.sliding_stretches(page_view_rows(spark, tables_dir), ["item_id"], "ts", 3600, 300, {"views": F.lit(1)})

    def leading(rows: DataFrame, *group: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("views"), "item_id"))
        return rows.withColumn("rank", rank).where(F.col("rank") <= top)

    hours = windows.each_window(leading(views, "first_start", "last_start"), 3600, 300)
    return leading(hours, "window_start").select("window_start", "window_end", "rank", "item_id", "views")


TRENDING_ITEMS_SQL = """
WITH v AS (SELECT item_id, unnest(range(CAST(floor(ts / 300) * 300 AS BIGINT) - 3300, CAST(floor(ts / 300) * 300 AS BIGINT) + 1, 300)) AS window_start
           FROM user_behavior WHERE behavior = 'pv'),
c AS (SELECT window_start, item_id, count(*) AS views FROM v GROUP BY ALL)
SELECT window_start, window_start + 3600 AS window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY views DESC, item_id) AS INTEGER) AS rank, item_id, views
FROM c QUALIFY rank <= 3
"""


def daily_purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of each UTC day who viewed a page, then added to the cart, then bought, in this order.

    A user's first view, last cart and last purchase tell all but one thing: whether some cart addition lies
    between the first view and the last purchase. Only cart rows are read again for that.
    """
    rows = clicks(spark, tables_dir).where(F.col("behavior").isin("pv", "cart", "buy"))
    rows = rows.select("user_id", "behavior", tumbling_start(F.col("ts"), DAY).alias("day_start"), F.struct("ts", "seq").alias("place"))

    def place_of(behavior):
        return F.when(F.col("behavior") == behavior, F.col("place"))

    days = ["user_id", "day_start"]
    users = rows.groupBy(*days).agg(
        F.min(place_of("pv")).alias("viewed"), F.max(place_of("cart")).alias("last_cart"), F.max(place_of("buy")).alias("last_buy")
    ).where("viewed is not null")
    between = rows.where("behavior = 'cart'").join(users.where("last_buy > viewed"), days).where("place > viewed and place < last_buy")
    buyers = between.groupBy("day_start").agg(F.count_distinct("user_id").alias("buyers"))
    counts = users.groupBy("day_start").agg(F.count("*").alias("viewers"), F.count_if(F.col("last_cart") > F.col("viewed")).alias("carters"))
    return counts.join(buyers, "day_start", "left").select("day_start", "viewers", "carters", F.coalesce("buyers", F.lit(0)).alias("buyers"))


DAILY_PURCHASE_FUNNEL_SQL = """
WITH r AS (SELECT user_id, behavior, CAST(floor(ts / 86400) * 86400 AS BIGINT) AS day_start,
                  row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS i FROM user_behavior),
v AS (SELECT user_id, day_start, min(i) AS i FROM r WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT r.user_id, r.day_start, min(r.i) AS i FROM r JOIN v USING (user_id, day_start) WHERE behavior = 'cart' AND r.i > v.i GROUP BY ALL),
b AS (SELECT DISTINCT r.user_id, r.day_start FROM r JOIN c USING (user_id, day_start) WHERE behavior = 'buy' AND r.i > c.i)
SELECT day_start, count(*) AS viewers, count(c.i) AS carters, count(b.user_id) AS buyers
FROM v LEFT JOIN c USING (user_id, day_start) LEFT JOIN b USING (user_id, day_start) GROUP BY day_start
"""


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the visitors first seen on a UTC day came back on each later day (0: the first day itself)."""
    days = page_view_rows(spark, tables_dir).select("user_id", tumbling_start(F.col("ts"), DAY).alias("day")).distinct()
    seen = days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))  # a row for each day of a user
    later = ((F.col("day") - F.col("first_day")) / DAY).cast("int")
    return seen.groupBy("first_day", later.alias("days_later")).agg(F.count("*").alias("visitors"))


VISITOR_RETENTION_SQL = """
WITH d AS (SELECT user_id, CAST(floor(ts / 86400) * 86400 AS BIGINT) AS day FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id)
SELECT first_day, CAST((day - first_day) / 86400 AS INTEGER) AS days_later, count(DISTINCT user_id) AS visitors
FROM d JOIN f USING (user_id) GROUP BY ALL
"""
