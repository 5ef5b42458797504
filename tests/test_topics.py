"""Messages published to a stored topic and read again."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.plans import messages, sensors
from eventlens.sources.topic_log import TopicLog
from eventlens.streaming import jobs
from eventlens.tables import read_table, stream_table
from tests.conftest import rows_of
from tests.test_streams import run_in_two_sessions


def offsets(log):
    rows = log.read().groupBy("partition").agg(F.sort_array(F.collect_list("offset")).alias("o")).collect()
    return {r.partition: r.o for r in rows}


def test_a_repeated_batch_replaces_its_own_messages(spark, tmp_path):
    rows = spark.createDataFrame([(i, f"k{i % 5}", None if i == 3 else f"v{i}") for i in range(40)], "n bigint, k string, v string")
    log = TopicLog(spark, str(tmp_path), "t", partitions=3)
    assert log.read().collect() == []
    for batch_id, part in enumerate([rows.where("n < 10"), rows.where("n between 10 and 29"), rows.where("n >= 30")]):
        log.publish(part, F.col("v"), "n", F.col("k"))
        log.publish(part, F.col("v"), "n", F.col("k"), batch_id)
    assert all(o == list(range(len(o))) for o in offsets(log).values())
    got = sorted(log.read().collect(), key=lambda r: (r.partition, r.offset))
    assert sorted((r.msg_key, str(r.value)) for r in got) == sorted((r.k, str(r.v)) for r in rows.collect())
    for key in {r.msg_key for r in got}:
        sent = [r for r in got if r.msg_key == key]
        assert len({r.partition for r in sent}) == 1
        assert [r.value for r in sent if r.value] == [f"v{i}" for i in range(40) if f"k{i % 5}" == key and i != 3]


def test_every_reading_is_one_message(spark, odd_tables, tmp_path):
    sent = sensors.sensor_lines_to_topic(spark, odd_tables, str(tmp_path))
    log = TopicLog(spark, str(tmp_path), "sensor")
    assert rows_of(log.read().select("value")) == rows_of(sent.select("value"))
    assert all(o == list(range(len(o))) for o in offsets(log).values())


def test_a_stream_publishes_each_reading_once(spark, small_tables, tmp_path):
    def publish(readings, out):
        log = TopicLog(spark, f"{out}/topics", "sensor", partitions=2)
        return log.publish_stream(sensors.sensor_lines(readings), F.col("value"), "seq", f"{out}/checkpoint")

    run_in_two_sessions(spark, small_tables, "water_sensor", publish, str(tmp_path))
    log = TopicLog(spark, f"{tmp_path}/topics", "sensor", partitions=2)
    assert rows_of(log.read().select("value")) == rows_of(sensors.sensor_lines(read_table(spark, small_tables, "water_sensor")).select("value"))
    assert all(o == list(range(len(o))) for o in offsets(log).values())


def test_a_reader_goes_on_from_its_committed_position(spark, odd_tables, tmp_path):
    """The second half lands later; it repeats some positions of the first."""
    landing = read_table(spark, odd_tables, "landing_messages")
    for i, part in enumerate([landing.where("offset < 20"), landing.where("offset >= 10")]):
        part.coalesce(1).write.parquet(f"{tmp_path}/in/landing_messages-{i}.parquet")
        got = messages.topic_lines_source(spark, f"{tmp_path}/in", out=f"{tmp_path}/out")
        expected = landing.where("topic = 'sensor'").where("offset < 20" if i == 0 else "true")
        assert rows_of(got.select("partition", "offset")) == rows_of(expected.select("partition", "offset").distinct())


def test_closed_and_open_windows_cover_an_ended_stream(spark, small_tables, tmp_path):
    """In-order readings land in two parts. Reading the open windows leaves the job able to go on."""
    readings = read_table(spark, small_tables, "water_sensor")
    middle = readings.approxQuantile("ts", [0.5], 0.0)[0]
    for i, part in enumerate([readings.where(F.col("ts") < middle), readings.where(F.col("ts") >= middle)]):
        part.coalesce(1).write.parquet(f"{tmp_path}/in/water_sensor-{i}.parquet")
        jobs.run(jobs.append_rows(jobs.closed_windows(stream_table(spark, f"{tmp_path}/in", "water_sensor")), f"{tmp_path}/out"))
        closed = spark.read.parquet(f"{tmp_path}/out/{jobs.OUTPUT}")
        left = jobs.open_windows(spark, f"{tmp_path}/out", ["id"], ["readings", "vc_sum"])
        assert left.count() > 0
        seen = readings if i else readings.where(F.col("ts") < middle)
        seen.write.mode("overwrite").parquet(f"{tmp_path}/all/water_sensor.parquet")
        assert rows_of(closed.unionByName(left)) == rows_of(sensors.sensor_tumbling_5s(spark, f"{tmp_path}/all"))
