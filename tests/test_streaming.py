"""Streams over a topic of several files equal the batch results, survive
restarts and replays, and never create the status table."""

import pytest
from pyspark.sql import functions as F

from cardsift.operators import ingest, pipeline
from cardsift.schemas import STATUS_COLUMNS
from cardsift.sources import topics
from cardsift.sources.tables import MissingTableError, NotReplaySafeError
from cardsift.streaming import counters, screening, sinks
from cardsift.streaming import topics as stream_topics


@pytest.fixture(scope="module")
def topic_parts(spark, odd, tmp_path_factory):
    """The odd-rows messages split into a first topic of 3 files and 2
    later files, written in arrival order."""
    base = tmp_path_factory.mktemp("topic")
    messages = spark.read.parquet(f"{odd}/messages.parquet")
    ids = messages.withColumn("_part", F.abs(F.xxhash64("message_id")) % 5)
    for part in range(5):
        folder = "early" if part < 3 else "late"
        (ids.where(F.col("_part") == part).drop("_part").coalesce(1)
         .write.mode("append").parquet(f"{base}/{folder}"))
    return str(base), messages


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _status_table(spark, scratch_dir, name):
    spark.sql(f"CREATE TABLE {name} (amount DOUBLE, category STRING, longitude DOUBLE, "
              "latitude DOUBLE, cc_number STRING, trans_date_and_time STRING, "
              "ml_fraud_status INT, rule_fraud_status INT, stream_id STRING, batch_id BIGINT) "
              f"USING parquet PARTITIONED BY (stream_id, batch_id) LOCATION '{scratch_dir}/{name}'")
    return name


def test_copy_resumes_from_checkpoint_without_loss_or_repeat(spark, topic_parts, scratch_dir):
    base, messages = topic_parts
    topic = f"{scratch_dir}/topic"
    spark.read.parquet(f"{base}/early").write.parquet(topic)
    sink, ckpt = f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    stream_topics.copy_topic(spark, topic, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    spark.read.parquet(f"{base}/late").write.mode("append").parquet(topic)
    stream_topics.copy_topic(spark, topic, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    assert _same(stream_topics.delivered(spark, sink), messages)


def test_second_drain_delivers_nothing_and_later_messages_once(spark, topic_parts, scratch_dir):
    base, messages = topic_parts
    topic = f"{scratch_dir}/topic"
    spark.read.parquet(f"{base}/early").write.parquet(topic)
    sink, ckpt = f"{scratch_dir}/drained", f"{scratch_dir}/sub"
    stream_topics.drain_subscription(spark, topic, ckpt, sink)
    first = stream_topics.delivered(spark, sink).count()
    stream_topics.drain_subscription(spark, topic, ckpt, sink)
    assert stream_topics.delivered(spark, sink).count() == first
    spark.read.parquet(f"{base}/late").write.mode("append").parquet(topic)
    stream_topics.drain_subscription(spark, topic, ckpt, sink)
    assert _same(stream_topics.delivered(spark, sink), topics.decoded(messages))


def test_screen_stream_equals_batch_and_feeds_every_output(spark, topic_parts, scratch_dir):
    base, messages = topic_parts
    table = _status_table(spark, scratch_dir, "screen_stream_status")
    out = {k: f"{scratch_dir}/{k}" for k in ("fraud", "genuine", "rejects", "ckpt")}
    q = screening.screen_stream(spark, f"{base}/*", table, out["fraud"], out["genuine"],
                                out["rejects"], out["ckpt"], trigger={"availableNow": True},
                                max_files_per_trigger=2)
    q.awaitTermination()
    batch = pipeline.screen_batch(messages)
    stored = spark.table(table)
    assert stored.select("batch_id").distinct().count() > 1
    assert _same(stored.select(*STATUS_COLUMNS), batch.select(*STATUS_COLUMNS))
    fraud = topics.read_topic(spark, out["fraud"])
    assert _same(fraud.select("message_id"), batch.where("route = 'fraud'").select("message_id"))
    genuine = topics.read_topic(spark, out["genuine"])
    assert _same(genuine.select("message_id"), batch.where("route = 'genuine'").select("message_id"))
    rejects = spark.read.parquet(out["rejects"]).select("message_id", "payload", "reason")
    assert _same(rejects, ingest.reject_messages(messages))


def test_replayed_batch_does_not_double_status_rows(spark, odd, scratch_dir):
    table = _status_table(spark, scratch_dir, "replayed_status")
    fraud = f"{scratch_dir}/fraud"
    write = screening.screening_batch_writer(table=table, fraud_topic=fraud, writer_id="w")
    batch = spark.read.parquet(f"{odd}/messages.parquet")
    write(batch, 0)
    write(batch, 0)  # the same micro-batch again, as after a crash
    assert spark.table(table).count() == pipeline.screen_batch(batch).count()
    # Topic appends are at-least-once: the replay repeats every notification
    # under the same message ids.
    fraud_rows = topics.read_topic(spark, fraud)
    assert fraud_rows.count() == 2 * pipeline.screen_batch(batch).where("route='fraud'").count()


def test_missing_status_table_fails_and_is_not_created(spark, topic_parts, scratch_dir):
    base, _ = topic_parts
    with pytest.raises(MissingTableError):
        screening.append_status_stream(spark, f"{base}/*", "missing_status_table",
                                       f"{scratch_dir}/ckpt", trigger={"availableNow": True})
    assert not spark.catalog.tableExists("missing_status_table")


def test_backfill_rerun_replaces_its_rows(spark, odd, scratch_dir):
    table = _status_table(spark, scratch_dir, "backfilled_status")
    messages = spark.read.parquet(f"{odd}/messages.parquet")
    screening.backfill(messages, table, "2025-03-05", "2025-03-10")
    screening.backfill(messages, table, "2025-03-05", "2025-03-10")
    in_range = messages.where("publish_time >= '2025-03-05' AND publish_time < '2025-03-10'")
    assert spark.table(table).count() == pipeline.screen_batch(in_range).count() > 0


def test_running_counts_equal_batch_and_survive_restart(spark, topic_parts, scratch_dir):
    base, messages = topic_parts
    topic = f"{scratch_dir}/topic"
    spark.read.parquet(f"{base}/early").write.parquet(topic)
    for name, build, keys in [
        ("routes", counters.route_counts_by_hour, ["hour_start"]),
        ("velocity", counters.card_hourly_velocity, ["cc_number", "hour_start"]),
    ]:
        path, ckpt = f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-ckpt"
        if name == "velocity":
            spark.read.parquet(f"{base}/late").write.mode("append").parquet(topic)
        stream = topics.read_topic_stream(spark, topic, 1)
        counters.run_running_aggregate(build(stream), path, ckpt, {"availableNow": True}).awaitTermination()
        if name == "routes":
            spark.read.parquet(f"{base}/late").write.mode("append").parquet(topic)
            stream = topics.read_topic_stream(spark, topic, 1)
            counters.run_running_aggregate(build(stream), path, ckpt,
                                           {"availableNow": True}).awaitTermination()
        got = sinks.read_latest(spark, path, keys, build(stream).schema)
        want = build(messages) if name == "routes" else counters.card_hourly_velocity(
            messages.dropDuplicates(["message_id"]), deduplicate=False)
        # Sums may differ in the last bits with summation order.
        rounded = [F.round(c, 6).alias(c) if c == "total_amount" else F.col(c) for c in want.columns]
        assert _same(got.select(*rounded), want.select(*rounded)), name


def test_stream_dedupe_drops_copies_across_batches(spark, topic_parts, scratch_dir):
    base, messages = topic_parts
    topic = f"{scratch_dir}/topic"
    messages.write.parquet(topic)
    messages.write.mode("append").parquet(topic)  # every message delivered again later
    sink, ckpt = f"{scratch_dir}/dedupe", f"{scratch_dir}/dedupe-ckpt"
    q = (counters.dedupe_stream(topics.read_topic_stream(spark, topic, 1)).writeStream
         .format("parquet").option("path", sink).option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == messages.select("message_id").distinct().count()
    assert got.select("message_id").distinct().count() == got.count()


def test_first_copy_that_arrives_very_late_is_still_delivered(spark, scratch_dir):
    topic, sink, ckpt = (f"{scratch_dir}/{x}" for x in ("topic", "dedupe", "dedupe-ckpt"))
    for day, ids in (("2025-03-20", ["a", "b"]), ("2025-03-21", ["a", "c"]), ("2025-01-01", ["late"])):
        spark.createDataFrame([(i, bytearray(b"x")) for i in ids], "message_id string, payload binary").select(
            "message_id", F.lit(day).cast("timestamp").alias("publish_time"), "payload").coalesce(1).write.mode("append").parquet(topic)
    q = (counters.dedupe_stream(topics.read_topic_stream(spark, topic, 1))
         .writeStream.format("parquet").option("path", sink).option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(r.message_id for r in spark.read.parquet(sink).collect()) == ["a", "b", "c", "late"]


def test_tables_without_batch_columns_are_refused_by_streams_and_backfills(spark, topic_parts, scratch_dir):
    base, messages = topic_parts
    spark.sql("CREATE TABLE plain_status (amount DOUBLE, category STRING, longitude DOUBLE, latitude DOUBLE, cc_number STRING, "
              f"trans_date_and_time STRING, ml_fraud_status INT, rule_fraud_status INT) USING parquet LOCATION '{scratch_dir}/plain'")
    with pytest.raises(NotReplaySafeError, match="stream_id.*batch_id"):
        screening.backfill(messages, "plain_status")
    with pytest.raises(NotReplaySafeError):
        screening.append_status_stream(spark, f"{base}/*", "plain_status", f"{scratch_dir}/ckpt")


def test_two_spellings_of_a_range_leave_one_copy(spark, topic_parts, scratch_dir):
    _, messages = topic_parts
    table = _status_table(spark, scratch_dir, "backfill_spellings")
    screening.backfill(messages, table, "2025-03-05", "2025-03-10")
    once = spark.table(table).count()
    screening.backfill(messages, table, "2025-03-05T00:00:00", "2025-03-10T00:00:00+00:00")
    assert spark.table(table).count() == once > 0


def test_services_are_asked_once_for_each_row_and_failures_are_quarantined(spark, scratch_dir):
    # Messages and replies made up for the test.
    calls = spark.sparkContext.accumulator(0)
    body = '{"amount": %d, "dateTime": "2025-03-01 10:00:00", "cardNo": "4000000000000001", "latitude": 2.0, "longitude": 1.0, "category": "x"}'
    rows = [(f"m{i}", bytearray((body % i).encode())) for i in range(1, 9)] + [("bad", bytearray(b"{"))]
    spark.createDataFrame(rows, "message_id string, payload binary").selectExpr(
        "message_id", "timestamp'2025-03-01' as publish_time", "payload").write.parquet(f"{scratch_dir}/topic")

    def model_client():
        def call(inputs):
            calls.add(1)
            if inputs["amount"] == 3:
                raise TimeoutError("no answer")
            return [("1", 0.9 if inputs["amount"] > 6 else 0.1), ("0", 0.5)]
        return call

    table = _status_table(spark, scratch_dir, "services_status")
    out = {k: f"{scratch_dir}/{k}" for k in ("fraud", "genuine", "rejects", "ckpt")}
    screening.screen_stream(spark, f"{scratch_dir}/topic", table, out["fraud"], out["genuine"], out["rejects"], out["ckpt"],
                            trigger={"availableNow": True}, services=(lambda: lambda body: "true", model_client)).awaitTermination()
    assert calls.value == 8
    assert sorted(r.amount for r in spark.table(table).collect()) == [1, 2, 4, 5, 6, 7, 8]
    ids = {k: sorted(r.message_id for r in spark.read.parquet(out[k]).collect()) for k in ("fraud", "genuine")}
    assert ids == {"fraud": ["m7", "m8"], "genuine": ["m1", "m2", "m4", "m5", "m6"]}
    rejects = {r.message_id: (r.reason, bytes(r.payload)) for r in spark.read.parquet(out["rejects"]).collect()}
    assert rejects == {"bad": ("malformed_json", b"{"), "m3": ("scoring_error", (body % 3).encode())}


def test_backfill_range_is_read_in_utc_whatever_the_session_zone(spark, odd, scratch_dir):
    table = _status_table(spark, scratch_dir, "backfill_zone")
    messages = spark.read.parquet(f"{odd}/messages.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        screening.backfill(messages, table, "2025-03-05", "2025-03-10")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    in_range = messages.where((F.unix_seconds("publish_time") >= 1741132800)
                              & (F.unix_seconds("publish_time") < 1741564800))
    assert spark.table(table).count() == pipeline.screen_batch(in_range).count()


def test_empty_micro_batch_writes_nothing(spark, odd, scratch_dir):
    table = _status_table(spark, scratch_dir, "empty_batch_status")
    write = screening.screening_batch_writer(table=table, fraud_topic=f"{scratch_dir}/fraud",
                                             rejects=f"{scratch_dir}/rejects", writer_id="w")
    empty = spark.read.parquet(f"{odd}/messages.parquet").limit(0)
    write(empty, 0)
    assert spark.table(table).count() == 0


def test_payloads_are_looked_up_only_for_outside_services(spark, odd, scratch_dir, monkeypatch):
    """The example scorer never fails, so its batches have no failed rows to join with their payloads."""
    def refuse(*_):
        raise AssertionError("payloads were joined")
    monkeypatch.setattr(screening, "_unscored", refuse)
    messages = spark.read.parquet(f"{odd}/messages.parquet")
    screening.screening_batch_writer(rejects=f"{scratch_dir}/rejects", writer_id="w")(messages, 0)
    assert spark.read.parquet(f"{scratch_dir}/rejects").count() == ingest.reject_messages(messages).count()
