import pytest

from cardsift.sources import topics
from cardsift.sources.tables import MissingTableError, append_rows, write_batch


def _table(spark, scratch_dir, name, partitioned=False):
    extra = ", stream_id STRING, batch_id BIGINT" if partitioned else ""
    part = " PARTITIONED BY (stream_id, batch_id)" if partitioned else ""
    spark.sql(f"CREATE TABLE {name} (name STRING, number BIGINT{extra}) USING parquet{part} "
              f"LOCATION '{scratch_dir}/{name}'")
    return name


def test_append_to_missing_table_fails_and_creates_nothing(spark):
    rows = spark.createDataFrame([("a", 1)], "name string, number bigint")
    with pytest.raises(MissingTableError):
        append_rows(rows, "no_such_table_here")
    assert not spark.catalog.tableExists("no_such_table_here")


def test_append_matches_columns_by_name_and_doubles_on_repeat(spark, scratch_dir):
    t = _table(spark, scratch_dir, "append_by_name")
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "name string, number bigint")
    append_rows(rows, t)
    append_rows(rows.select("number", "name"), t)
    got = sorted(tuple(r) for r in spark.table(t).collect())
    assert got == sorted([("a", 1), ("b", 2), ("c", 3)] * 2)


def test_batch_write_replaces_a_replayed_batch(spark, scratch_dir):
    t = _table(spark, scratch_dir, "replay_safe", partitioned=True)
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "name string, number bigint")
    write_batch(rows, t, "w1", 0)
    write_batch(rows, t, "w1", 1)
    write_batch(rows, t, "w1", 1)
    write_batch(rows, t, "w2", 1)
    counts = {(r.stream_id, r.batch_id): r["count"]
              for r in spark.table(t).groupBy("stream_id", "batch_id").count().collect()}
    assert counts == {("w1", 0): 2, ("w1", 1): 2, ("w2", 1): 2}


def test_published_texts_round_trip_and_earlier_messages_stay(spark, scratch_dir):
    # Made-up notification texts for the test, with newlines, tabs and Unicode.
    texts = ["plain", "two\nlines", "tab\there", "café ‑ €", "", "{\"a\": 1,}\r\n"]
    topic = f"{scratch_dir}/topic"
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    topics.publish_messages(df, topic)
    first = topics.read_topic(spark, topic)
    assert sorted(r.text for r in topics.decoded(first).collect()) == sorted(texts)
    assert first.select("message_id").distinct().count() == len(texts)
    topics.publish_messages(df, topic)
    again = topics.read_topic(spark, topic)
    assert again.count() == 2 * len(texts)
    assert again.select("message_id").distinct().count() == 2 * len(texts)
