from cardsift.operators import ingest
from cardsift.sources import intake


def test_landing_splits_every_message_into_accepted_or_quarantine(spark, odd, scratch_dir):
    messages = spark.read.parquet(f"{odd}/messages.parquet")
    path = f"{scratch_dir}/intake"
    intake.land(messages, path)
    accepted = intake.accepted(spark, path).drop("publish_time")
    rejected = intake.quarantine(spark, path)
    want_accepted = ingest.parse_transactions(messages)
    want_rejected = ingest.reject_messages(messages)
    assert accepted.exceptAll(want_accepted).count() == 0 and want_accepted.exceptAll(accepted).count() == 0
    assert rejected.exceptAll(want_rejected).count() == 0 and want_rejected.exceptAll(rejected).count() == 0
    assert accepted.count() + rejected.count() == messages.count()
