from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cardsift.operators import model, pipeline
from cardsift.plans import model_jobs


def test_reloaded_model_predicts_identically_and_ranks_better_than_chance(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.1"
    train, held = model_jobs._split(spark, tables)
    fitted = model.fit(train)
    path = f"{scratch_dir}/model"
    fitted.save(path)
    a = model.predict(fitted, held).select("txn_id", "probability", "prediction")
    b = model.predict(PipelineModel.load(path), held).select("txn_id", "probability", "prediction")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    report = model.holdout_report(model.predict(fitted, held)).collect()[0]
    assert report.held_out == held.count()
    # A few frauds rank with much noise.
    assert report.auc >= (0.68 if report.held_out_fraud >= 50 else 0.6)
    probs = a.agg(F.min("probability"), F.max("probability")).collect()[0]
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_trained_scorer_gives_same_flags_in_batch_and_stream(spark, odd, scratch_dir):
    train, _ = model_jobs._split(spark, odd)
    model.fit(train).save(f"{scratch_dir}/model")
    scorer = model.model_scorer(PipelineModel.load(f"{scratch_dir}/model"))
    messages = spark.read.parquet(f"{odd}/messages.parquet")
    batch = pipeline.screen_batch(messages, scorer=scorer)
    topic = f"{scratch_dir}/topic"
    messages.repartition(3).write.parquet(topic)
    stream = spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1).parquet(topic)
    q = (pipeline.screen_batch(stream, scorer=scorer).writeStream.format("parquet")
         .option("path", f"{scratch_dir}/out").option("checkpointLocation", f"{scratch_dir}/ck")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = spark.read.parquet(f"{scratch_dir}/out")
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0


def test_category_mix_drift_shares(spark):
    train = spark.createDataFrame([("a",), ("A ",), ("b",), (None,)], "category string")
    live = spark.createDataFrame([("a",), ("c",), ("",)], "category string")
    got = {r.category: (r.train_share, r.live_share, r.psi_term)
           for r in model.category_mix_drift(train, live).collect()}
    assert got["a"][:2] == (0.5, 1 / 3)
    assert got["b"] == (0.25, 0.0, None)
    assert got["c"] == (0.0, 1 / 3, None)
    assert got["(none)"][:2] == (0.25, 1 / 3)


def test_examples_without_fraud_rows_get_equal_weights(spark):
    # Labeled rows made up for the test, none of them fraud.
    rows = [(i, "2025-01-01 10:00:00", "4000000000000001", "dining", 10.0 + i, 1.0, 2.0, 0, 0)
            for i in range(5)]
    labeled = spark.createDataFrame(rows, "txn_id long, trans_date_trans_time string, cc_num string, "
                                          "category string, amt double, lat double, longitude double, "
                                          "unix_time long, is_fraud int")
    weights = {r.weight for r in model.labeled_examples(labeled).collect()}
    assert weights == {1.0}


def test_calibrated_probabilities_match_frauds_and_decide_by_loss(spark, data_root):
    tables = f"{data_root}/sf0.1"
    _, held = model_jobs._split(spark, tables)
    rows = model_jobs.calibrated_fraud_scores(spark, tables).join(held.select("txn_id", "amt", "is_fraud"), "txn_id").collect()
    assert len(rows) == held.select("txn_id").distinct().count()
    for r in rows:
        assert 0 <= r.probability <= 1
        assert r.stop == int(r.amt == r.amt and r.probability * r.amt > (1 - r.probability) * 5)
    for part in ([r for r in rows if r.probability >= 0.05], [r for r in rows if r.probability < 0.05]):
        expected, frauds = sum(r.probability for r in part), sum(r.is_fraud for r in part)
        spread = sum(r.probability * (1 - r.probability) for r in part) ** 0.5
        assert abs(expected - frauds) <= 5 * spread + frauds / 10
