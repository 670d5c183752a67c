"""Jobs that train, evaluate and apply the fraud classifier.

Rows whose ``txn_id % 7 = 0`` are held out; the rest train the model. The
fitted model is saved under the session's checkpoint folder and reloaded
before use, so every prediction comes from the persisted model.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardsift.operators import model, pipeline, replies
from cardsift.plans.ingest_jobs import messages, parse_transactions, parsed_with_publish_time
from cardsift.sources.tables import read_table
from cardsift.sources.workspace import fresh_dir
from cardsift.streaming.screening import utc_micros

HOLDOUT_MODULUS = 7


def _split(spark: SparkSession, tables_dir: str):
    # Split first: the class weights then come from training rows alone.
    labeled = read_table(spark, tables_dir, "labeled_transactions")
    held = F.col("txn_id") % HOLDOUT_MODULUS == 0
    return model.labeled_examples(labeled.where(~held)), model.labeled_examples(labeled.where(held))


def fit_and_save(spark: SparkSession, tables_dir: str) -> str:
    """Fit on the training rows, save, and return the model folder."""
    train, _ = _split(spark, tables_dir)
    path = fresh_dir(spark, "fraud-model")
    model.fit(train).save(path)
    return path


def _holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fit_and_save(spark, tables_dir)
    _, held = _split(spark, tables_dir)
    return model.predict(PipelineModel.load(path), held)


def train_fraud_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud probability and 0/1 prediction of every held-out labeled row,
    from the saved and reloaded model."""
    return _holdout_predictions(spark, tables_dir).select("txn_id", "probability", "prediction")


def calibrated_fraud_scores(spark: SparkSession, tables_dir: str, cost: float = 5) -> DataFrame:
    """Which held-out transactions to stop at the least expected loss. Two sevenths of
    all rows correct the probabilities of a classifier fitted on the other four."""
    labeled = read_table(spark, tables_dir, "labeled_transactions")
    part = F.pmod("txn_id", F.lit(HOLDOUT_MODULUS))
    path = fresh_dir(spark, "calibrated-model")
    model.fit_calibrated(model.labeled_examples(labeled.where(part > 2)),
                         model.labeled_examples(labeled.where(part.isin(1, 2)))).save(path)
    _, held = _split(spark, tables_dir)
    return model.stop_decisions(PipelineModel.load(path), held, cost)


def evaluate_fraud_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out counts, ROC area, precision and recall of the trained model."""
    return model.holdout_report(_holdout_predictions(spark, tables_dir))


def score_with_trained_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen every stored message with the trained model as the scorer."""
    trained = PipelineModel.load(fit_and_save(spark, tables_dir))
    return pipeline.screen_batch(messages(spark, tables_dir),
                                    scorer=model.model_scorer(trained))


def train_hosted_model_stand_in(spark: SparkSession, tables_dir: str,
                                train_until: str = "2025-03-22T00:00:00Z") -> DataFrame:
    """Learn the hosted model's recorded verdicts from the model inputs, on
    messages published before ``train_until``, and predict the later ones.
    The saved model scores like any other (``model.model_scorer``)."""
    verdicts = replies.latest_model_verdicts(read_table(spark, tables_dir, "model_replies"), "argmax")
    parsed = replies.distinct_transactions(parsed_with_publish_time(spark, tables_dir))
    answered = parsed.join(verdicts.withColumnRenamed("ml_fraud_status", "hosted_flag"), "message_id")
    # Written once, so that training and prediction share one parse.
    path = fresh_dir(spark, "answered")
    answered.write.parquet(path)
    prepared = model.features(spark.read.schema(answered.schema).parquet(path), "dateTime", "category", "amount")
    early = F.col("publish_time") < F.timestamp_micros(F.lit(utc_micros(train_until)))
    saved = fresh_dir(spark, "stand-in-model")
    model.fit(model.weighted(prepared.where(early), "hosted_flag")).save(saved)
    return model.predict(PipelineModel.load(saved), prepared.where(~early)).select(
        "message_id", "hosted_flag", "probability", "prediction")


def category_mix_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training versus live category shares with the PSI term."""
    train = read_table(spark, tables_dir, "labeled_transactions").dropDuplicates()
    return model.category_mix_drift(train.select("category"),
                                    parse_transactions(spark, tables_dir).select("category"))
