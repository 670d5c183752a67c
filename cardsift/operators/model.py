"""The trainable fraud classifier.

Features come only from the six model inputs (time text, card number,
category, amount, latitude, longitude): log amount, amount band, UTC hour
of day, a night flag and the cleaned category. A ``SQLTransformer``-free
column preparation (``features``) is shared by training and scoring, and
the fitted MLlib ``PipelineModel`` (category hasher, one-hot encoders,
assembler, classifier) is saved and reloaded as a whole.

Fraud is rare, so training weights each class by the inverse of its share;
the ranking (ROC area) is unaffected and the 0.5 threshold flags the rows
the model finds more fraud-like than not.
"""

import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, FeatureHasher, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from cardsift.functions.text import category_key
from cardsift.functions.time import event_time, utc_hour

# Amount bands (log1p of the amount) for the one-hot amount feature.
AMOUNT_BANDS = [-float("inf"), math.log1p(10), math.log1p(50), math.log1p(100),
                math.log1p(200), math.log1p(500), math.log1p(1000), math.log1p(2000),
                float("inf")]
THRESHOLD = 0.5
# Categories are free text, so they are hashed; no list of them is gathered.
CATEGORY_SLOTS = 1024


def features(df: DataFrame, time_text: str, category: str, amount: str) -> DataFrame:
    """Adds the model's input columns ``f_*`` to ``df``."""
    t = event_time(F.col(time_text))
    hour = F.coalesce(utc_hour(t), F.lit(24)).cast("double")
    log_amount = F.log1p(F.greatest(F.col(amount), F.lit(0.0)))
    return df.select(
        "*",
        log_amount.alias("f_log_amount"),
        hour.alias("f_hour"),
        F.when((hour < 4), 1.0).otherwise(0.0).alias("f_night"),
        category_key(F.col(category), "(none)").alias("f_category"))


def training_pipeline() -> Pipeline:
    return Pipeline(stages=[
        FeatureHasher(inputCols=["f_category"], outputCol="f_category_vec", numFeatures=CATEGORY_SLOTS),
        Bucketizer(splits=AMOUNT_BANDS, inputCol="f_log_amount", outputCol="f_amount_band"),
        OneHotEncoder(inputCols=["f_amount_band", "f_hour"],
                      outputCols=["f_amount_vec", "f_hour_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["f_log_amount", "f_night", "f_category_vec",
                                   "f_amount_vec", "f_hour_vec"],
                        outputCol="features", handleInvalid="keep"),
        LogisticRegression(labelCol="label", weightCol="weight", regParam=0.01,
                           elasticNetParam=0.0, maxIter=100),
    ])


def labeled_examples(labeled: DataFrame) -> DataFrame:
    """Distinct labeled rows with model inputs, label and class weight."""
    prepared = features(labeled.dropDuplicates(), "trans_date_trans_time", "category", "amt")
    return weighted(prepared, "is_fraud")


def weighted(prepared: DataFrame, flag: str) -> DataFrame:
    """Rows of ``features`` with the 0/1 column ``flag`` as label, and class weights."""
    share = prepared.select(F.avg(F.col(flag).cast("double"))).scalar()
    # Inverse class shares; equal weights when one class is absent.
    balanced = (share > 0) & (share < 1)
    weight = (F.when(~balanced, F.lit(1.0))
              .when(F.col(flag) == 1, 0.5 / share)
              .otherwise(0.5 / (1 - share)))
    return prepared.withColumn("label", F.col(flag).cast("double")).withColumn("weight", weight)


def fit(examples: DataFrame) -> PipelineModel:
    """Fit the pipeline; the examples are cached for the duration, since the
    indexer, the encoders and every optimizer iteration read them again."""
    if examples.is_cached:
        return training_pipeline().fit(examples)
    cached = examples.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return training_pipeline().fit(cached)
    finally:
        cached.unpersist()


def train_model(labeled: DataFrame) -> PipelineModel:
    """Fit the classifier on labeled transactions (exact repeats once)."""
    return fit(labeled_examples(labeled))


def fit_calibrated(examples: DataFrame, calibration: DataFrame) -> PipelineModel:
    """The classifier and, as its last stage, a correction learned from examples it has not seen.

    Class weights make fraud look more frequent than it is. The correction fits a second
    logistic curve, unweighted, to the classifier's score: the order of transactions stays,
    and ``calibrated`` matches how often fraud really happens."""
    classifier = fit(examples)
    curve = LogisticRegression(featuresCol="rawPrediction", labelCol="label", rawPredictionCol="calibrated_score",
                               probabilityCol="calibrated", predictionCol="calibrated_flag")
    return PipelineModel([classifier, curve.fit(classifier.transform(calibration))])


def stop_decisions(model: PipelineModel, prepared: DataFrame, cost: float = 5) -> DataFrame:
    """``probability`` of fraud, and ``stop`` = 1 where letting the transaction pass is expected to lose more.

    A missed fraud loses its amount ``amt``, stopping a genuine transaction loses ``cost``. Without
    a usable amount nothing is stopped."""
    p = vector_to_array(F.col("calibrated"))[1]
    worth = ~F.isnan("amt") & (p * F.col("amt") > (1 - p) * cost)
    return model.transform(prepared).select("txn_id", p.alias("probability"), F.when(worth, 1).otherwise(0).alias("stop"))


def predict(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Adds ``probability`` (of fraud, DOUBLE) and ``prediction`` (INT) to
    rows carrying the ``features`` columns; all model columns are dropped."""
    scored = model.transform(prepared)
    p = vector_to_array(F.col("probability"))[1]
    added = {"f_amount_band", "f_category_vec", "f_amount_vec",
             "f_hour_vec", "features", "rawPrediction", "probability", "prediction"}
    keep = [c for c in prepared.columns if c not in added]
    return scored.select(*keep, p.alias("_p")).select(
        *[c for c in keep if not c.startswith("f_")],
        F.col("_p").alias("probability"),
        F.when(F.col("_p") >= THRESHOLD, 1).otherwise(0).cast("int").alias("prediction"))


def model_scorer(model: PipelineModel):
    """A ``scoring.score_model`` scorer backed by a fitted model: ``score``
    is the fraud probability and ``ml_fraud_status`` is 1 at or above 0.5."""

    def score(status: DataFrame) -> DataFrame:
        prepared = features(status, "trans_date_and_time", "category", "amount")
        scored = predict(model, prepared)
        return (scored.withColumn("ml_fraud_status", F.col("prediction"))
                .withColumnRenamed("probability", "score").drop("prediction"))

    return score


def auc(predictions: DataFrame, label: str = "is_fraud", score: str = "probability") -> float:
    """Exact area under the ROC curve (ties count half), computed by MLlib
    over all distinct scores without down-sampling."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                              metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(predictions.select(F.col(score).cast("double").alias(score),
                                                 F.col(label).cast("double").alias(label)))


def holdout_report(predictions: DataFrame) -> DataFrame:
    """One row: held-out counts, ROC area, precision and recall.

    The predictions are cached while one aggregate and the ROC computation
    read them; the report row holds only those few numbers."""
    spark = predictions.sparkSession
    cached = (predictions.select("is_fraud", "probability", "prediction")
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        y, p = F.col("is_fraud") == 1, F.col("prediction") == 1
        counts = cached.agg(F.count(F.lit(1)).alias("n"), F.count_if(y).alias("pos"),
                            F.count_if(y & p).alias("tp"), F.count_if(p).alias("pp")).first()
        area = auc(cached) if 0 < counts.pos < counts.n else None
    finally:
        cached.unpersist()
    precision = counts.tp / counts.pp if counts.pp else None
    recall = counts.tp / counts.pos if counts.pos else None
    return spark.createDataFrame(
        [(counts.n, counts.pos, area, precision, recall)],
        "held_out BIGINT, held_out_fraud BIGINT, auc DOUBLE, precision DOUBLE, recall DOUBLE")


def category_mix_drift(train_categories: DataFrame, live_categories: DataFrame) -> DataFrame:
    """Category shares in training rows and live rows with the PSI term.

    Both inputs have a ``category`` column; keys are cleaned categories with
    '(none)' for null or empty."""
    def shares(df, name):
        counts = (df.groupBy(category_key(F.col("category"), "(none)").alias("category"))
                  .agg(F.count(F.lit(1)).alias("_n")))
        # The total is summed from the per-key counts, reusing their shuffle.
        total = counts.select(F.sum("_n")).scalar()
        return counts.select("category", (F.col("_n") / total).alias(name))

    joined = shares(train_categories, "train_share").join(
        shares(live_categories, "live_share"), "category", "full")
    train, live = F.coalesce("train_share", F.lit(0.0)), F.coalesce("live_share", F.lit(0.0))
    psi = F.when((train > 0) & (live > 0), (live - train) * F.log(live / train))
    return joined.select("category", train.alias("train_share"), live.alias("live_share"),
                         psi.alias("psi_term"))
