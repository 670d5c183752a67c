"""Command line: ``python -m cardsift <command> ...`` (or spark-submit).

Commands:

* ``screen-stream`` -- continuous screening of a topic into an existing
  status table, a quarantine folder and the fraud and genuine topics.
* ``screen-batch`` -- screen stored messages into a Parquet folder, with
  the quarantine written beside it.
* ``backfill`` -- screen a publish-time range of stored messages into an
  existing status table; rerunning a range replaces it.
* ``train`` -- fit the fraud classifier on labeled transactions and save it.

``--model`` makes the screening commands use a saved classifier instead of
the example scorer.
"""

import argparse
import sys

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from cardsift.operators import model as model_mod, pipeline
from cardsift.operators.outputs import route
from cardsift.schemas import STATUS_COLUMNS
from cardsift.sources import intake
from cardsift.streaming import screening


def _scorer(path):
    return model_mod.model_scorer(PipelineModel.load(path)) if path else None


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardsift", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    s = sub.add_parser("screen-stream", help="continuous screening of a topic")
    for name in ("topic", "table", "fraud-topic", "genuine-topic", "rejects", "checkpoint"):
        s.add_argument(f"--{name}", required=True)
    s.add_argument("--trigger-seconds", type=int, default=60)
    s.add_argument("--once", action="store_true", help="process what is available, then stop")
    s.add_argument("--max-files-per-trigger", type=int)
    s.add_argument("--model")

    b = sub.add_parser("screen-batch", help="screen stored messages into a folder")
    b.add_argument("--messages", required=True, help="Parquet message files (path or glob)")
    b.add_argument("--out", required=True, help="folder for screened rows")
    b.add_argument("--intake", required=True, help="folder for parsed and quarantined messages")
    b.add_argument("--model")

    f = sub.add_parser("backfill", help="screen a publish-time range into the status table")
    f.add_argument("--messages", required=True)
    f.add_argument("--table", required=True)
    f.add_argument("--start", help="inclusive UTC start, ISO-8601")
    f.add_argument("--end", help="exclusive UTC end, ISO-8601")
    f.add_argument("--model")

    t = sub.add_parser("train", help="fit and save the fraud classifier")
    t.add_argument("--labeled", required=True, help="Parquet labeled transactions")
    t.add_argument("--model-out", required=True)
    return parser


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"cardsift-{args.command}").getOrCreate()
    if args.command == "screen-stream":
        trigger = {"availableNow": True} if args.once else \
            {"processingTime": f"{args.trigger_seconds} seconds"}
        query = screening.screen_stream(
            spark, args.topic, args.table, args.fraud_topic, args.genuine_topic, args.rejects,
            args.checkpoint, scorer=_scorer(args.model), trigger=trigger,
            max_files_per_trigger=args.max_files_per_trigger)
        query.awaitTermination()
    elif args.command == "screen-batch":
        intake.land(spark.read.parquet(args.messages), args.intake)
        transactions = intake.accepted(spark, args.intake).drop("publish_time")
        screened = pipeline.screen_transactions(transactions, scorer=_scorer(args.model))
        (screened.select("message_id", *STATUS_COLUMNS, route().alias("route"))
         .write.mode("append").parquet(args.out))
    elif args.command == "backfill":
        screening.backfill(spark.read.parquet(args.messages), args.table,
                           args.start, args.end, scorer=_scorer(args.model))
    elif args.command == "train":
        model_mod.train_model(spark.read.parquet(args.labeled)).save(args.model_out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
