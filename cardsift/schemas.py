"""Schemas of the records that flow through screening."""

from pyspark.sql import types as T

MESSAGE = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

# A recorded reply of the rule service to one message.
RULE_REPLY = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("reply", T.StringType()),
])

TRANSACTION_FIELDS = ["amount", "dateTime", "cardNo", "longitude", "latitude", "category"]
NUMBER_FIELDS = ["amount", "latitude", "longitude"]
TEXT_FIELDS = ["dateTime", "cardNo", "category"]

TRANSACTION = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("dateTime", T.StringType()),
    T.StructField("cardNo", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("category", T.StringType()),
])

# The status table's columns in declared order.
STATUS_COLUMNS = [
    "amount", "category", "longitude", "latitude", "cc_number",
    "trans_date_and_time", "ml_fraud_status", "rule_fraud_status",
]

STATUS = T.StructType([
    T.StructField("amount", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("cc_number", T.StringType()),
    T.StructField("trans_date_and_time", T.StringType()),
    T.StructField("ml_fraud_status", T.IntegerType()),
    T.StructField("rule_fraud_status", T.IntegerType()),
])

# A screened message: its id, the status columns and the route it took.
VERDICT = T.StructType([T.StructField("message_id", T.StringType()), *STATUS.fields,
                        T.StructField("route", T.StringType())])

# The six model inputs in the model's order.
MODEL_INPUTS = ["trans_date_and_time", "cc_number", "category", "amount", "latitude", "longitude"]

PREDICTIONS = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()),
]))

# Extra partition columns of a status table that accepts replay-safe appends:
# one writer id and one batch number per write.
LINEAGE_COLUMNS = ["stream_id", "batch_id"]

REJECT_REASONS = ["malformed_json", "missing_field", "wrong_type"]
