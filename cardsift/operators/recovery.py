"""Repair of rejected messages whose fault is harmless.

Two faults are repaired. A needed key that is absent is taken from the one
other key that equals it but for ASCII letter case; when several do, none is
taken. A card number written as a plain JSON integer becomes text of exactly
its digits. A repaired message must then pass the same parse as any other.
"""

import string

from pyspark.sql import Column, DataFrame, functions as F

from cardsift.functions.text import decode_utf8, drop_dangling_commas
from cardsift.operators.ingest import classify_messages, rejected
from cardsift.schemas import TRANSACTION_FIELDS


def _key(name: str) -> Column:
    """The key of ``_values`` to read a field from, or null."""
    keys = F.map_keys("_values")
    alike = F.filter(keys, lambda k: F.translate(k, string.ascii_uppercase, string.ascii_lowercase) == name.lower())
    return (F.when(F.array_contains(keys, name), F.lit(name))
            .when(F.size(alike) == 1, F.get(alike, F.lit(0))))


def _repaired_payload() -> Column:
    """A JSON object of the needed fields, from the keys they were found under."""
    fields = {name: F.try_element_at("_values", _key(name)) for name in TRANSACTION_FIELDS}
    card, written = fields["cardNo"], F.try_element_at("_texts", _key("cardNo"))
    is_integer = (F.schema_of_variant(card) != "STRING") & written.rlike(r"^[0-9]+\z")
    fields["cardNo"] = F.when(is_integer, written.cast("variant")).otherwise(card)
    return F.encode(F.to_json(F.struct(*[value.alias(name) for name, value in fields.items()])), "UTF-8")


def reclassify_rejected(messages: DataFrame) -> DataFrame:
    """The messages that parsing rejects, read again after repair.

    Same columns as ``ingest.classify_messages``: a recovered message has its
    six fields and no reason; any other keeps its payload and first reason."""
    text = drop_dangling_commas(decode_utf8(F.col("payload")))
    found = rejected(classify_messages(messages)).select(
        "message_id", F.col("payload").alias("_received"), F.col("reason").alias("_first_reason"),
        F.from_json(text, "map<string, variant>").alias("_values"),
        F.from_json(text, "map<string, string>").alias("_texts"))
    repaired = found.select(
        "message_id", "_received", "_first_reason",
        F.when(F.col("_first_reason") != "malformed_json", _repaired_payload()).alias("payload"))
    return classify_messages(repaired).select(
        "message_id", F.col("_received").alias("payload"),
        F.when(F.col("reason").isNotNull(), F.col("_first_reason")).alias("reason"), *TRANSACTION_FIELDS)
