"""Lenient parsing of transaction messages.

A payload is decoded as UTF-8, dangling commas before ``}`` or ``]`` are
deleted, and the text must then be exactly one JSON object without duplicate
keys. Six keys are read by exact name: ``amount``, ``latitude`` and
``longitude`` must hold finite numbers (or strings holding a finite decimal
number) and ``dateTime``, ``cardNo`` and ``category`` must hold JSON strings.
Other keys are ignored.

Every message gets exactly one outcome: parsed, or rejected with the first
reason that applies -- ``malformed_json``, ``missing_field``, ``wrong_type``.
The payload is parsed once per row; the result is carried through a
generator so that later filters cannot be rewritten into a second parse.
"""

from pyspark.sql import Column, DataFrame, functions as F

from cardsift.functions.text import decode_utf8, drop_dangling_commas
from cardsift.schemas import NUMBER_FIELDS, TRANSACTION_FIELDS

# A decimal number written as text, e.g. "9.16", "-3", "1.5e2"; no padding.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _is_numeric_type(type_name: Column) -> Column:
    return type_name.isin(*_NUMERIC_TYPES) | type_name.startswith("DECIMAL")


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


def _all(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _raw(name: str) -> str:
    return f"_raw_{name}"


def _kind(name: str) -> str:
    return f"_kind_{name}"


def _val(name: str) -> str:
    return f"_val_{name}"


def _field_value(name: str) -> Column:
    """The usable value of one field, or null when absent or mistyped."""
    raw, kind = F.col(_raw(name)), F.col(_kind(name))
    if name in NUMBER_FIELDS:
        as_text = F.try_variant_get(raw, "$", "string")
        number = (F.when(_is_numeric_type(kind), F.try_variant_get(raw, "$", "double"))
                  .when((kind == "STRING") & as_text.rlike(DECIMAL_TEXT),
                        as_text.try_cast("double")))
        return F.when(_finite(number), number)
    return F.when(kind == "STRING", F.try_variant_get(raw, "$", "string"))


def _outcome() -> Column:
    """STRUCT of ``reason`` (null when accepted) and the six fields."""
    present = [F.col(_raw(n)).isNotNull() & ~F.is_variant_null(F.col(_raw(n)))
               for n in TRANSACTION_FIELDS]
    well_typed = [F.col(_val(n)).isNotNull() for n in TRANSACTION_FIELDS]
    reason = (F.when(~F.col("_one_object"), F.lit("malformed_json"))
              .when(~_all(present), F.lit("missing_field"))
              .when(~_all(well_typed), F.lit("wrong_type")))
    return F.struct(reason.alias("reason"),
                    *[F.col(_val(n)).alias(n) for n in TRANSACTION_FIELDS])


#: Ends the array that a payload is wrapped in for parsing.
MARKER = "end-of-payload-5f0c2a9e71d84b36"


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with its outcome: the input columns, the six parsed
    fields (null when rejected) and ``reason`` (null when accepted)."""
    text = drop_dangling_commas(decode_utf8(F.col("payload")))
    # The text is followed by a marker inside an array. The marker is the
    # array's second element only when the text is one complete JSON value; a
    # text that closes the array itself has something else there.
    step1 = messages.select(
        "*",
        text.rlike(r"^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*\z").alias("_braced"),
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{MARKER}"]'))).alias("_doc"))
    doc = F.col("_doc")
    one_object = F.coalesce(
        doc.isNotNull() & F.col("_braced")
        & (F.try_variant_get(doc, "$[1]", "string") == MARKER)
        & F.try_variant_get(doc, "$[2]", "variant").isNull(),
        F.lit(False))
    per_field = []
    for name in TRANSACTION_FIELDS:
        raw = F.try_variant_get(doc, f"$[0].{name}", "variant")
        per_field += [raw.alias(_raw(name)), F.schema_of_variant(raw).alias(_kind(name))]
    step2 = step1.select(*messages.columns, one_object.alias("_one_object"), *per_field)
    step3 = step2.select(
        *messages.columns, "_one_object", *[_raw(n) for n in TRANSACTION_FIELDS],
        *[_field_value(n).alias(_val(n)) for n in TRANSACTION_FIELDS])
    return step3.select(*messages.columns, F.inline(F.array(_outcome())))


def accepted(classified: DataFrame) -> DataFrame:
    """Six-field transactions of the accepted messages of ``classify_messages``."""
    return (classified.where(F.col("reason").isNull())
            .select("message_id", *TRANSACTION_FIELDS))


def rejected(classified: DataFrame) -> DataFrame:
    """Quarantine rows of ``classify_messages``: id, payload as received, reason."""
    return (classified.where(F.col("reason").isNotNull())
            .select("message_id", "payload", "reason"))


def parse_transactions(messages: DataFrame) -> DataFrame:
    """message_id plus the six transaction fields of every accepted message;
    repeats of a message give repeated rows."""
    return accepted(classify_messages(messages))


def reject_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be parsed, with the first reason that applies."""
    return rejected(classify_messages(messages))
