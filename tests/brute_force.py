"""Plain-Python statements of the screening semantics, row by row.

The Spark operators are compared with these on small inputs and on the
sample tables; nothing here is used by the library.
"""

import json
import math
import re
from datetime import datetime, timezone

# Characters with the Unicode White_Space property.
UNICODE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                 + "\u2028\u2029\u202f\u205f\u3000")

SIX = ["amount", "dateTime", "cardNo", "longitude", "latitude", "category"]
NUMBERS = {"amount", "latitude", "longitude"}
DANGLING = re.compile(r'("(?:[^"\\]|\\.)*")|,[ \t\r\n]*(?=[}\]])')
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


class _Duplicate(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate()
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def classify(payload):
    """(reason, fields) where fields is a dict of the six values or None."""
    if payload is None or len(payload) == 0:
        return "malformed_json", None
    text = bytes(payload).decode("utf-8", "replace")
    text = DANGLING.sub(lambda m: m.group(1) or "", text)
    try:
        obj = json.loads(text, object_pairs_hook=_no_duplicates,
                         parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "malformed_json", None
    if not isinstance(obj, dict):
        return "malformed_json", None
    if any(k not in obj or obj[k] is None for k in SIX):
        return "missing_field", None
    out = {}
    for k in SIX:
        v = obj[k]
        if k in NUMBERS:
            if isinstance(v, bool):
                return "wrong_type", None
            if isinstance(v, (int, float)):
                try:
                    x = float(v)
                except OverflowError:
                    return "wrong_type", None
            elif isinstance(v, str) and DECIMAL.fullmatch(v):
                x = float(v)
            else:
                return "wrong_type", None
            if not math.isfinite(x):
                return "wrong_type", None
            out[k] = x
        else:
            if not isinstance(v, str):
                return "wrong_type", None
            out[k] = v
    return None, out


EPOCH = re.compile(r"[0-9]{1,10}")
DATE_TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})Z?)?")


def event_time(text):
    """Aware UTC datetime of a transaction-time text, or None."""
    if text is None:
        return None
    if EPOCH.fullmatch(text):
        return datetime.fromtimestamp(int(text), tz=timezone.utc)
    m = DATE_TIME.fullmatch(text)
    if not m:
        return None
    parts = [int(g) if g is not None else 0 for g in m.groups()]
    try:
        return datetime(*parts, tzinfo=timezone.utc)
    except ValueError:
        return None


def rules(t):
    """Five example rule outcomes for a transaction dict."""
    return {
        "amount_limit": t["amount"] <= 500,
        "amount_minimum": t["amount"] >= 1,
        "card_format": re.fullmatch(r"[0-9]{9,19}", t["cardNo"]) is not None,
        "coordinates": abs(t["latitude"]) <= 90 and abs(t["longitude"]) <= 180,
        "time_readable": event_time(t["dateTime"]) is not None,
    }


def example_flag(t):
    z = t["amount"] / 256 - 3
    when = event_time(t["dateTime"])
    if t["category"] == "fuel_station" and when is not None and when.hour < 4:
        z += 4
    return 1 if z > 0 else 0


def fold(predictions, mode):
    """(flag, top_score) of a label/score list, or (None, None) for None."""
    if predictions is None:
        return None, None
    best, flag = 0.0, 0
    for entry in predictions:
        label, score = entry["label"], entry["score"]
        if label is None or score is None:
            continue
        fraud = 1 if label.lower() == "1" else 0
        if score > best:
            best = score
            flag = fraud if mode == "argmax" else max(flag, fraud)
    return flag, best
