"""Text decoding and cleaning."""

from pyspark.sql import Column, functions as F

# A JSON string literal (kept as is) or a comma followed only by JSON white
# space and a closing bracket (dropped). Possessive quantifiers keep long
# string values from exhausting the regex engine's stack.
_STRING_OR_DANGLING_COMMA = r'("(?:[^"\\]++|\\.)*+")|,[ \t\r\n]*+(?=[}\]])'

# Unicode white space (the White_Space property: ASCII spaces and controls
# \t\n\v\f\r, U+0085, U+00A0 no-break space, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000) at either end of a text.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def decode_utf8(payload: Column) -> Column:
    """UTF-8 text of a binary column; each invalid sequence becomes U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def drop_dangling_commas(text: Column) -> Column:
    """Delete every comma that, outside string literals, is followed only by
    white space and then ``}`` or ``]``."""
    return F.regexp_replace(text, F.lit(_STRING_OR_DANGLING_COMMA), F.lit("$1"))


def trim_space(text: Column) -> Column:
    """Strip Unicode white space from both ends; other characters are kept."""
    return F.regexp_replace(text, F.lit(_EDGE_SPACE), F.lit(""))


def category_key(category: Column, empty_as=None) -> Column:
    """Grouping key of a spending category: trimmed and lower-cased.

    A null category, or one that is empty after trimming, becomes ``empty_as``
    (null by default)."""
    key = F.lower(trim_space(category))
    return F.when(key.isNull() | (key == ""), F.lit(empty_as)).otherwise(key)
