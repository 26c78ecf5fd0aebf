"""Tolerant conversions of text to warehouse types: failures become NULL, never errors.

Spark's own string casts are more lenient than the warehouse rules (they accept
'1.5d', 'Infinity', a bare year as a timestamp), so each conversion first checks the
text against the accepted form and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with '.' as the point, optional sign and optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A local timestamp 'YYYY-MM-DD HH:MM:SS' with a space or 'T' and an optional fraction.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

# Characters treated as surrounding white space of a number.
_SPACE = r"^[\s\x{00A0}]+|[\s\x{00A0}]+$"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_double(text: Column | str) -> Column:
    """Text to DOUBLE: decimal or exponent form, 'NaN' in any case; anything else NULL."""
    t = F.regexp_replace(_col(text).cast("string"), _SPACE, "")
    return (
        F.when(F.lower(t) == "nan", F.lit(float("nan")))
        .when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    )


def double_to_int_rounded(x: Column | str) -> Column:
    """DOUBLE to INT rounding half away from zero; NaN, infinities and out-of-range give NULL."""
    v = _col(x)
    r = F.round(v, 0)
    return F.when(~F.isnan(v) & (r >= INT_MIN) & (r <= INT_MAX), r.try_cast("int"))


def text_to_int_rounded(text: Column | str) -> Column:
    """Text to INT by :func:`text_to_double` then :func:`double_to_int_rounded`."""
    return double_to_int_rounded(text_to_double(text))


def text_to_local_timestamp(text: Column | str) -> Column:
    """Text to TIMESTAMP_NTZ when it is a full local timestamp (space or 'T', optional
    fraction kept); anything else NULL."""
    t = _col(text).cast("string")
    return F.when(t.rlike(TIMESTAMP_PATTERN), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def is_complete_json(text: Column | str) -> Column:
    """True when the text is one complete JSON value (an object, array, string, number,
    true, false or null), whatever its layout; False for NULL, truncated or extra text."""
    # The parser stops after the first value. Within an array, whatever follows the text's
    # only value would come before the marker, or break the array.
    marked = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(',"~end~"]')))
    alone = (F.try_variant_get(marked, "$[1]", "string") == "~end~") & F.try_variant_get(marked, "$[2]", "variant").isNull()
    return F.coalesce(alone, F.lit(False))
