"""JSON payload helpers, all native Spark expressions.

Spark's JSON reader is lenient by default (single quotes, trailing text after
the first value).  These helpers read strictly: single quotes are rejected, and
a text is embedded in a wrapper, an object or an array that must have exactly one
element, so anything after the first JSON value makes it invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.schemas import CORRUPT

# Options for strict parsing; maxStringLen lifts the reader's default cap so
# very large legacy bodies do not silently parse to NULL.
STRICT = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT,
    "maxStringLen": "2000000000",
}

_WRAPPED = T.StructType([T.StructField("v", T.StringType()), T.StructField(CORRUPT, T.StringType())])


def parse(col: Column | str, schema: T.DataType) -> Column:
    """``from_json`` with strict options.  Malformed text, text that goes on after
    its first value and text other than an object give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    wrapper = F.from_json(F.concat(F.lit('{"v":['), c, F.lit("]}")), _list_of(schema), STRICT)["v"]
    # The parsed list is bound to a lambda's variable, so that testing it does not parse the text again.
    only = F.transform(F.array(wrapper), lambda v: F.when(F.size(v) == 1, F.get(v, F.lit(0))))
    return F.get(only, F.lit(0))


def _list_of(schema: T.DataType | str) -> T.StructType:
    element = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return T.StructType([T.StructField("v", T.ArrayType(element))])


def _wrapped(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), _WRAPPED, STRICT)


def is_valid_json(col: Column | str) -> Column:
    """True when the text is exactly one JSON value (surrounding whitespace
    allowed); NULL for NULL input."""
    c = F.col(col) if isinstance(col, str) else col
    elements = F.from_json(F.concat(F.lit("["), c, F.lit("]")), T.ArrayType(T.StringType()), STRICT)
    return F.when(c.isNotNull(), _wrapped(c)[CORRUPT].isNull() & F.coalesce(F.size(elements) == 1, F.lit(False)))


def first_token(col: Column | str) -> Column:
    """The first character after JSON whitespace, '' for blank text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"(?s)^[ \t\n\r]*(.)", 1)


def is_json_object(col: Column | str) -> Column:
    """True when the text is one valid JSON object; false for other valid or
    malformed text; NULL for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), (first_token(c) == "{") & is_valid_json(c))


def unwrap_string(col: Column | str) -> Column:
    """Decode one layer of a JSON string literal; NULL when the text is not a
    valid JSON value.  A non-string value comes back as its compact JSON text."""
    return _wrapped(col)["v"]


def has_error_key(col: Column | str) -> Column:
    """True when the text is an object with a key ``error`` or ``error2``, whatever its value."""
    return F.coalesce(F.arrays_overlap(F.json_object_keys(col), F.array(F.lit("error"), F.lit("error2"))), F.lit(False))
