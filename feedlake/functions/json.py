"""Classification of raw JSON text, done with Spark's VARIANT parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_END = "end of payload"


def whole_json(payload: Column) -> Column:
    """The payload as a variant if the whole text is one complete JSON value, else null.

    The parser stops after the first value, so the text is read again as the first
    element of an array whose second element has to follow right after it. An object
    that repeats a key is ambiguous and counts as malformed.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{_END}"]')))
    parts = F.try_variant_get(framed, "$", "array<variant>")
    ends = (F.size(parts) == 2) & (F.try_variant_get(framed, "$[1]", "string") == _END)
    return F.when(ends, F.try_parse_json(payload))


def json_kind(payload: Column) -> Column:
    """The kind of a JSON text: ``empty``, ``malformed``, ``null``, ``object``,
    ``array`` or ``scalar``. White space around the value is allowed; the whole text
    has to be one complete JSON value."""
    parsed = whole_json(payload)
    schema = F.schema_of_variant(parsed)
    return (
        F.when(payload.isNull() | (F.trim(payload) == ""), "empty")
        .when(parsed.isNull(), "malformed")
        .when(F.is_variant_null(parsed), "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("scalar")
    )


def payload_status(payload: Column, expected_root: Column) -> Column:
    """Usability of a landed payload given the root kind its feed expects
    (``object`` or ``array``): ``empty``, ``malformed``, ``null_document``,
    ``wrong_root`` or ``ok``, the first that applies."""
    kind = json_kind(payload)
    return (
        F.when(payload == "", "empty")
        .when(kind.isin("empty", "malformed"), "malformed")
        .when(kind == "null", "null_document")
        .when(kind != expected_root, "wrong_root")
        .otherwise("ok")
    )


_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _kind(v: str, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def text_field(v: str, path: str) -> Column:
    """The JSON string at ``path`` of variant column ``v``; absent, null or a value
    of another kind gives null."""
    return F.when(_kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def number_field(v: str, path: str) -> Column:
    """The JSON number at ``path`` as double; absent, null or a non-number gives null."""
    kind = _kind(v, path)
    numeric = kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, path, "double"))


def integral_field(v: str, path: str) -> Column:
    """The JSON integer at ``path`` as bigint; absent, null, fractional, too large or
    a non-number gives null."""
    kind = _kind(v, path)
    integral = kind.isin(*_INTEGER_KINDS) | kind.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(integral, F.try_variant_get(v, path, "bigint"))
