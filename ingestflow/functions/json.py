"""JSON column expressions: bytes to text, strict object checks, typed and variant decoding.

Rules shared by every job:

* A binary value is text only when it is valid UTF-8; anything else decodes to NULL.
* A text is "one JSON object" when it starts with ``{`` (after JSON white space), parses, and nothing but
  white space follows the closing brace. Spark's parsers stop after the first value, so the last rule is
  checked by wrapping the text in ``[...]`` and asking for an array of exactly one element.
* A repeated key takes its last value (``from_json`` does this natively; the variant parser needs
  :func:`ingestflow.session.use_last_duplicate_json_key`).
* A JSON number read as a string gives its decimal text: ``40210`` becomes ``'40210'``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"

# Strict parsing: JSON as written in RFC 8259, no single quotes, no NaN, no leading zeros.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}


def utf8_text(value: Column) -> Column:
    """``value`` (binary) as a string when it is valid UTF-8, else NULL."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def starts_like_object(text: Column) -> Column:
    return text.rlike(r"\A[ \t\n\r]*\{")


def single_json_value(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value and nothing else but white space."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def string_schema(fields: Sequence[str]) -> StructType:
    return StructType([StructField(f, StringType()) for f in fields])


def fields_parser(text: Column, fields: Sequence[str]) -> Column:
    """``from_json`` of ``text`` against the named string fields plus a corrupt-record marker."""
    schema = StructType(string_schema(fields).fields + [StructField(CORRUPT, StringType())])
    return F.from_json(text, schema, STRICT_JSON_OPTIONS)


def parsed_is_object(text: Column, parsed: Column, single: Column) -> Column:
    """Whether ``text`` is one strict JSON object, from its ``fields_parser`` result and ``single_json_value``."""
    ok = text.isNotNull() & starts_like_object(text) & parsed.isNotNull() & parsed[CORRUPT].isNull() & single
    return F.coalesce(ok, F.lit(False))


def object_fields(text: Column, fields: Sequence[str]) -> tuple[Column, Column]:
    """Decode ``text`` as one strict JSON object with the named string fields.

    Returns ``(is_object, fields_struct)``. ``fields_struct`` holds every field by exact name; absent and
    JSON null both give NULL, numbers give their decimal text, nested values their JSON text. When
    ``is_object`` is false the struct is NULL. Use it inside one projection, where Spark computes the
    shared parse once; :func:`ingestflow.operators.messages.decode_json` stages it for reuse.
    """
    parsed = fields_parser(text, fields)
    ok = parsed_is_object(text, parsed, single_json_value(text))
    return ok, F.when(ok, F.struct(*[parsed[f].alias(f) for f in fields]))


def object_variant(text: Column) -> Column:
    """``text`` parsed to a VARIANT when it is one strict JSON object, else NULL (a failed parse is NULL).

    Objects with a repeated key parse only with :func:`ingestflow.session.use_last_duplicate_json_key`.
    """
    return F.when(starts_like_object(text) & single_json_value(text), F.try_parse_json(text))


def variant_path(path: str) -> str:
    """A dotted field path (``name.first``) as a variant path (``$.name.first``)."""
    return "$" + "".join(f"['{p}']" if not p.isidentifier() else f".{p}" for p in path.split("."))


def has_path(v: Column, path: str) -> Column:
    """True when every key on ``path`` exists and every parent is an object; a JSON null leaf counts."""
    return F.try_variant_get(v, variant_path(path), "variant").isNotNull()


def path_text(v: Column, path: str) -> Column:
    """The leaf at ``path`` as text: strings as is, numbers as decimal text, JSON null as NULL."""
    return F.try_variant_get(v, variant_path(path), "string")


def object_keys(text: Column) -> Column:
    """Distinct top-level keys of a JSON object text, escapes decoded."""
    return F.array_distinct(F.json_object_keys(text))
