"""Strictly typed access to JSON documents through Spark's VARIANT type.

A text is parsed once.  ``schema_of_variant`` on one field then tells an absent
key (NULL) from an explicit null ('VOID') and from a value of the wrong JSON
type, which ``from_json`` cannot do because it coerces numbers to strings and
strings to numbers.

Parsed documents are held inside a one-element wrapper (see ``parse``), so
their fields are read below the root path ``DOC``; elements taken out of a
document (such as page items) are plain values read below ``ITEM``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOC = "$[0]"
ITEM = "$"

# A JSON string placed after the parsed text; it cannot be confused with data.
_END = "\u0000end-of-value\u0000"
_END_JSON = '"\\u0000end-of-value\\u0000"'


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(text: str | Column) -> Column:
    """The wrapped VARIANT of a text holding exactly one JSON value; NULL otherwise.

    ``try_parse_json`` stops after the first complete value and ignores the
    rest, so ``{"a":1}{"b":2}`` or ``{"a":1}]`` would pass.  The text is parsed
    as ``[text, END]`` instead: it is one value exactly when the second element
    is the END marker and there is no third, since trailing content either
    breaks the parse or pushes the marker out of place.  The value itself sits
    at ``DOC`` and is read in place, never copied out.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit("," + _END_JSON + "]")))
    single = ((F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END))
              & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(F.coalesce(single, F.lit(False)), wrapped)


def field(v: str | Column, key: str, root: str = ITEM) -> Column:
    """The VARIANT value of a top-level key; SQL NULL when absent."""
    return F.try_variant_get(_c(v), f"{root}.{key}", "variant")


def kind(v: str | Column, key: str, root: str = ITEM) -> Column:
    """JSON type of a key: NULL when absent, 'VOID' for null, else e.g. 'BIGINT'."""
    return F.schema_of_variant(field(v, key, root))


def get(v: str | Column, key: str, type_: str, root: str = ITEM) -> Column:
    """A key's value cast to ``type_`` (no type check; see the typed getters)."""
    return F.try_variant_get(_c(v), f"{root}.{key}", type_)


def as_object_keys(v: str | Column, root: str = ITEM) -> Column:
    """Top-level keys of a JSON object, in byte order; NULL when not an object."""
    return F.array_sort(F.map_keys(F.try_variant_get(_c(v), root, "map<string,variant>")))


def is_object(v: str | Column, root: str = ITEM) -> Column:
    return F.coalesce(F.try_variant_get(_c(v), root, "map<string,variant>").isNotNull(), F.lit(False))


def is_integer(k: Column) -> Column:
    """A whole number that fits 64 bits; larger integers parse as DECIMAL."""
    return k == F.lit("BIGINT")


def is_string(k: Column) -> Column:
    return k == F.lit("STRING")


def is_string_list(k: Column) -> Column:
    """A list whose elements are strings or nulls (an empty list types as ARRAY<VOID>)."""
    return k.isin("ARRAY<STRING>", "ARRAY<VOID>")


def get_long(v: str | Column, key: str, root: str = ITEM) -> Column:
    return F.when(is_integer(kind(v, key, root)), get(v, key, "bigint", root))


def get_string(v: str | Column, key: str, root: str = ITEM) -> Column:
    return F.when(is_string(kind(v, key, root)), get(v, key, "string", root))


def get_string_list(v: str | Column, key: str, root: str = ITEM) -> Column:
    return F.when(is_string_list(kind(v, key, root)), get(v, key, "array<string>", root))


def get_boolean(v: str | Column, key: str, root: str = ITEM) -> Column:
    return F.when(kind(v, key, root) == F.lit("BOOLEAN"), get(v, key, "boolean", root))
