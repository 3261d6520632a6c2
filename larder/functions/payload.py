"""Fields of the semi-structured event payload.

The payload is JSON text. It is parsed once into a VARIANT with
``try_parse_json`` (bad JSON gives NULL) and fields are read by exact,
case-sensitive key. A field that is a JSON number yields its digits as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fields_text(payload: Column, keys: list[str]) -> Column:
    """Struct of the named top-level fields as text, read in one streaming pass.

    Cheaper than building a VARIANT when only a few scalar fields are needed.
    A field holding a number or a nested value yields its JSON text; bad JSON,
    a non-object payload or a missing key gives NULL.
    """
    schema = ", ".join(f"`{k}` string" for k in keys)
    return F.from_json(payload, schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def parse(payload: Column) -> Column:
    return F.try_parse_json(payload)


def is_object(v: Column) -> Column:
    """True when the parsed payload is a JSON object (NULL-safe: false otherwise)."""
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def field_text(v: Column, key: str) -> Column:
    """Field as text, NULL when absent or when the payload is not an object.

    A key path never matches inside an array or a scalar, so no separate
    object test is needed here.
    """
    return F.try_variant_get(v, f"$.{key}", "string")


def field_is_string(v: Column, key: str) -> Column:
    """True when the field is present and holds a JSON string."""
    kind = F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))
    return F.coalesce(is_object(v) & (kind == "STRING"), F.lit(False))


def normalise_event(name: Column) -> Column:
    """Event name lower-cased and trimmed of outer spaces."""
    return F.lower(F.trim(name))


def is_view(event: Column, name: str = "view_recipe") -> Column:
    """``event ILIKE name``: any one character may stand for ``_``."""
    return F.coalesce(event.ilike(name), F.lit(False))


def is_search(event: Column, name: str = "search") -> Column:
    return F.coalesce(F.lower(event) == name.lower(), F.lit(False))
