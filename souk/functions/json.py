"""JSON helpers: a text is parsed once into a map of VARIANT values, which fields are then read from.

Spark's readers stop at the end of the first value and, as set by default, take
single quotes and NaN. Here a text counts only if all of it is one JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column, values: str = "variant") -> Column:
    """Fields of a JSON object by name, NULL for any other text; of fields with one name the first is read.

    The text is read as a field with another one after it, which is only reached if nothing is left over.
    """
    wrapped = F.from_json(F.concat(F.lit('{"object":'), text, F.lit(',"after":"all"}')), f"object map<string,{values}>, after string",
                          {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.try_element_at(F.filter(F.array(wrapped), lambda read: read["after"] == "all"), F.lit(1))["object"]


def is_object(v: Column) -> Column:
    """True when the text was a JSON object; false (never NULL) otherwise."""
    return v.isNotNull()


def field(v: Column, name: str, dtype: str = "string") -> Column:
    """Field ``name`` cast to ``dtype``; NULL when missing or not castable."""
    return F.try_variant_get(v[name], "$", dtype)


def field_is_string(v: Column, name: str) -> Column:
    """True when field ``name`` holds a JSON string."""
    return F.coalesce(F.schema_of_variant(v[name]) == "STRING", F.lit(False))
