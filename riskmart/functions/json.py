"""Typed reads from JSON text stored in a column.

A document is parsed once into a VARIANT (``try_parse_json``: malformed text gives NULL) and
each feature is read by path.  A feature only takes a value of its own JSON kind: a number
feature ignores a JSON string that happens to hold digits, a flag ignores anything but a JSON
boolean.  Paths are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_KINDS = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


def parse(c) -> Column:
    return F.try_parse_json(F.col(c) if isinstance(c, str) else c)


def _leaf(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "variant")


def _kind(doc: Column, path: str) -> Column:
    return F.schema_of_variant(_leaf(doc, path))


def number(doc: Column, path: str, dtype: str = "decimal(38,0)") -> Column:
    """A JSON number at ``path`` as ``dtype``; to decimal(38,0) it rounds half away from zero."""
    return F.when(_kind(doc, path).rlike(_NUMBER_KINDS), F.try_variant_get(doc, path, dtype))


def double(doc: Column, path: str) -> Column:
    return number(doc, path, "double")


def string(doc: Column, path: str) -> Column:
    return F.when(_kind(doc, path) == "STRING", F.try_variant_get(doc, path, "string"))


def boolean(doc: Column, path: str) -> Column:
    return F.when(_kind(doc, path) == "BOOLEAN", F.try_variant_get(doc, path, "boolean"))


def iso_date(doc: Column, path: str) -> Column:
    from riskmart.functions.parsing import read_date

    return read_date(string(doc, path))


def is_json_container(c) -> Column:
    """True when the text parses as a JSON object or array."""
    v = parse(c)
    return v.isNotNull() & F.schema_of_variant(v).rlike(r"^(OBJECT|ARRAY)")
