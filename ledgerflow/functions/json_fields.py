"""Typed access to fields of flat JSON change documents.

Documents are parsed once into Spark's ``VARIANT`` type; fields are then read
with ``variant_get``.  A missing key or a JSON null gives null; a value that
cannot be cast to the requested type raises, so bad data is never silently
typed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_document(text: Column | str) -> Column:
    """Parse JSON text into a variant value."""
    return F.parse_json(F.col(text) if isinstance(text, str) else text)


def field(doc: Column, name: str, type_: str = "string") -> Column:
    """Top-level field ``name`` of a parsed document cast to ``type_``."""
    return F.variant_get(doc, f"$.{name}", type_)


def flag(doc: Column, name: str) -> Column:
    """A boolean flag that may arrive as JSON true/false, as the strings
    'true'/'false', or not at all; missing or null reads as false."""
    return F.coalesce(F.variant_get(doc, f"$.{name}", "boolean"), F.lit(False))
