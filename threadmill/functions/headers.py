"""Message headers: nullable arrays of `(key, value)` that may contain duplicate keys or null values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill import schemas


def get_header(name: str) -> Column:
    """Return the value of the last header with key `name` as a string, or null if absent."""
    matching = F.filter("headers", lambda entry: entry["key"] == name)
    return F.try_element_at(matching, F.lit(-1))["value"].cast("string")


def make_headers(**values: Column) -> Column:
    """Build a header array with one entry per non-null value."""
    entries = [
        F.when(
            value.isNotNull(),
            F.struct(F.lit(name), value.cast("string").cast("binary")),
        )
        for name, value in values.items()
    ]
    typed_entries = [entry.cast(schemas.HEADER_SCHEMA) for entry in entries]
    return F.array_compact(
        F.array(*typed_entries).cast(f"array<{schemas.HEADER_SCHEMA}>")
    )


def add_headers(**values: Column) -> Column:
    """Append new headers to a message's existing headers."""
    return F.concat(F.coalesce("headers", make_headers()), make_headers(**values))
