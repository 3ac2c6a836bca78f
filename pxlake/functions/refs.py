"""FHIR reference text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def blank_to_null(c: Column) -> Column:
    """Stripped text, NULL when empty."""
    s = strip_ws(c)
    return F.when(F.length(s) > 0, s)


def relative_reference(resource_type: str, value: Column) -> Column:
    """'Type/value' unless the value is empty, has a '/', or is a urn:uuid or http URL."""
    keep = (value.contains("/") | value.startswith("urn:uuid:") | value.startswith("http"))
    return (F.when(value.isNull() | (value == ""), F.lit(None).cast("string"))
            .when(keep, value)
            .otherwise(F.concat(F.lit(resource_type + "/"), value)))


def canonical_url(ref: Column) -> Column:
    """Canonical URL without a '|version' suffix."""
    return F.regexp_replace(ref, r"\|.*$", "")


def split_reference(ref: Column):
    """(type, id) of a 'Type/id' reference; NULLs for other forms."""
    pattern = r"^([A-Za-z]+)/([^/|]+)$"
    ok = ref.rlike(pattern)
    return (F.when(ok, F.regexp_extract(ref, pattern, 1)),
            F.when(ok, F.regexp_extract(ref, pattern, 2)))
