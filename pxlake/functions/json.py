"""JSON access on VARIANT columns.

Bodies are parsed once with ``try_parse_json`` and read with
``try_variant_get``; a path that is absent, or of a type that cannot be
converted, yields NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column | str) -> Column:
    """VARIANT of a JSON text, NULL when the text is not one valid JSON value.

    Spark's parser stops after the first value.  The text is therefore parsed as the
    first element of an array with a marker behind it; with more text around the value
    the array is invalid or the marker is not second.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(',"#end"]')))
    alone = F.transform(F.array(listed), lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "string") == "#end") & F.try_variant_get(v, "$[2]", "variant").isNull(), F.try_variant_get(v, "$[0]", "variant")))
    return F.get(alone, F.lit(0))


def parsed_once(text: Column | str) -> Column:
    """Generator column with the VARIANT of ``text``, one output row per input row.

    Use it in a ``select``.  Because the value leaves through an explode,
    predicates on it (written ones, or ones the optimizer infers from later
    joins) are evaluated on the parsed value above this step instead of
    being pushed below it, where each would parse the text again.
    """
    return F.explode(F.array(parse(text)))


def get_str(v: Column, path: str) -> Column:
    """Text at ``path``: strings as is, other scalars and objects as JSON text."""
    return F.try_variant_get(v, path, "string")


def get_var(v: Column, path: str) -> Column:
    """VARIANT at ``path``; non-NULL also when the key holds JSON null."""
    return F.try_variant_get(v, path, "variant")


def get_arr(v: Column, path: str) -> Column:
    """``array<variant>`` at ``path``; NULL when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def has_key(v: Column, path: str) -> Column:
    """True when the key exists, even when it holds JSON null."""
    return get_var(v, path).isNotNull()


def json_type(v: Column, path: str | None = None) -> Column:
    """Type name of the JSON value, e.g. STRING, BIGINT, DECIMAL(3,1), OBJECT<..>, VOID.

    NULL when the key is absent.
    """
    value = v if path is None else get_var(v, path)
    return F.when(value.isNotNull(), F.schema_of_variant(value))


def is_object_value(v: Column, path: str | None = None) -> Column:
    """True when the value (at ``path``) is a JSON object, else False.

    Casting to an empty struct looks at the top level only, where a type
    name (``json_type``) describes the whole value, which for a large object
    costs far more.
    """
    return F.try_variant_get(v, path or "$", "struct<>").isNotNull()


def is_string(t: Column) -> Column:
    return t == F.lit("STRING")


def is_integer(t: Column) -> Column:
    return t == F.lit("BIGINT")


def is_number(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def is_boolean(t: Column) -> Column:
    return t == F.lit("BOOLEAN")


def is_object(t: Column) -> Column:
    return t.startswith("OBJECT")


def is_array(t: Column) -> Column:
    return t.startswith("ARRAY")


def first_match(arr: Column, pred) -> Column:
    """First element of ``arr`` satisfying ``pred``; NULL when none or no array."""
    return F.get(F.filter(arr, pred), 0)


def to_json_text(v: Column) -> Column:
    return F.to_json(v)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
