"""Strict JSON parsing and typed field access over Spark variants.

Every payload is parsed once into a ``VARIANT``; fields are then read from the
binary variant without re-parsing. All helpers return ``Column`` expressions,
so they stay inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A private-use code point closes the wrapper array in ``strict_json_object``.
# Spark's JSON readers stop at the end of the first value and ignore trailing
# text, so the text is parsed as ``[text,"<marker>"]``: the marker can only be
# the second element when the parser consumed the whole text as one value.
_END_MARKER = "\ue000"

# JSON white space is exactly space, tab, line feed and carriage return.
_LEADING_OBJECT = r"^[ \t\n\r]*\{"

NUMBER_KINDS = ("BIGINT", "DOUBLE", "FLOAT")


def strict_json_object(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON object, else NULL.

    Rejected: malformed JSON, bare ``NaN`` or ``Infinity``, duplicate keys at
    any depth, any value that is not an object, and trailing text. White space
    around the object is allowed.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]')))
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARKER)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(whole & text.rlike(_LEADING_OBJECT), F.try_variant_get(wrapped, "$[0]", "variant"))


def materialize(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, each computed exactly once per row.

    The values come out of a generator (``inline`` of a one-row array), and
    the optimizer neither pushes filters below a generator's outputs nor
    inlines them into later expressions. Without this, a filter on a value
    derived from a parsed document is rewritten in terms of the parse and
    evaluates it once per reference.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def parse_object(df: DataFrame, text: Column, name: str = "doc") -> DataFrame:
    """Add ``name``: the variant of ``text`` when it is exactly one JSON object, else NULL; parsed once per row."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]')))
    step = materialize(df, _wrapped=wrapped, _object=text.rlike(_LEADING_OBJECT))
    w = F.col("_wrapped")
    whole = (F.try_variant_get(w, "$[1]", "string") == F.lit(_END_MARKER)) & F.try_variant_get(
        w, "$[2]", "variant"
    ).isNull()
    doc = F.when(whole & F.col("_object"), F.try_variant_get(w, "$[0]", "variant"))
    return step.withColumn(name, doc).drop("_wrapped", "_object")


def utf8_text(data: Column) -> Column:
    """Binary column decoded as UTF-8 text; NULL when the bytes are not valid UTF-8."""
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def field(doc: Column, path: str) -> Column:
    """Variant at ``path``; SQL NULL when absent, a variant null for JSON ``null``."""
    return F.try_variant_get(doc, path, "variant")


def kind(value: Column) -> Column:
    """JSON type name of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    return kind(value).startswith("OBJECT")


def is_number(value: Column) -> Column:
    k = kind(value)
    return k.isin(*NUMBER_KINDS) | k.startswith("DECIMAL")


def as_string(value: Column) -> Column:
    """The string held by a variant; NULL for any other JSON type."""
    return F.when(kind(value) == "STRING", F.variant_get(value, "$", "string"))


def as_double(value: Column) -> Column:
    """A JSON number as DOUBLE (integers and decimals included); NULL for other types."""
    return F.when(is_number(value), F.variant_get(value, "$", "double"))


def as_long(value: Column) -> Column:
    """A JSON integer that fits a BIGINT; NULL for fractions, exponents and other types."""
    return F.when(kind(value) == "BIGINT", F.variant_get(value, "$", "bigint"))


def as_variant_array(value: Column) -> Column:
    """``ARRAY<VARIANT>`` when the variant is a JSON array, else NULL."""
    return F.try_variant_get(value, "$", "array<variant>")
