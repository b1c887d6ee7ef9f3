"""Guarded readers over parsed JSON documents (VARIANT columns).

Spark's variant casts coerce: the number 1 reads as the string "1" and the
string "true" as a boolean.  The readers here read a field only when its JSON
kind is the expected one and return null otherwise, so a value is never
coerced.  JSON null and a missing path both read as absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# schema_of_variant names of JSON integers.
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def with_parsed(df: DataFrame, body: str = "body", name: str = "doc") -> DataFrame:
    """Add the body parsed to VARIANT, null when it is missing or not valid JSON.

    Spark's parser stops after the first value and ignores what follows. The
    body is therefore read as the first of two array elements: with further text
    after its value, the array doesn't end with the second one. The parse has its own
    projection, so that each body is parsed once.
    """
    end = F.concat(F.lit("end:"), F.length(body).cast("string"))
    pair = df.withColumn("_pair", F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(',"'), end, F.lit('"]'))))
    whole = (F.try_variant_get("_pair", "$[1]", "string") == end) & F.try_variant_get("_pair", "$[2]", "variant").isNull()
    return pair.withColumn(name, F.when(whole, F.try_variant_get("_pair", "$[0]", "variant"))).drop("_pair")


def at(doc: Column, path: str) -> Column:
    """The sub-document at ``path`` as VARIANT, null when the path is absent."""
    return F.try_variant_get(doc, path, "variant")


def kind(value: Column) -> Column:
    """Spark's name of a scalar variant's kind (STRING, BIGINT, BOOLEAN, VOID...)."""
    return F.schema_of_variant(value)


def is_string(doc: Column, path: str = "$") -> Column:
    return F.coalesce(kind(at(doc, path)) == "STRING", F.lit(False))


def string_at(doc: Column, path: str = "$") -> Column:
    """The field when it is a JSON string, else null."""
    value = at(doc, path)
    return F.when(kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def int_at(doc: Column, path: str = "$") -> Column:
    """The field when it is a JSON integer, else null."""
    value = at(doc, path)
    return F.when(kind(value).isin(*INTEGER_KINDS),
                  F.try_variant_get(value, "$", "bigint"))


def is_int(doc: Column, path: str = "$") -> Column:
    return F.coalesce(kind(at(doc, path)).isin(*INTEGER_KINDS), F.lit(False))


def bool_at(doc: Column, path: str = "$") -> Column:
    """The field when it is a JSON boolean, else null."""
    value = at(doc, path)
    return F.when(kind(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def is_bool(doc: Column, path: str = "$") -> Column:
    return F.coalesce(kind(at(doc, path)) == "BOOLEAN", F.lit(False))


def array_at(doc: Column, path: str = "$") -> Column:
    """The field's elements when it is a JSON array, else null."""
    return F.try_variant_get(doc, path, "array<variant>")


def is_array(doc: Column, path: str = "$") -> Column:
    return array_at(doc, path).isNotNull()


def is_object(doc: Column, path: str = "$") -> Column:
    """True when the field is a JSON object, even ``{}``.

    Casting to a one-field struct succeeds only for objects and does not
    materialise the object's members, so it is a cheap guard.
    """
    return F.try_variant_get(doc, path, "struct<__probe:variant>").isNotNull()


def map_at(doc: Column, path: str = "$") -> Column:
    """The field's members as map<string, variant> when it is an object."""
    return F.try_variant_get(doc, path, "map<string,variant>")


def is_absent(doc: Column, path: str = "$") -> Column:
    """True when the path is missing or holds JSON null."""
    value = at(doc, path)
    return value.isNull() | F.coalesce(F.is_variant_null(value), F.lit(False))


def optional_ok(doc: Column, path: str, present_ok: Column) -> Column:
    """A defaulted field is acceptable when absent, JSON null, or of its kind."""
    return is_absent(doc, path) | present_ok


def string_or(doc: Column, path: str, default: str) -> Column:
    return F.coalesce(string_at(doc, path), F.lit(default))


def json_text(doc: Column) -> Column:
    """Serialise a VARIANT back to JSON text."""
    return F.to_json(doc)


def json_kind(doc: Column, body: Column) -> Column:
    """Kind of a parsed JSON document: object, array, string, number, boolean or null.

    Decided from the first non-blank character of the text that parsed, so
    large documents are not walked.
    """
    first = F.regexp_extract(body, r"^[ \t\r\n]*(.)", 1)
    return (F.when(doc.isNull(), F.lit(None).cast("string"))
            .when(first == "{", F.lit("object"))
            .when(first == "[", F.lit("array"))
            .when(first == '"', F.lit("string"))
            .when(first.isin("t", "f"), F.lit("boolean"))
            .when(first == "n", F.lit("null"))
            .otherwise(F.lit("number")))


def is_json_object_text(doc: Column, body: Column) -> Column:
    """Body parsed and its top level is an object."""
    return F.coalesce(json_kind(doc, body) == "object", F.lit(False))


def all_strings(values: Column) -> Column:
    """True when every element of an array<variant> is a JSON string."""
    return F.forall(values, lambda x: F.coalesce(kind(x) == "STRING", F.lit(False)))


def strings_of(values: Column) -> Column:
    """array<variant> of JSON strings as array<string>."""
    return F.transform(values, lambda x: F.try_variant_get(x, "$", "string"))


def to_variant(value: Column) -> Column:
    """Wrap a scalar, array or struct column as a VARIANT value."""
    return F.try_variant_get(F.to_variant_object(F.array(value)), "$[0]", "variant")


def with_doc(df, body_col: str = "body"):
    """Add ``doc`` (the parsed body, VARIANT) and ``parsed`` (the body is a
    JSON object).

    The body is parsed in its own projection and every later field reads the
    ``doc`` column.  Spark does not inline a costly expression that is
    referenced many times, so each body is parsed exactly once, even when
    fields are read inside conditional branches.
    """
    parsed = with_parsed(df, body_col)
    return parsed.withColumn("parsed", F.coalesce(is_object(F.col("doc")), F.lit(False)))
