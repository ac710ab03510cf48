"""Strict checks of JSON record values, as built-in Spark expressions.

A value is parsed once into a VARIANT; its top-level field names and the JSON
type of each field are read from the variant, so the checks need no Python
on the executors. The first failing check gives the reason:

- ``malformed``: not exactly one JSON object (after surrounding white space);
- ``unknown_field``: a field outside the topic's schema;
- ``bad_type``: a field of the wrong JSON type, or time text that is not an
  ISO-8601 date-time with ``Z`` or a numeric offset.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRING = "string"
INTEGER = "integer"
TIME = "time"

# Field kinds of each topic's value.
TOPIC_SCHEMAS: dict[str, dict[str, str]] = {
    "product-views": {"product": STRING, "user": STRING, "time": TIME},
    "products": {"id": STRING, "name": STRING, "category": STRING},
    "users": {"id": STRING, "name": STRING, "country": STRING, "city": STRING, "age": INTEGER},
}

ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"

MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
BAD_TYPE = "bad_type"


def stripped(value: Column) -> Column:
    """The value without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def guarded(text: Column) -> Column:
    """VARIANT of an array of the JSON text and its own checksum.

    The parser ignores what follows a complete value. Inside an array it can't:
    anything after the text's first value makes the array invalid or moves the
    checksum from its place.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text.cast("binary")), F.lit('"]')))


def only_value(array: Column, text: Column) -> Column:
    """The single JSON value of ``text`` from its ``guarded`` array, or null if there is more or less than one."""
    checksum = F.try_variant_get(array, "$[1]", "string")
    return F.when(checksum == F.md5(text.cast("binary")), F.try_variant_get(array, "$[0]", "variant"))


def parsed(value: Column) -> Column:
    """VARIANT of the value, or null when it is not exactly one JSON value."""
    text = stripped(value)
    return only_value(guarded(text), text)


def field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def json_type(v: Column, name: str) -> Column:
    """JSON type name of a field ('STRING', 'BIGINT', 'VOID' for JSON null, ...);
    null if the field is absent."""
    return F.schema_of_variant(field(v, name))


def time_text(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "string")


def parse_time(text: Column) -> Column:
    """UTC instant of ISO-8601 text with a zone, null when it is not one. Seconds may be left out."""
    full = F.regexp_replace(text, r"(T\d{2}:\d{2})(Z|[+-])", "$1:00$2")
    return F.when(text.rlike(ISO_DATE_TIME), full.try_cast("timestamp"))


def _bad_field(v: Column, name: str, kind: str) -> Column:
    t = json_type(v, name)
    absent_or_null = t.isNull() | F.is_variant_null(field(v, name))
    if kind == STRING:
        return ~absent_or_null & (t != F.lit("STRING"))
    if kind == INTEGER:
        as_int = F.try_variant_get(v, f"$.{name}", "int")
        return ~absent_or_null & ((t != F.lit("BIGINT")) | as_int.isNull())
    if kind == TIME:
        return ~absent_or_null & ((t != F.lit("STRING")) | parse_time(time_text(v, name)).isNull())
    raise ValueError(kind)


def with_parsed(df: DataFrame, value: str = "record_value") -> DataFrame:
    """Add ``_txt`` (the value without surrounding white space) and ``_v`` (its
    VARIANT), parsed once per row.

    The parse is produced by a one-element ``explode``: the optimizer cannot
    push a filter on the checks below a generator, so a filter such as
    ``reason IS NULL`` reads the parsed column instead of parsing the text
    again for every reference to it.
    """
    stripped_df = df.withColumn("_txt", stripped(F.col(value)))
    guarded_df = stripped_df.select("*", F.explode(F.array(guarded(F.col("_txt")))).alias("_guarded"))
    return guarded_df.withColumn("_v", only_value(F.col("_guarded"), F.col("_txt"))).drop("_guarded")


def failure_reason(value: Column, schema: Mapping[str, str],
                   text: Column | None = None, v: Column | None = None) -> Column:
    """First failing check of a non-null value against ``schema``, or null.
    ``text`` and ``v`` are the stripped text and its VARIANT when already computed."""
    text = stripped(value) if text is None else text
    v = only_value(guarded(text), text) if v is None else v
    is_object = (v.isNotNull() & text.startswith("{") & text.endswith("}")
                 & F.schema_of_variant(v).startswith("OBJECT"))
    keys = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
    allowed = F.array(*[F.lit(name) for name in schema])
    unknown = F.size(F.array_except(keys, allowed)) > F.lit(0)
    bad = F.lit(False)
    for name, kind in schema.items():
        bad = bad | _bad_field(v, name, kind)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(~is_object, F.lit(MALFORMED))
            .when(unknown, F.lit(UNKNOWN_FIELD))
            .when(bad, F.lit(BAD_TYPE)))


def topic_failure_reason(topic: Column, value: Column, text: Column | None = None,
                         v: Column | None = None) -> Column:
    """``failure_reason`` with the schema chosen by the record's topic."""
    out = F.lit(None).cast("string")
    for name, schema in TOPIC_SCHEMAS.items():
        out = F.when(topic == F.lit(name), failure_reason(value, schema, text, v)).otherwise(out)
    return out


def string_field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "string")


def int_field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "int")
