"""Typed rows to keyed JSON records, the wire form of every index and log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewstream.functions.columns import col

# Null fields are written as JSON null, not left out.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_value(fields: Mapping[str, str | Column] | Sequence[str]) -> Column:
    """JSON object text with exactly ``fields`` (wire name -> column)."""
    if not isinstance(fields, Mapping):
        fields = {f: f for f in fields}
    return F.to_json(F.struct(*[col(c).alias(name) for name, c in fields.items()]), JSON_OPTIONS)


def encode_json(df: DataFrame, key: str | Column,
                fields: Mapping[str, str | Column] | Sequence[str]) -> DataFrame:
    """Keyed records: ``key`` and ``value``, the JSON text of ``fields``."""
    return df.select(col(key).cast("string").alias("key"), json_value(fields).alias("value"))
