"""Metric columns: numeric text, gauge fields and time-series points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: A decimal number as text, with or without padding; ``90d`` and ``0x1p3``, which a cast would take, are none.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def finite_number(text: Column) -> Column:
    """Text read as a double; null unless it is a finite decimal number."""
    v = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def map_number(m: Column, key: str | Column) -> Column:
    """A map entry read as a finite number (null when absent or not numeric)."""
    k = F.lit(key) if isinstance(key, str) else key
    return finite_number(F.try_element_at(m, k))


def point_line(name: Column, tags: Column, fields: Column, ts_ms: Column) -> Column:
    """A time-series point as text: ``name,k=v,... f=v,... ms``.

    Tags and fields are written in key order; field values that read as a
    finite number are written as given, others in double quotes.
    """
    tag_part = F.array_join(F.transform(F.array_sort(F.map_entries(tags)),
                                        lambda e: F.concat(F.lit(","), e["key"], F.lit("="),
                                                           F.coalesce(e["value"], F.lit("")))), "")
    field_part = F.array_join(F.transform(
        F.array_sort(F.map_entries(fields)),
        lambda e: F.concat(e["key"], F.lit("="),
                           F.when(finite_number(e["value"]).isNotNull(), e["value"])
                           .otherwise(F.concat(F.lit('"'), F.coalesce(e["value"], F.lit("")), F.lit('"'))))), ",")
    return F.concat(name, tag_part, F.lit(" "), field_part, F.lit(" "), ts_ms.cast("string"))
