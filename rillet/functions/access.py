"""Binding app-access JSON records to typed columns.

Each ``app_access`` record holds one JSON object.  Its fields are bound as
variants, which keep their JSON type, so a field of an unexpected type is null
and never spoils the rest of the record.  ``nu`` accepts a number or quoted
digits (anything else is 0) and ``time`` is epoch milliseconds.  A record counts
as parsed only when its bytes are valid UTF-8 and hold exactly one JSON object;
everything else (cut off, ``{broken``, empty, ``null``, arrays, text after the
object, single quotes, bad bytes) is marked not ok.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.sizing import spread_if_narrow
from rillet.sources.kafka import strict_utf8

# Top-level fields of an access event, in the order producers write them.
ACCESS_FIELDS = ["device", "deviceType", "os", "event", "net", "channel", "uid",
                 "nu", "nu2", "ip", "time", "version", "province", "city", "product"]

# Stands behind the record while it is parsed: it is found only if nothing in the record hides it.
END = "_end_of_record"

ACCESS_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField(name, T.VariantType()) for name in ACCESS_FIELDS] + [T.StructField(END, T.BooleanType())]))

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def bind_access(value: Column) -> Column:
    """The bytes as a list: the record's object, then the end mark; see ``_is_object``."""
    text = F.concat(F.lit("["), strict_utf8(value), F.lit(f',{{"{END}":true}}]'))
    return F.from_json(text, ACCESS_SCHEMA, _JSON_OPTIONS)


def _is_object(bound: Column) -> Column:
    whole = (F.size(bound) == 2) & F.get(bound, 0).isNotNull() & F.get(bound, 1)[END]
    return F.coalesce(whole, F.lit(False))


def _text(field: Column) -> Column:
    """A JSON string's text; null for every other type."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def _whole_number(field: Column, kind: str) -> Column:
    """A JSON number without a fraction, however it is written; null for every other value."""
    number = F.when(F.schema_of_variant(field) != "STRING", F.try_variant_get(field, "$", "string").try_cast("decimal(38,10)"))
    return F.when(number == F.floor(number), number.try_cast(kind))


def _lenient_int(field: Column) -> Column:
    """Integer from a JSON number or quoted digits; missing, null or non-numeric give 0."""
    return F.coalesce(F.try_variant_get(field, "$", "string").try_cast("int"), _whole_number(field, "int"), F.lit(0))


def access_columns(event: Column, ok: Column, fields: list[str]) -> list[Column]:
    """Typed columns for the requested fields; null on records that did not parse.

    ``nu`` and ``nu2`` become int (lenient), ``time`` bigint, ``product`` a
    ``category, name`` struct, everything else text as given.
    """
    cols = []
    for name in fields:
        field = event[name]
        if name in ("nu", "nu2"):
            col = _lenient_int(field)
        elif name == "time":
            col = _whole_number(field, "bigint")
        elif name == "product":
            col = F.struct(*[_text(F.try_variant_get(field, f"$.{part}", "variant")).alias(part)
                             for part in ("category", "name")])
        else:
            col = _text(field)
        cols.append(F.when(ok, col).alias(name))
    return cols


def parse_access(records: DataFrame, fields: list[str], keep: list[str] | None = None,
                 value: str = "value") -> DataFrame:
    """Add ``ok`` and the requested typed access fields to raw records.

    ``keep`` lists record columns to carry along (default: topic, partition, offset).
    """
    keep = ["topic", "partition", "offset"] if keep is None else keep
    records = spread_if_narrow(records, ["partition", "offset"])
    # A one-element explode keeps the parse in one place: filters on the bound
    # fields cannot be pushed below it, so each record is parsed exactly once.
    bound = records.select(*keep, F.explode(F.array(bind_access(F.col(value)))).alias("_ev"))
    ok = _is_object(F.col("_ev"))
    typed = dict(zip(fields, access_columns(F.get("_ev", 0), ok, fields)))
    if "time" in typed:
        # Range checks name the time several times, and each would convert it again.
        # Filters on other fields still move below this step.
        bound = bound.select(*keep, "_ev", F.explode(F.array(typed["time"])).alias("_time"))
        typed["time"] = F.col("_time").alias("time")
    return bound.select(*keep, ok.alias("ok"), *typed.values())


def parsed_access(records: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """Only the records that parsed, with typed fields."""
    return parse_access(records, fields, keep).filter("ok").drop("ok")
