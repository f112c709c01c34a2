"""Keyed aggregates with exact money arithmetic.

Money is summed as ``decimal(38,10)`` and returned as double, so a total does
not depend on the order in which partial sums meet; the same input always
gives the same bits, on one core or a thousand.  Amounts that change in this
type (not finite, huge, or with more decimals) are added as doubles beside it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.ordered import Scan, keyed_prefix
from rillet.operators.sizing import broadcast_if_small
from rillet.session import ship_package

EXACT = "decimal(38,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _changed(value: str) -> str:
    return f"({value} IS NOT NULL AND NOT (CAST(try_cast({value} AS {EXACT}) AS DOUBLE) <=> CAST({value} AS DOUBLE)))"


def exact(value: Column | str) -> Column:
    """The amount as ``EXACT``, for running sums; an amount that it can't hold to nine digits is an error."""
    held = _col(value).try_cast(EXACT)
    problem = F.concat(F.lit("no exact running sum with the amount "), _col(value).cast("string"))
    off = F.abs(held.cast("double") - _col(value)) > F.abs(_col(value)) * 1e-9
    return F.when(_col(value).isNotNull() & (held.isNull() | off), F.raise_error(problem).cast(EXACT)).otherwise(held)


def exact_sum_sql(value: str) -> str:
    """SQL text of ``exact_sum``, for queries over views."""
    held = f"CAST(SUM(CASE WHEN NOT {_changed(value)} THEN try_cast({value} AS {EXACT}) END) AS DOUBLE)"
    rest = f"SUM(CASE WHEN {_changed(value)} THEN CAST({value} AS DOUBLE) END)"
    return f"CASE WHEN {rest} IS NULL THEN {held} ELSE coalesce({held}, 0D) + {rest} END"


def exact_mean(value: str) -> Column:
    """Mean of non-null values: the exact sum as double divided by their count (null when none)."""
    return exact_sum(value) / F.count(value)


def exact_sum(value: str) -> Column:
    """Sum of non-null values of a column (null when none), computed exactly and returned as double."""
    return F.expr(exact_sum_sql(f"`{value}`"))


def keyed_sum(df: DataFrame, keys: list[str], value: str, seq: str,
              carry: list[str]) -> DataFrame:
    """Sum per key; ``carry`` columns come from the key's first row in ``seq`` order.

    ``first_seq`` is that first row's seq.  ``min_by`` keeps this a one-pass
    partial/final aggregate, so hot keys are combined before the shuffle.
    """
    first = F.min_by(F.struct(*[F.col(c) for c in carry]), F.col(seq))
    out = df.groupBy(*keys).agg(exact_sum(value).alias("total"), F.min(seq).alias("first_seq"),
                                first.alias("_first"))
    return out.select(*keys, "total", "first_seq", *[F.col(f"_first.{c}").alias(c) for c in carry])


def keyed_count(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def keyed_reduce(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Fold each key's non-null values with addition (null if all are null), as bigint."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(name))


def running_sums(df: DataFrame, keys: list[str], value: str, seq: str, before: DataFrame | None = None) -> DataFrame:
    """Add ``run`` and ``n`` to rows with a non-null value: exact sum and count of the key's values so far.

    ``before`` may hold the sums of earlier rows, as ``keys, run, n``.
    """
    kept = df.filter(F.col(value).isNotNull())
    scanned = keyed_prefix(kept, keys, seq, [Scan("run", "sum", exact(value)), Scan("n", "count", F.lit(1))])
    return scanned if before is None else add_before(scanned, before, keys)


def key_sums(df: DataFrame, keys: list[str], value: str, before: DataFrame) -> DataFrame:
    """``keys, run, n`` after all rows of ``df``, for the keys in it."""
    sums = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.sum(exact(value)).alias("run"), F.count(F.lit(1)).alias("n"))
    return add_before(sums, before, keys)


def add_before(rows: DataFrame, before: DataFrame, keys: list[str]) -> DataFrame:
    """Add each key's earlier ``run`` and ``n`` to those of ``rows``; a null key is one group."""
    earlier = before.select(F.struct(*keys).alias("_key"), F.col("run").alias("_run"), F.col("n").alias("_n"))
    joined = rows.withColumn("_key", F.struct(*keys)).join(broadcast_if_small(earlier), "_key", "left")
    return joined.withColumns({"run": (F.col("run") + F.coalesce("_run", F.lit(0))).cast(EXACT),
                               "n": F.col("n") + F.coalesce("_n", F.lit(0))}).drop("_key", "_run", "_n")


def running_total(df: DataFrame, keys: list[str], value: str, seq: str, name: str = "total",
                  before: DataFrame | None = None) -> DataFrame:
    """Each row with the total of its key's values up to and including it (``seq`` order).

    Rows with a null value are skipped.  ``before`` is as for ``running_sums``.
    """
    return running_sums(df, keys, value, seq, before).withColumn(name, F.col("run").cast("double")).drop("run", "n")


def aggregate_changelog(df: DataFrame, keys: list[str], value: str, seq: str, adds_only: bool = False,
                        name: str = "total", before: DataFrame | None = None) -> DataFrame:
    """The retract-and-add stream of running totals per key.

    The first row of a key adds its value; every later row retracts the
    previous total and adds the new one, both stamped with that row's seq.
    ``before`` is as for ``running_sums``: its keys have had their first row.
    """
    scanned = running_sums(df, keys, value, seq, before)
    previous = (F.col("run") - exact(value)).cast("double")
    changes = F.array(
        F.struct(F.lit(False).alias("is_add"), previous.alias(name), (F.col("n") > 1).alias("_emit")),
        F.struct(F.lit(True).alias("is_add"), F.col("run").cast("double").alias(name), F.lit(True).alias("_emit")))
    out = scanned.select(seq, *keys, F.inline(changes)).filter("_emit").drop("_emit")
    if adds_only:
        out = out.filter("is_add")
    return out.select(seq, "is_add", *keys, name)


def ordered_fold(df: DataFrame, keys: list[str], value: str, seq: str, function: Callable, name: str,
                 width: int = 10_000) -> DataFrame:
    """Fold each key's non-null values in ``seq`` order with any associative ``function(left, right)``.

    A task folds at most ``width`` neighbouring values of a key; the results are
    folded in the same way until one is left, so neither the partitioning nor a
    hot key matters, even to a function that depends on the order.  Rows need
    different ``seq`` values within a key; a null key is one group, and a key
    without values gives no row.
    """
    ship_package(df.sparkSession)
    kept = df.filter(F.col(value).isNotNull()).select(F.struct(*keys).alias("_of"), F.col(seq), F.col(value).alias(name))
    parts = keyed_prefix(kept, ["_of"], seq, [Scan("_at", "count", F.lit(1))]).select(
        "_of", (F.col("_at") - 1).alias("_at"), name)
    longest = parts.agg(F.max("_at")).first()[0] or 0

    def fold(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_at")
        out = rows[["_of", "_at", name]].iloc[:1].copy()
        out["_at"] //= width
        out[name] = [reduce(function, rows[name].tolist())]
        return out

    while True:
        parts = parts.groupBy("_of", F.floor(F.col("_at") / width).alias("_block")).applyInPandas(fold, parts.schema)
        longest //= width
        if longest == 0:
            return parts.select(*(F.col(f"_of.{k}").alias(k) for k in keys), name)


def count_window_avg(df: DataFrame, keys: list[str], value: str, seq: str, n: int = 3) -> DataFrame:
    """Mean of every ``n`` consecutive values of a key (``seq`` order); an incomplete tail emits nothing."""
    kept = df.filter(F.col(value).isNotNull())
    numbered = keyed_prefix(kept, keys, seq, [Scan("_rn", "count", F.lit(1))])
    grouped = numbered.withColumn("group_no", F.floor((F.col("_rn") - 1) / n).cast("bigint") + 1)
    out = grouped.groupBy(*keys, "group_no").agg(
        exact_mean(value).alias("avg"),
        F.max(seq).alias("last_seq"), F.count(F.lit(1)).alias("_size"))
    return out.filter(F.col("_size") == n).select(*keys, "group_no", "avg", "last_seq")


def last_non_null(df: DataFrame, keys: list[str], order_key: str, seq: str,
                  columns: list[str], sep: str = ",") -> DataFrame:
    """Merge partial rows per key into one string of each column's latest non-null value.

    Rows are taken in ``seq`` order and rows with a null order key are skipped.
    A row counts only if its order key (compared as text) is at or above the
    highest seen so far for its key; a counted row overwrites only its non-null
    columns.  A column never filled reads ``null``.  The string ends with ``sep``.
    """
    kept = df.filter(F.col(order_key).isNotNull())
    scanned = keyed_prefix(kept, keys, seq, [Scan("_hi", "max", F.col(order_key).cast("string"))],
                           inclusive=False)
    counted = scanned.filter(F.col("_hi").isNull() | (F.col(order_key).cast("string") >= F.col("_hi")))
    latest = [F.max_by(F.col(c).cast("string"), F.when(F.col(c).isNotNull(), F.col(seq))).alias(c)
              for c in columns]
    merged = counted.groupBy(*keys).agg(*latest)
    parts = []
    for c in columns:
        parts += [F.coalesce(F.col(c), F.lit("null")), F.lit(sep)]
    return merged.select(*keys, F.concat(*parts).alias("merged"))
