"""Per-key scans in arrival order that stay parallel when one key is hot.

Running totals, row numbers, "latest value so far" and watermarks are prefix
scans over a key's rows in ``seq`` order.  A plain window partitioned by key
would send every row of a hot key (say a third of the table) to one task.  Here
the scan is split in two levels:

1. rows are cut into ``seq`` blocks of fixed width; because ``seq`` is unique
   a block holds at most ``width`` rows, whatever the key distribution;
2. each (key, block) is reduced to one summary row; a window over those small
   summaries gives every block the aggregate of the key's earlier blocks;
3. a window over (key, block) - bounded in size - scans rows inside a block,
   and the earlier-blocks aggregate is joined back on (key, block).

Step 3's window and the join share the (key, block) partitioning, so the fact
rows are shuffled once.  Keys are carried as one struct column so that a null
key is an ordinary group and joins on it are null-safe.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default width of a seq block: at most this many rows are scanned by one window task.
DEFAULT_BLOCK_WIDTH = 1 << 20
# Bound on the number of blocks for global (unkeyed) scans; their summary is broadcast.
MAX_GLOBAL_BLOCKS = 100_000

KEY = "_key"
BLOCK = "_blk"


@dataclass(frozen=True)
class Scan:
    """One prefix aggregate: ``how`` is sum, count, max or min over ``value``."""

    name: str
    how: str
    value: Column


def key_struct(keys: list[str]) -> Column:
    """All key columns as one non-null struct; ``lit(0)`` when there are no keys."""
    return F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("all"))


def seq_block(seq: str, width: int) -> Column:
    return F.floor(F.col(seq) / F.lit(width)).cast("bigint")


def _agg(how: str, value: Column) -> Column:
    return {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[how](value)


def _combine(how: str, before: Column, inside: Column) -> Column:
    if how in ("sum", "count"):
        return F.when(before.isNull() & inside.isNull(), F.lit(None)).otherwise(
            F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0)))
    if how == "max":
        return F.greatest(before, inside)
    return F.least(before, inside)


def keyed_prefix(df: DataFrame, keys: list[str], seq: str, scans: list[Scan],
                 inclusive: bool = True, width: int = DEFAULT_BLOCK_WIDTH,
                 order: list[Column] | None = None) -> DataFrame:
    """Add one column per scan: the aggregate over the key's rows up to this row.

    Rows are ordered by ``seq`` (then by ``order`` columns, if given, for ties).
    With ``inclusive=False`` the row itself is left out (null before a key's
    first row).
    """
    return blocked_prefix(df, keys, [F.col(seq)] + list(order or []), seq_block(seq, width),
                          scans, inclusive)


def blocked_prefix(df: DataFrame, keys: list[str], order: list[Column], block: Column | None,
                   scans: list[Scan], inclusive: bool = True) -> DataFrame:
    """``keyed_prefix`` with any block column that never decreases along ``order``.

    ``block`` bounds how many rows one window task scans: a seq range, or a
    time bucket for data ordered by event time.  With ``block=None`` the frame
    already carries ``_key`` and ``_blk`` columns (see ``with_key_block``) and
    its partitioning on them is reused, so the rows are not shuffled again.
    """
    rows = df if block is None else df.withColumn(KEY, key_struct(keys)).withColumn(BLOCK, block)
    summaries = rows.groupBy(KEY, BLOCK).agg(
        *[_agg(s.how, s.value).alias(f"_blk_{s.name}") for s in scans])
    earlier = Window.partitionBy(KEY).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    summaries = summaries.select(
        KEY, BLOCK,
        *[(F.sum if s.how in ("sum", "count") else F.max if s.how == "max" else F.min)(
            f"_blk_{s.name}").over(earlier).alias(f"_before_{s.name}") for s in scans])
    end = 0 if inclusive else -1
    inside = Window.partitionBy(KEY, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    scanned = rows.select("*", *[_agg(s.how, s.value).over(inside).alias(f"_in_{s.name}") for s in scans])
    joined = scanned.join(summaries, [KEY, BLOCK], "left")
    return joined.select(
        *df.columns,
        *[_combine(s.how, F.col(f"_before_{s.name}"), F.col(f"_in_{s.name}")).alias(s.name) for s in scans])


def with_key_block(df: DataFrame, keys: list[str], block: Column) -> DataFrame:
    """Add ``_key`` and ``_blk`` and hash-partition the rows on them once.

    Later ``keyed_lags`` / ``blocked_prefix`` calls with ``block=None`` (and
    any aggregate grouped by a superset of these columns) reuse this
    partitioning instead of shuffling the rows again.
    """
    return df.withColumn(KEY, key_struct(keys)).withColumn(BLOCK, block).repartition(KEY, BLOCK)


def keyed_lags(df: DataFrame, keys: list[str], order: list[Column], block: Column | None,
               row: Column, depth: int, prefix: str = "_lag") -> DataFrame:
    """Add ``<prefix>1 .. <prefix><depth>``: the ``row`` struct of the 1st..depth-th previous row of the key.

    Inside a block an ordinary ``lag`` answers; the first rows of a block read
    the tail of the key's earlier blocks.  Each block contributes at most
    ``depth`` tail rows to a small summary, and a window over the previous
    ``depth`` non-empty blocks of the key gathers them, so no task ever sees
    more than one block of raw rows.
    """
    reuse = block is None
    rows = df if reuse else df.withColumn(KEY, key_struct(keys)).withColumn(BLOCK, block)
    rows = rows.withColumn("_row", row)
    in_block = Window.partitionBy(KEY, BLOCK).orderBy(*order)
    backwards = Window.partitionBy(KEY, BLOCK).orderBy(*[o.desc() for o in order])
    rows = rows.withColumn("_pos", F.row_number().over(in_block)).withColumn(
        "_rpos", F.row_number().over(backwards))
    tails = (rows.filter(F.col("_rpos") <= depth)
             .groupBy(KEY, BLOCK)
             .agg(F.sort_array(F.collect_list(F.struct(F.col("_rpos").alias("r"), F.col("_row").alias("v"))),
                               asc=False).alias("_tail")))
    tails = tails.select(KEY, BLOCK, F.transform("_tail", lambda x: x["v"]).alias("_tail"))
    earlier = Window.partitionBy(KEY).orderBy(BLOCK).rowsBetween(-depth, -1)
    tails = tails.select(KEY, BLOCK, F.flatten(F.collect_list("_tail").over(earlier)).alias("_prev"))
    joined = rows.join(tails, [KEY, BLOCK], "left")
    out = joined
    for j in range(1, depth + 1):
        from_prev = F.element_at(F.col("_prev"), (F.size("_prev") - (F.lit(j) - F.col("_pos"))).cast("int"))
        picked = F.when(F.col("_pos") > j, F.lag("_row", j).over(in_block)).when(
            F.size("_prev") - (F.lit(j) - F.col("_pos")) >= 1, from_prev)
        out = out.withColumn(f"{prefix}{j}", picked)
    out = out.drop("_row", "_pos", "_rpos", "_prev")
    return out if reuse else out.drop(KEY, BLOCK)


def global_width(df: DataFrame, seq: str, max_blocks: int = MAX_GLOBAL_BLOCKS,
                 min_width: int = 1024) -> int:
    """A block width giving at most ``max_blocks`` blocks over the table's seq range."""
    bounds = df.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return min_width
    span = int(bounds["hi"]) - int(bounds["lo"]) + 1
    return max(min_width, -(-span // max_blocks))


def global_prefix_max(df: DataFrame, seq: str, value: str, out: str,
                      max_blocks: int = MAX_GLOBAL_BLOCKS) -> DataFrame:
    """Add ``out`` = max of ``value`` over all rows with a lower ``seq`` (any key); null at the first.

    The block summary has at most ``max_blocks`` rows (the width adapts to the
    seq range), so it is scanned in one small task and broadcast back.
    """
    width = global_width(df, seq, max_blocks)
    rows = df.withColumn(BLOCK, seq_block(seq, width))
    summaries = rows.groupBy(BLOCK).agg(F.max(value).alias("_blk_max"))
    earlier = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    summaries = summaries.select(BLOCK, F.max("_blk_max").over(earlier).alias("_before"))
    inside = Window.partitionBy(BLOCK).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("_in", F.max(value).over(inside))
    joined = scanned.join(F.broadcast(summaries), BLOCK, "left")
    return joined.select(*df.columns, F.greatest("_before", "_in").alias(out))


def keyed_last_before(df: DataFrame, keys: list[str], seq: str, tie: str, candidate: Column,
                      out: str, width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Add ``out`` = the greatest ``candidate`` (a struct led by seq) among the key's rows up to this one.

    Rows are ordered by (seq, tie); the row itself is included.  With
    ``candidate`` null on rows that must not be picked, this is an as-of lookup.
    """
    return keyed_prefix(df.withColumn("_cand", candidate), keys, seq,
                        [Scan(out, "max", F.col("_cand"))], inclusive=True, width=width,
                        order=[F.col(tie)]).drop("_cand")
