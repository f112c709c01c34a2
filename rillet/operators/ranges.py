"""Address-range lookup as an equi-join on /16 blocks.

A plain ``between`` join has no equality key, so Spark would run it as a nested
loop.  Each range is instead listed once per /16 block it touches and joined to
the facts on the block number, then filtered with ``between``.  Ranges do not
overlap, so the listed rows number at most ``ranges + 65,536`` whatever the
range widths: the dimension side stays bounded and can be broadcast after a
size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.ipv4 import ipv4_to_number
from rillet.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def range_blocks(ranges: DataFrame, start: str = "start_ip", end: str = "end_ip",
                 payload: tuple[str, ...] = ("province", "city")) -> DataFrame:
    """Ranges as ``_block, _lo, _hi, *payload``, one row per /16 block touched."""
    lo = ipv4_to_number(start, trim=False)
    hi = ipv4_to_number(end, trim=False)
    return (ranges.select(lo.alias("_lo"), hi.alias("_hi"), *payload)
            .filter("_lo is not null and _hi is not null and _lo <= _hi")
            .withColumn("_block", F.explode(F.sequence(F.shiftright("_lo", 16), F.shiftright("_hi", 16)))))


def ip_range_enrich(facts: DataFrame, ranges: DataFrame, ip: str = "ip",
                    payload: tuple[str, ...] = ("province", "city"),
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add the payload columns of the range containing each fact's address.

    The address is trimmed and must be four decimal octets 0 to 255; an invalid,
    missing or unmatched address gets nulls.  Fact columns with the payload's
    names are replaced.
    """
    blocks = broadcast_if_small(range_blocks(ranges, payload=payload), max_broadcast_rows)
    keyed = facts.drop(*[p for p in payload if p in facts.columns]).withColumn("_ipn", ipv4_to_number(ip))
    keyed = keyed.withColumn("_ipb", F.shiftright("_ipn", 16))
    joined = keyed.join(
        blocks,
        (keyed["_ipb"] == blocks["_block"]) & keyed["_ipn"].between(blocks["_lo"], blocks["_hi"]),
        "left")
    return joined.drop("_ipn", "_ipb", "_block", "_lo", "_hi")
