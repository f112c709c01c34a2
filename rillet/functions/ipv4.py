"""IPv4 text and 32-bit numbers, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.text import control_trim

_DOTTED = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_number(ip: Column | str, trim: bool = True) -> Column:
    """Unsigned 32-bit number (bigint) of dotted text ``a.b.c.d``.

    Null unless the (trimmed) text is exactly four decimal numbers 0 to 255.
    """
    text = F.col(ip) if isinstance(ip, str) else ip
    if trim:
        text = control_trim(text)
    octets = [F.regexp_extract(text, _DOTTED, i) for i in range(1, 5)]
    parts = [F.when(o != "", o.cast("bigint")) for o in octets]
    number = (parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3])
    in_range = parts[0].between(0, 255) & parts[1].between(0, 255) & parts[2].between(0, 255) & parts[3].between(0, 255)
    return F.when(text.rlike(_DOTTED) & in_range, number)


def to_signed32(number: Column) -> Column:
    """An unsigned 32-bit number as a signed int (two's complement)."""
    return F.when(number >= 2147483648, number - 4294967296).otherwise(number).cast("int")


def number_to_ipv4(number: Column) -> Column:
    """Dotted text of a 32-bit number, signed or unsigned (negatives read as unsigned)."""
    unsigned = F.pmod(number.cast("bigint"), F.lit(4294967296))
    return F.concat_ws(
        ".",
        F.shiftright(unsigned, 24).bitwiseAND(255).cast("string"),
        F.shiftright(unsigned, 16).bitwiseAND(255).cast("string"),
        F.shiftright(unsigned, 8).bitwiseAND(255).cast("string"),
        unsigned.bitwiseAND(255).cast("string"))
