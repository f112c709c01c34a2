"""Text splitting and cleaning with the semantics event producers expect.

Producers of these feeds split lines the way a JVM ``String.split`` does:
trailing empty tokens are dropped, an empty line is one empty token, and inner
empty tokens stay.  Their ``trim`` strips every character at or below U+0020,
tabs included.  Spark's own ``split`` keeps trailing empties and its ``trim``
strips spaces only, so the helpers here restate the producer rules as plain
Column expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators used by the tokenizer: comma, full-width comma (U+FF0C) and the
# six ASCII whitespace characters (space, tab, LF, VT, FF, CR).
TOKEN_SEPARATORS = "[,， \t\n\u000b\f\r]"
# Runs of ASCII whitespace, for whitespace word splitting.
ASCII_WHITESPACE_RUN = "[ \t\n\u000b\f\r]+"
# Characters at or below U+0020 at either end of a string.
_EDGE_CONTROL = "^[\u0000- ]+|[\u0000- ]+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def control_trim(text: Column | str) -> Column:
    """Strip leading and trailing characters with code point U+0020 or below."""
    return F.regexp_replace(_col(text), _EDGE_CONTROL, "")


def drop_trailing_empty(tokens: Column, source: Column) -> Column:
    """Remove trailing empty strings from a split result; an empty source keeps one empty token."""
    flags = F.reverse(F.transform(tokens, lambda t: t != F.lit("")))
    from_end = F.array_position(flags, True)  # 1-based from the end, 0 when all tokens are empty
    kept = F.when(from_end == 0, F.array().cast("array<string>")).otherwise(
        F.slice(tokens, F.lit(1), (F.size(tokens) - from_end + 1).cast("int")))
    return F.when(source == F.lit(""), F.array(F.lit(""))).otherwise(kept)


def split_tokens(text: Column | str, pattern: str = ",") -> Column:
    """Split on a regular expression with trailing empty tokens removed (JVM split rules)."""
    text = _col(text)
    return drop_trailing_empty(F.split(text, pattern, -1), text)


def split_literal(text: Column | str, sep: str) -> Column:
    """``split_tokens`` on a literal separator such as ``,`` or ``|``."""
    return split_tokens(text, re.escape(sep))


def whitespace_words(text: Column | str) -> Column:
    """Non-empty words separated by runs of ASCII whitespace; commas stay inside words."""
    parts = F.split(_col(text), ASCII_WHITESPACE_RUN, -1)
    return F.filter(parts, lambda t: t != F.lit(""))
