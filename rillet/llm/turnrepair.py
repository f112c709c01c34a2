"""Repair the order of roles in conversations at the lowest cost.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Four edits lead there: keep a turn (K), give
it another role (R), delete it (D), or insert an empty turn (I).  Blank and
repeated turns must go; keeping a turn whose text breaks off costs extra.

Turns are aligned with each target, a role string of that grammar, by
Wagner-Fischer tables.  A cheap alignment found first bounds the rest: targets
whose length alone costs more are left out, and so are the cells of a table too
far from its diagonal (Ukkonen's band).  Of equally cheap alignments the one
whose edits spell the ASCII-least string wins.

Long conversations are aligned in blocks of ``BLOCK`` turns, once for each role
that may stand before a block, and the cheapest chain of blocks is kept while
the turns go by.  The result is that of one table over the whole conversation,
because an insertion between blocks always belongs to the later one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.common import stored
from rillet.session import ship_package

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLOCK = 32
SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
#: The role that follows each one; "" stands for the start of a conversation.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
#: Insertions that complete a conversation after its last turn.
ENDING = {"": "", "s": "II", "u": "I", "a": ""}
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
AUDIT_SCHEMA = "conv_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string"
TURN_SCHEMA = "conv_id long, position long, role string, text string, edit string"


def _far(diagonal: int) -> int:
    """The least that it costs to leave the main diagonal by so many steps."""
    return INSERT * diagonal if diagonal > 0 else -DELETE * diagonal


def align(turns: str, target: str, limit: float) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way from ``turns`` to ``target``, None if it costs over ``limit``.

    A turn is the first letter of its role, in upper case if its text breaks
    off, or ``-`` if it must be deleted.  The last edit never is an insertion.
    """
    n, m = len(turns), len(target)
    band = [d for d in range(-n, m + 1) if _far(d) + _far(m - n - d) <= limit]
    if not band:
        return None
    low, high, inf = band[0], band[-1], float("inf")
    rows = [{} for _ in range(n)] + [{m: 0}]
    for i in range(n - 1, -1, -1):
        turn, row, below = turns[i], rows[i], rows[i + 1]
        extra = TRUNCATED if turn.isupper() else 0
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            best = DELETE + below.get(j, inf)
            if j < m:
                if target[j] != "s":
                    best = min(best, INSERT + row.get(j + 1, inf))
                best = min(best, _take(turn, target[j]) + extra + below.get(j + 1, inf))
            row[j] = best
    cost = rows[0].get(0, inf)
    if cost > limit:
        return None
    i = j = 0
    edits = []
    while i < n:
        left, below = rows[i][j], rows[i + 1]
        if left == DELETE + below.get(j, inf):
            edits.append("D")
            i += 1
        elif target[j] != "s" and left == INSERT + rows[i].get(j + 1, inf):
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return cost, "".join(edits)


def _take(turn: str, role: str) -> float:
    if turn == "-":
        return float("inf")
    return 0 if turn.lower() == role else REROLE if role != "s" else float("inf")


@lru_cache(maxsize=50_000)
def align_block(turns: str, before: str, last: bool) -> dict[str, tuple[int, str]]:
    """Cheapest cost and edits of a block that follows role ``before``, by the role that it ends with.

    The ``last`` block of a conversation is completed by insertions, and only its best result is kept.
    """
    n, best = len(turns), {}
    targets = []
    for lead in ("", "s") if before == "" else ("",):
        role = NEXT[before]
        cycle = role + NEXT[role]
        for length in range(DELETE * n // INSERT + 2 * n + 3):
            target = lead + (cycle * (length // 2 + 1))[:length]
            targets.append((_far(len(target) - n), target))
    for least, target in sorted(targets):
        role = target[-1:] or before
        ending, key = (ENDING[role], "") if last else ("", role)
        limit = best[key][0] if key in best else float("inf")
        rest = INSERT * len(ending)
        if least + rest > limit:
            continue
        found = align(turns, target, limit - rest)
        if found:
            found = (found[0] + rest, found[1] + ending)
            best[key] = min(best[key], found) if key in best else found
    return best


class Chain:
    """The cheapest edits of one conversation so far, for each role that it may end with."""

    def __init__(self):
        self.turns: list[str] = []
        # Role: cost, place among the edit strings in ASCII order, and those strings as linked parts.
        self.paths = {"": (0, 0, None)}

    def take(self, turn: str) -> None:
        if len(self.turns) == BLOCK:
            self._extend(False)
        self.turns.append(turn)

    def _extend(self, last: bool) -> None:
        found: dict[str, tuple] = {}
        for before, (cost, place, parts) in self.paths.items():
            for role, (more, edits) in align_block("".join(self.turns), before, last).items():
                # No edit string begins with another one, so the earlier parts decide unless they are the same.
                path = (cost + more, place, edits, parts)
                if role not in found or path[:3] < found[role][:3]:
                    found[role] = path
        order = sorted(found, key=lambda role: found[role][1:3])
        self.paths = {role: (found[role][0], order.index(role), (found[role][3], found[role][2])) for role in order}
        self.turns = []

    def finish(self) -> tuple[int, str]:
        self._extend(True)
        (cost, _, parts), = self.paths.values()
        edits = []
        while parts:
            parts, part = parts
            edits.append(part)
        return cost, "".join(reversed(edits))


def turn_fault(conversation: str = "conv_id", turn: str = "turn") -> Column:
    """The first fault of each turn: ``blank``, ``duplicate`` of an earlier one, ``truncated``, or null."""
    same = Window.partitionBy(conversation, "role", "digest").orderBy(turn)
    text = F.rtrim("text", F.lit(SPACE))
    return (F.when(text == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
            .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))


def _turns(rows: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    return rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                       F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                       F.sha2(text, 256).alias("digest"))


def audit_conversations(rows: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    ``rows`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns
    are read by number (null first), then role, then the text's checksum.  A null
    role or text is one space.  Rows with equal numbers are turns of their own,
    and rows without a conversation id form one conversation.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the least and
    the largest; how many turns are ``blank``, ``duplicate`` or ``truncated``, each
    counted for its first fault; ``illegal``, neighbours whose roles may not
    follow one another; and the repair's ``cost`` and ``audit``, a letter per edit.

    A task reads its conversations turn by turn, without their texts, and keeps
    one letter per edit.
    """
    ship_package(rows.sparkSession)
    found = _turns(rows).select("conv_id", "turn", "role", "digest", turn_fault().alias("fault"))
    ordered = (found.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
               .select("conv_id", "turn", F.left("role", F.lit(1)).alias("role"), "fault"))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, chain = None, None
        for batch in batches:
            out = []
            for key, turn, role, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "fault"))):
                if chain is None or key != conv:
                    if chain is not None:
                        out.append(_summary(conv, counts, turns, chain))
                    conv, chain, counts, turns, before = key, Chain(), dict.fromkeys(COUNTS, 0), [None, None, 0], None
                if fault:
                    counts[fault] += 1
                counts["illegal"] += before is not None and before + role not in ("su", "ua", "au")
                before = role
                if turn is not None and turn != turns[1]:
                    turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
                letter = role if role in ("s", "u", "a") else "x"
                chain.take("-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
            yield _audits(out)
        if chain is not None:
            yield _audits([_summary(conv, counts, turns, chain)])

    return ordered.mapInArrow(audit, AUDIT_SCHEMA)


def _summary(conv: int | None, counts: dict, turns: list, chain: Chain) -> tuple:
    first, last, distinct = turns
    counts["gaps"] = last - first + 1 - distinct if distinct else 0
    counts["cost"], edits = chain.finish()
    return (conv, *counts.values(), edits)


def _audits(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * (len(COUNTS) + 2)
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.string())],
        names=["conv_id", *COUNTS, "audit"])


def apply_audits(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, position`` from 0, ``role, text`` and the ``edit`` that made each.

    ``audits`` comes from :func:`audit_conversations` for the same rows.  A
    conversation's turns stand together and in order, in one partition.
    """
    ship_package(rows.sparkSession)
    turns = _turns(rows).withColumn("audit", F.lit(None).cast("string"))
    both = turns.unionByName(audits.select("conv_id", "audit"), allowMissingColumns=True)
    # The edits come before the turns: only they have no role.
    ordered = (both.repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("role").isNotNull(), "turn", "role", "digest")
               .select("conv_id", "role", "text", "audit"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, position, last = "", 0, 0, ""
        for batch in batches:
            out = []
            for conv, role, text, audit in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                if role is None:
                    edits, at, position, last = audit, 0, 0, ""
                else:
                    edit, at = edits[at], at + 1
                    if edit != "D":
                        last = role[:1] if edit == "K" else NEXT[last]
                        out.append((conv, position, role if edit == "K" else ROLES[last], text, edit))
                        position += 1
                while edits[at:at + 1] == "I":
                    last, at = NEXT[last], at + 1
                    out.append((conv, position, ROLES[last], "", "I"))
                    position += 1
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))],
                names=["conv_id", "position", "role", "text", "edit"])

    return ordered.mapInArrow(repair, TURN_SCHEMA)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum per conversation of turns that come in order."""
    conv, state = None, None

    def result(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                           pa.array([r[1] for r in rows], pa.string())],
                                          names=["conv_id", "repaired_sha256"])

    for batch in batches:
        out = []
        for key, position, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "position", "role", "text"))):
            if position == 0:
                if state:
                    out.append((conv, state.hexdigest()))
                conv, state = key, hashlib.sha256()
            state.update(f"{'' if position == 0 else chr(10)}{role}:{text}".encode())
        yield result(out)
    if state:
        yield result([(conv, state.hexdigest())])


def describe_repairs(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Audit, repair and describe conversations: the audit's columns and ``repaired_sha256``.

    The checksum covers the repaired turns as ``role:text``, joined by line ends.
    ``conversations`` may name ids (``conv_id``) to report even if they have no
    turns; such a conversation has no faults, no edits and an empty text.
    """
    audits = stored(audit_conversations(rows), "turn-audits")
    parts = audits.unionByName(apply_audits(rows, audits).mapInArrow(_digest, "conv_id long, repaired_sha256 string"),
                               allowMissingColumns=True)
    if conversations is not None:
        parts = parts.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")),
                                  allowMissingColumns=True)
    empty = {**dict.fromkeys(COUNTS, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return parts.groupBy("conv_id").agg(*(F.coalesce(F.max(c), F.lit(v)).cast("string" if isinstance(v, str) else "long")
                                          .alias(c) for c, v in empty.items()))
