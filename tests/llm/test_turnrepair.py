"""Conversation repair against a search over all edits; the turns are made up for these tests."""

import hashlib
import itertools
import random
from functools import lru_cache

import pytest

from rillet.llm import turnrepair
from rillet.llm.turnrepair import Chain, apply_audits, audit_conversations, describe_repairs

FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Least cost and edit string over every sequence of edits."""

    @lru_cache(maxsize=None)
    def rest(i, last, inserted):
        found = []
        if i == len(turns):
            if last in ("", "a"):
                found.append((0, ""))
        else:
            turn = turns[i]
            found.append(after(2, "D", rest(i + 1, last, 0)))
            if turn != "-":
                extra = 5 if turn.isupper() else 0
                role = turn.lower()
                if role == FOLLOWS[last] or (role == "s" and last == ""):
                    found.append(after(extra, "K", rest(i + 1, role, 0)))
                found.append(after(1 + extra, "R", rest(i + 1, FOLLOWS[last], 0)))
        if inserted < 3:
            found.append(after(5, "I", rest(i, FOLLOWS[last], inserted + 1)))
        return min(found) if found else (10 ** 9, "")

    return rest(0, "", 0)


def after(cost, edit, rest):
    return cost + rest[0], edit + rest[1]


def repaired(turns):
    chain = Chain()
    for turn in turns:
        chain.take(turn)
    return chain.finish()


def test_every_short_conversation_gets_the_cheapest_least_edits():
    for n in range(1, 5):
        for turns in itertools.product("suaxSUA-", repeat=n):
            assert repaired(turns) == cheapest(turns), turns


@pytest.mark.parametrize("block", [1, 2, 3, 7])
def test_blocks_do_not_change_the_result(monkeypatch, block):
    monkeypatch.setattr(turnrepair, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(150):
        turns = tuple(rng.choices("suaxSUA-", (1, 5, 5, 1, 1, 2, 2, 2), k=rng.randint(1, 14)))
        assert repaired(turns) == cheapest(turns), turns


CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
    2: [(0, "user", "Why?"), (0, "user", "Why?"), (3, "assistant", " \t"), (7, "assistant", "Because.")],
    3: [(None, "odd", None), (4, None, "x")],
    4: [(i, "user" if i % 2 == 0 else "assistant", f"turn {i}.") for i in range(100)],
    5: [(0, "assistant", "First. \n"), (1, "user", "long " * 100_000 + ".")],
    None: [(0, "user", "no id.")],
}


@pytest.fixture(scope="module")
def table(spark):
    rows = [(c, *turn, 0) for c, turns in CHATS.items() for turn in turns]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int").repartition(5)


def test_faults_and_edits(table):
    got = {r.conv_id: tuple(r)[1:] for r in audit_conversations(table).collect()}
    assert got == {  # gaps, blank, duplicate, truncated, illegal, cost, edits
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (5, 1, 1, 0, 2, 4, "KDDK"),
        3: (0, 1, 0, 1, 1, 4, "DD"),
        4: (0, 0, 0, 0, 0, 0, "K" * 100),
        5: (0, 0, 0, 0, 0, 2, "RR"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }


def test_repaired_turns_and_their_checksums(spark, table):
    turns = apply_audits(table, audit_conversations(table)).orderBy("conv_id", "position").collect()
    assert [(r.role, r.text, r.edit) for r in turns if r.conv_id == 2] == [("user", "Why?", "K"), ("assistant", "Because.", "K")]
    assert [r.role for r in turns if r.conv_id == 5] == ["user", "assistant"]
    assert {r.conv_id for r in turns} == {1, 2, 4, 5}
    wanted = spark.createDataFrame([(9,), (1,)], "conv_id long")
    got = {r.conv_id: r for r in describe_repairs(table, wanted).collect()}
    assert set(got) == {*CHATS, 9}
    for conv, row in got.items():
        text = "\n".join(f"{r.role}:{r.text}" for r in turns if r.conv_id == conv)
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[9])[1:8] == (0, 0, 0, 0, 0, 0, "")
    assert describe_repairs(table.limit(0)).count() == 0
