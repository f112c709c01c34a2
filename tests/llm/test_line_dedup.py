"""Line dedup on small corpora made up for these tests."""

import random

from rillet.llm import line_dedup
from rillet.llm.line_dedup import dedup_lines

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "se") for b in ("ba", "den", "fi", "gor") for c in ("", "na", "st", "x")]


def sentence(seed: int, n: int = 60) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def thinned(spark, rows, schema="doc_id long, text string", **options):
    out = dedup_lines(spark.createDataFrame(rows, schema), removed_col="gone", **options).collect()
    return {r.doc_id: (r.text, r.gone) for r in out}, out


def test_first_occurrence_of_a_repeated_line_stays(spark):
    same, other = " ".join(sentence(1)), " ".join(sentence(2))
    got, _ = thinned(spark, [(3, f"{same}\nshort"), (1, f"{other}\n{same}"), (2, f"short\n  {same.upper()}  \nshort")])
    assert got == {1: (f"{other}\n{same}", []), 2: ("short", [1, 2]), 3: ("", [0, 1])}


def test_short_lines_go_only_if_they_are_equal(spark):
    rows = [(1, "All rights reserved.\n\nRead more"), (2, "all  rights reserved.\n\nRead me"), (3, "Read more\n}\n}")]
    got, _ = thinned(spark, rows)
    assert got == {1: (rows[0][1], []), 2: ("\nRead me", [0]), 3: ("}", [0, 2])}


def test_equal_lines_go_however_many_words_they_have(spark):
    docs = spark.range(1, 3).selectExpr("id as doc_id", "array_join(transform(sequence(1, 1100000), i -> hex(i)), ' ') as text")
    out = dedup_lines(docs, removed_col="gone").selectExpr("doc_id", "length(text) > 0 as full", "gone").collect()
    assert sorted(map(tuple, out)) == [(1, True, []), (2, False, [0])]


def test_nearly_equal_lines_go_and_different_ones_stay(spark):
    words = sentence(3, 200)
    near = [*words]
    near[100] = "changed"
    rows = [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(sentence(4, 200)))]
    got, _ = thinned(spark, rows)
    assert got == {1: (rows[0][1], []), 2: ("", [0]), 3: (rows[2][1], [])}


def test_lines_with_a_tenth_of_their_words_changed_go(spark):
    rows = []
    for seed in range(100):
        words = sentence(seed, 8 + seed)
        near = [*words]
        for i in random.Random(seed).sample(range(len(words)), max(1, len(words) // 10)):
            near[i] = f"changed{i}"
        rows += [(seed, " ".join(words)), (1000 + seed, " ".join(near))]
    got, _ = thinned(spark, rows)
    assert [i for i, (text, _) in sorted(got.items()) if text] == list(range(100))


def test_unrelated_lines_do_not_meet(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(line_dedup, "stored", lambda df, purpose: kept.append(df.localCheckpoint()) or kept[-1])
    docs = spark.range(20_000).selectExpr("id as doc_id", "array_join(transform(sequence(1, 30), i -> hex(hash(id, i))), ' ') as text")
    assert dedup_lines(docs, removed_col="gone").filter("size(gone) > 0").isEmpty()
    assert [df.count() for df in kept] == [20_000] + [0] * (len(kept) - 1)


def test_a_crowd_of_variants_keeps_one_line_and_loses_no_other(spark):
    words = sentence(5, 300)
    rows = [(i, " ".join([*words[:150], f"n{i}", *words[151:]])) for i in range(60)] + [(99, " ".join(sentence(6, 300)))]
    got, _ = thinned(spark, rows)
    assert [i for i, (text, _) in sorted(got.items()) if text] == [0, 99]


def test_lines_that_quote_one_passage_make_no_table_of_pairs(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(line_dedup, "stored", lambda df, purpose: kept.append(df.localCheckpoint()) or kept[-1])
    passage = " ".join(sentence(8, 50))
    rows = [(i, passage + "".join(f" own{i}x{k}" for k in range(15))) for i in range(300)]  # 13 words may differ
    got, _ = thinned(spark, rows)
    assert got == {i: (text, []) for i, text in rows}
    assert max(df.count() for df in kept) <= line_dedup.RUNS * len(rows)


def test_only_lines_that_share_a_run_are_described_word_by_word(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(line_dedup, "stored", lambda df, purpose: kept.append(df.localCheckpoint()) or kept[-1])
    words = sentence(9)
    rows = [(1, " ".join(words)), (2, " ".join([*words[:30], "changed", *words[31:]]))]
    rows += [(i, " ".join(f"own{i}x{k}" for k in range(60))) for i in range(3, 40)]
    got, _ = thinned(spark, rows)
    assert [i for i, (text, _) in sorted(got.items()) if not text] == [2]
    assert max(df.count() for df in kept if "odd0" in df.columns) == 2


def test_odd_rows(spark):
    line = " ".join(sentence(7))
    rows = [(None, line, 1), (1, None, 2), (2, "", 3), (4, line, 4), (4, line, 4), (5, "\n\n", 5), (6, "x" * 300_000, 6)]
    schema = "doc_id long, text string, _doc int"  # the last name is also one the operator uses inside
    out = dedup_lines(spark.createDataFrame(rows, schema), removed_col="gone").collect()
    got = sorted((r["_doc"], r.doc_id, r.text) for r in out)
    assert got == [(1, None, line), (2, 1, None), (3, 2, ""), (4, 4, ""), (4, 4, ""), (5, 5, "\n\n"), (6, 6, "x" * 300_000)]


def test_empty_table(spark):
    assert thinned(spark, []) == ({}, [])
