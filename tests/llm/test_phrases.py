"""Collocations against a count of every phrase, over texts made up for these tests."""

import random
import re
from collections import Counter

import pytest

from rillet.llm.phrases import collocations


def brute(rows, top, min_count):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in frequent.items()):
                continue
            s, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, sizes[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top, min_count", [(5, 3), (2000, 2)])
def test_best_phrases_equal_those_of_a_full_count(spark, top, min_count):
    rng = random.Random(top)
    words = ["The", "the", "of", "naïve", "É", "é", "東京", "a", "b", "c", "d", "e", "f", "g", " x"]
    rows = [(lang, " ".join(rng.choices(words, range(1, 16), k=60)).replace(" a ", ". a\t ").replace(" b", ",b"), 1)
            for lang in ("en", "en", "de", None) for _ in range(12)]
    rows += [("en", None, 1), ("xx", "", 1), ("xx", " .. \n", 1), ("en", "New York city " * 50, 1), ("en", "New York city " * 50, 1),
             ("de", "long" * 50_000 + " word. " + "long" * 50_000 + " word", 1), ("fr", "x y", 1)]
    table = spark.createDataFrame(rows, "lang string, text string, a int").repartition(4)
    got = collocations(table, top, min_count)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute([r[:2] for r in rows], top, min_count)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
