"""N-gram join, packing, quality model and web text against brute force; all rows are made up for these tests."""

import os
import random
import sys
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from corpus_pipeline import keep_one_of_each_group
from rillet.llm import ngram_join, packing, quality, webtext
from rillet.llm.common import connected_groups, slices

WORDS = [a + b for a in ("ta", "re", "mo", "ki", "su", "la", "ne") for b in ("n", "lo", "ri", "sch", "ver", "do")]
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def components(nodes, links):
    head = {n: n for n in nodes}

    def find(n):
        while head[n] != n:
            n = head[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        head[high] = low
    return {n: find(n) for n in nodes}


def test_connected_groups_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 230)] + [(5, 5)]
    got = {r.node: r.component for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 230)}} or got == {
        **{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(200, 230)}}


def shingles(text, size=5):
    words = text.encode().lower().split() if text else []
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("tree_rows", [1000, 7])
def test_ngram_join_equals_brute_force(spark, tree_rows):
    rng = random.Random(2)
    texts = {}
    for group in range(8):
        base = rng.choices(WORDS, k=rng.randint(20, 200))
        for _ in range(12):
            words = [*base]
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = "new"
            texts[len(texts)] = " ".join(words)
    texts |= {200: None, 201: "", 202: "  ", 203: "one two", 204: "One  TWO", 205: "one", 206: "two " * 50_000, 207: "two " * 9}
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = {i: (len(sets[i]), c) for i, c in components(sets, links).items()}
    rows = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, paths int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_documents(rows, tree_rows=tree_rows).collect()}
    assert got == want


def test_prefix_tree_finds_the_similar_sets_of_a_crowd():
    rng = np.random.default_rng(3)
    passage = list(range(60))
    sets = [frozenset(passage + rng.integers(100, 10_000, rng.integers(1, 80)).tolist()) for _ in range(300)]
    sets += [frozenset(list(s)[:-3]) for s in sets[:100]]
    tree = ngram_join.PrefixTree(sets, 0.75)
    for probe in sets[::7]:
        expected = {i for i, s in enumerate(sets) if 4 * len(s & probe) >= 3 * len(s | probe)}
        assert set(tree.similar(probe)) == expected


def test_a_crowd_is_linked_in_one_walk_through_its_tree():
    rng = np.random.default_rng(6)
    passage = np.arange(100)
    sets = [np.concatenate([passage, rng.choice(np.arange(100, 400), 40, replace=False)]) for _ in range(400)]
    near = [[len(np.intersect1d(a, b)) * 7 >= (len(a) + len(b)) * 3 for b in sets] for a in sets]
    block = pd.DataFrame({"doc": np.arange(400), "grams": [s.astype(np.uint64).tobytes() for s in sets], "probe": True})
    calls = 0

    def count(frame, event, arg):
        nonlocal calls
        calls += event == "call"

    sys.setprofile(count)
    try:
        links = ngram_join.link_sets(block, 0.75)
    finally:
        sys.setprofile(None)
    assert calls < 100 * len(sets)  # a walk per set takes several hundred calls for each
    group = list(range(400))
    for a in range(400):
        for b in range(a):
            if near[a][b] and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert dict(zip(links.doc, links.other)) == {doc: g for doc, g in enumerate(group) if doc != g}


def test_documents_that_only_share_a_passage_stay_apart(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    own = [" ".join(f"w{doc}x{i}" for i in range(20 + doc % 50)) for doc in range(5000)]
    rows = [(doc, f"{passage} {text}") for doc, text in enumerate(own)]
    rows += [(10_000 + doc, f"{passage} {own[doc]} end") for doc in range(0, 5000, 10)]
    found = ngram_join.near_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r.doc_id: r.component_id for r in found}
    assert all(got[doc] == doc for doc in range(5000))
    assert all(got[10_000 + doc] == got[doc] for doc in range(0, 5000, 10))


def test_ngram_join_keeps_rows_without_an_id_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (2, "a b c"), (2, "a b c"), (1, "a b c")],
                                 "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.component_id) for r in ngram_join.near_documents(rows).collect()), key=str)
    assert got == [(0, None), (0, None), (1, 1), (2, 1), (2, 1)]
    assert ngram_join.near_documents(rows.limit(0)).count() == 0


def test_different_documents_with_one_id_both_stay(spark):
    rows = [(5, "a b c"), (5, "x y z"), (5, "x y z"), (7, "A b c"), (None, "a b c"), (5, "X y z")]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, "a b c"), (5, "a b c"), (5, "x y z")]


def test_packing_plan_fills_sequences_without_overlap():
    rng = random.Random(4)
    counts = defaultdict(int)
    for _ in range(5000):
        counts[min(64, int(rng.paretovariate(0.7)))] += 1
    used = defaultdict(list)
    placed = defaultdict(int)
    for size, _, count, first, offset in packing.plan_sweeps(counts, 64):
        placed[size] += count
        for n in range(count):
            used[first + n].append((offset, size))
    assert placed == counts
    for spans in used.values():
        spans.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and spans[0][0] == 0
        assert sum(spans[-1]) <= 64
    assert len(used) <= -(-sum(n * c for n, c in counts.items()) // 64) * 1.01 + 1


def test_documents_are_packed_whole(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [None, "", "Hello, World!", "x1 y2 " * 9000, "Hello, World!", "naïve café — 東京 <|endoftext|>"]
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(0, None, 5)],
                                 "doc_id long, text string, offset int")
    out = packing.pack_documents(rows, TOKENIZER).collect()
    tokenizer.encode_special_tokens = True
    pieces = defaultdict(list)
    for r in out:
        pieces[r.doc_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want = [(p, p * 4096, len(part := ids[p * 4096:(p + 1) * 4096]), zlib.crc32(part))
                for p in range(-(-len(ids) // 4096))]
        got = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in pieces[i])
        assert got == (want if i else want * 2)
    places = sorted((r.sequence_id, r.offset, r.length) for r in out)
    ends = {}
    for sequence, offset, length in places:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 4096
    assert packing.pack_documents(rows.limit(0), TOKENIZER).count() == 0


def test_quality_model_learns_and_scores_odd_rows(spark):
    rng = random.Random(6)
    good = [" ".join(rng.choices(WORDS, k=60)) for _ in range(150)]
    bad = [" ".join(rng.choices(["buy", "now", "$$$", "click", *WORDS[:3]], k=60)) for _ in range(150)]
    rows = [(i, t, 0.0) for i, t in enumerate(good + bad)] + [(900, None, 1.0), (901, "", 1.0), (901, "", 1.0), (None, good[0], 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame(
        [(i, int(i < 150)) for i in range(300) if i % 3] + [(None, 1), (3, None), (6, 0), (6, 1), (7, 1)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    out = quality.score_texts(docs, model).collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    held = [(r.score >= 0.5) == (r.doc_id < 150) for r in out if r.doc_id is not None and r.doc_id < 300 and r.doc_id % 3 == 0]
    assert sum(held) >= 0.95 * len(held)
    assert len({r.score for r in out if not r.text}) == 1
    none = quality.fit(docs, labels.limit(0))
    assert {r.score for r in quality.score_texts(docs, none).collect()} == {0.5}
    assert quality.score_texts(docs.limit(0), model).count() == 0


def test_scoring_a_large_batch_needs_little_memory():
    words = " ".join(f"word{i}" for i in range(1000))
    batch = pa.RecordBatch.from_arrays([pa.array([words] * 1000)], names=["text"])
    model = quality.Model(np.zeros(1 << quality.SHAPE.bucket_bits, np.float32), 0.0, quality.SHAPE)
    tracemalloc.start()
    try:
        scores = np.concatenate([model.score(part["text"]) for part in slices(batch, "text")])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(scores) == 1000 and peak < 150e6


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["one two two", "", "é", "three  four\tfive", None]
    whole, offsets = quality.features(pa.array(texts))
    for i, text in enumerate(texts):
        alone, _ = quality.features(pa.array([text], pa.string()))
        assert sorted(alone) == sorted(whole[offsets[i]:offsets[i + 1]])


PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p {}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies, as all sites do. Accept them, please.</p></div>
<div id="main"><h2>A title &amp; more</h2><p>The first paragraph has   some text, <b>bold</b> and
plain, with enough words to count.</p><script>var x = "<p>no</p>";</script>
<p>Short one.</p><p>The last paragraph, again, holds a sentence; it ends with &eacute;t&#233;.</p></div>
<div class="comments"><p>First! A reader says this, and more, at length, with many commas, and so on.</p></div>
<footer><p>Copyright.</p></footer></body></html>"""
ARTICLE = ("A title & more\nThe first paragraph has some text, bold and plain, with enough words to count.\n"
           "Short one.\nThe last paragraph, again, holds a sentence; it ends with été.")


def test_content_beside_the_body_of_an_article_is_kept():
    lead = "The lead says, in short, what happened; who did it, and why."
    body = [f"Paragraph {i} goes on, at length, about the matter; it has words, commas, and a full stop." for i in range(12)]
    links = "<div><ul><li>One</li><li>Two</li><li>Three</li></ul></div>"
    text = "<div>" + "".join(f"<p>{line}</p>" for line in body) + "</div>"
    for top in (f"<div><h1>Headline</h1><p>{lead}</p></div>", f"<h1>Headline</h1><p>{lead}</p>"):
        page = f"<html><body>{links}{top}{text}{links}</body></html>"
        assert webtext.main_text(page).split("\n") == ["Headline", lead, *body]


def test_article_of_a_page_and_odd_pages(spark):
    rows = [(1, PAGE, "old"), (2, None, "old"), (3, "", "old"), (4, "Only text, no tags.", "old"), (5, "<p", "old"),
            (6, "<nav>Menu</nav>", "old"), (7, "<div>" * 3000 + "Deep text." + "</div>" * 3000, "old"), (1, PAGE, "old")]
    out = webtext.extract_pages(spark.createDataFrame(rows, "page_id long, html string, text string"))
    got = sorted((r.page_id, r.text) for r in out.collect())
    assert got == [(1, ARTICLE), (1, ARTICLE), (2, ""), (3, ""), (4, "Only text, no tags."), (5, ""), (6, ""), (7, "Deep text.")]
    assert webtext.extract_pages(out.limit(0)).count() == 0
