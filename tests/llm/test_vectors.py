"""Vector groups and nearest neighbours against brute force over vectors made up for these tests."""

import numpy as np
from pyspark.sql import functions as F

from rillet.llm import vector_groups
from rillet.llm.common import stored
from rillet.llm.nearest import nearest
from rillet.llm.vector_groups import near_groups

SCHEMA = "vec_id long, embedding array<double>, weight int"
NAN, INF = float("nan"), float("inf")
ODD = [(9001, None), (9002, [0.0] * 32), (9003, [NAN] * 32), (9004, [INF] + [1.0] * 31), (9005, [None] + [1.0] * 31), (9006, [1.0]),
       (9007, [])]


def sample(n: int, length: int = 32) -> np.ndarray:
    """Clusters of different tightness, some exact copies."""
    rng = np.random.default_rng(n)
    centres = rng.standard_normal((n // 10, length))
    out = centres[rng.integers(len(centres), size=n)] * rng.uniform(0.5, 2, (n, 1))
    out += rng.standard_normal((n, length)) * rng.choice([0.0, 0.1, 0.3, 1.0], (n, 1))
    out[5:9] = out[4]
    return out


def table(spark, vectors):
    return spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(*o, 1) for o in ODD], SCHEMA)


def test_groups_equal_brute_force(spark):
    vectors = sample(800)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    low = np.arange(len(unit))
    for _ in range(50):
        low = np.minimum(low, np.where(linked, low[None, :], len(unit)).min(axis=1))
    want = {i: (int(linked[i].sum()), int(low[i]), bool(low[i] == i)) for i in range(len(unit))}
    want |= {i: (0, i, True) for i, _ in ODD}
    for options in ({}, {"reach": 1.0, "cell_rows": 60, "block_rows": 50}):
        out = near_groups(table(spark, vectors), **options).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in out} == want


def test_links_across_a_border_count_for_both_vectors(spark):
    # On a circle, linked vectors differ straight across the border between two cells.
    angle = np.sort(np.random.default_rng(3).uniform(0, 2 * np.pi, 400))
    vectors = np.stack([np.cos(angle), np.sin(angle)], axis=1)
    want = {i: int(n) - 1 for i, n in enumerate((vectors @ vectors.T >= 0.95).sum(axis=1))}
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], SCHEMA)
    assert {r.vec_id: r.n_links for r in near_groups(rows, cell_rows=50, block_rows=30).collect()} == want


def test_only_vectors_near_a_border_visit_another_cell(spark, monkeypatch):
    # On a circle, each of six cells has two borders, and a link spans 0.32 radians.
    angle = np.random.default_rng(4).uniform(0, 2 * np.pi, 6200)
    vectors = np.stack([np.cos(angle), np.sin(angle)], axis=1)
    want = {i: int(n) - 1 for i, n in enumerate((vectors @ vectors.T >= 0.95).sum(axis=1))}
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], SCHEMA)
    tables = {}

    def kept(df, purpose):
        tables[purpose] = stored(df, purpose)
        return tables[purpose]

    monkeypatch.setattr(vector_groups, "stored", kept)
    assert {r.vec_id: r.n_links for r in near_groups(rows).collect()} == want
    cells, visits = tables["cells"].agg(F.count_distinct("home"), F.avg(F.size("visits"))).first()
    assert cells == 6 and 1.25 < visits < 1.35


def test_groups_of_odd_tables(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (0, [2.0, 0.0], 1)], SCHEMA)
    out = near_groups(rows).collect()
    assert len(out) == 4 and {r.component_id for r in out if r.vec_id is not None} == {0}
    assert near_groups(rows.limit(0)).count() == 0
    assert near_groups(table(spark, np.zeros((3, 32)))).filter("n_links > 0 or not kept").count() == 0


def test_neighbours_are_found_in_every_block(spark):
    vectors = sample(1500)
    product = vectors @ vectors.T
    np.fill_diagonal(product, -np.inf)
    found = total = 0
    for options in ({}, {"block_rows": 300, "block_queries": 20}):
        out = nearest(table(spark, vectors), F.col("vec_id") % 20 == 0, **options).collect()
        by_query = {}
        for r in sorted(out, key=lambda r: (r.query_id, r["rank"])):
            by_query.setdefault(r.query_id, []).append(r)
        assert sorted(by_query) == list(range(0, 1500, 20))
        for query, rows in by_query.items():
            assert [r["rank"] for r in rows] == list(range(1, 21))
            assert np.allclose([r.score for r in rows], [product[query, r.vec_id] for r in rows], rtol=1e-12)
            assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
            best = set(np.lexsort((np.arange(1500), -product[query]))[:20].tolist())
            found, total = found + len(best & {r.vec_id for r in rows}), total + 20
    assert found >= 0.97 * total


def test_neighbours_of_small_tables(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [9.0, 0.0], 1),
                                  (20, [0.0, 0.0], 1)], SCHEMA)
    got = [tuple(r) for r in nearest(rows, F.col("vec_id") % 20 == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert nearest(rows.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_vectors_of_a_rarer_length_are_compared_among_themselves(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [1.0, 0.1], 1),
                                  (20, [1.0, 0.0, 0.0], 1), (21, [1.0, 0.0, 0.0], 1), (22, [2.0, 0.1, 0.0], 1)], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_groups(rows).collect()}
    assert got == {0: (1, 0), 1: (0, 1), 2: (1, 0), 20: (2, 20), 21: (2, 20), 22: (2, 20)}
    near = nearest(rows, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in near] == [(0, 1, 2, 1.0), (0, 2, 1, 0.0), (20, 1, 22, 2.0), (20, 2, 21, 1.0)]
