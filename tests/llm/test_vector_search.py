"""Vector searches against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from leadspark.llm import bit_slices, small_world
from leadspark.llm.bit_slices import top_products
from leadspark.llm.small_world import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def _rows(n=1200, dim=16):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, dim))
    rows = [(i, (centres[i % 12] + 0.5 * rng.normal(size=dim)).astype(np.float32).tolist(), i) for i in range(n)]
    rows += [(n + i, rows[3][1], None) for i in range(300)]
    odd = [None, [], [0.0] * dim, [None, *[1.0] * (dim - 1)], [math.nan] * dim, [math.inf] * dim, [1.0, 2.0], [2.0, 1.0]]
    return rows + [(50 * (200 + i), v, 0) for i, v in enumerate(odd)]


def _brute(rows, score, zero):
    kept = [(i, np.array(v, float)) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v) and (zero or any(v))]
    out = {}
    for q, a in kept:
        if q % 50 == 0:
            found = sorted((-score(a, b), i) for i, b in kept if i != q and len(a) == len(b))
            out[q] = [(i, -s) for s, i in found[:5]]
    return out


def _result(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_small_world_search_finds_nearly_all_nearest(spark):
    rows = _rows()
    want = _brute(rows, lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b), False)
    got = _result(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0))
    assert got.keys() == {q for q in want if want[q]}
    scores = {q: [s for _, s in found] for q, found in want.items()}
    hits = sum(s >= scores[q][-1] - 1e-12 for q, found in got.items() for _, s in found)
    assert hits >= 0.95 * sum(map(len, want.values()))
    assert [i for i, _ in got[0]] == [i for i, _ in want[0]]


def test_bit_sliced_search_is_exact(spark):
    rows = _rows()
    floor = lambda v: np.floor(256 * v).astype(int)
    want = _brute(rows, lambda a, b: int(floor(a) @ floor(b)), True)
    got = _result(top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0))
    assert got == {q: found for q, found in want.items() if found}


def test_bit_sliced_search_over_many_blocks_is_exact(spark, monkeypatch):
    rows = _rows()
    whole = _result(top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0))
    for name, value in {"BLOCK_ROWS": 200, "QUERY_ROWS": 10, "TOGETHER": 3}.items():
        monkeypatch.setattr(bit_slices, name, value)
    assert _result(top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)) == whole


def test_index_is_copied_once_for_thousands_of_queries(spark, monkeypatch):
    df = spark.range(2000).selectExpr("id vec_id", "array(cast(id % 90 as float), 2f) embedding")
    monkeypatch.setattr(bit_slices, "search_blocks", lambda index, queries, *rest: queries)
    assert top_products(df, F.lit(True)).count() == 1


def test_large_components_take_part_while_scores_fit(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=4).astype(np.float32).tolist(), 0) for i in range(300)]
    rows += [(1000, [5e6, -4e6, 1.0, 0.0], 0), (1001, [-70000.0, 1.0, 2.0, 3.0], 0), (1002, [1e7, 0.0, 0.0, 0.0], 0), (1003, [-1e30, 0.0, 0.0, 0.0], 0)]
    floor = lambda v: [math.floor(256 * x) for x in v]
    want = _brute(rows[:-2], lambda a, b: sum(x * y for x, y in zip(floor(a), floor(b))), True)
    assert _result(top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)) == want


def test_queries_with_one_vector_are_dealt_over_blocks(spark, monkeypatch):
    df = spark.range(6000).selectExpr("id vec_id", "array(1f, 2f) embedding")
    for module, search in ((small_world, nearest_neighbours), (bit_slices, top_products)):
        monkeypatch.setattr(module, "search_blocks", lambda index, queries, *rest: queries)
        sizes = [r.n for r in search(df, F.lit(True)).select((F.length("ids") / 8).alias("n")).collect()]
        assert sum(sizes) == 6000 and max(sizes) < 2 * module.QUERY_ROWS


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for search in (nearest_neighbours, top_products):
        assert search(empty, F.col("vec_id") % 50 == 0).count() == 0
