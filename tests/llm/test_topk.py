import math

import pytest
from pyspark.sql import functions as F

from rivulet.llm import topk
from rivulet.llm.queries import vector_search_query


def best(vectors, queries, k):
    out = []
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_search_matches_brute_force(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors = [(r[0], [math.floor(256 * x) for x in r[1]]) for r in rows]
    want = best(vectors, [v for v in vectors if v[0] % 50 == 0], 5)
    assert sorted(map(tuple, vector_search_query(spark, f"{data_root}/sf0.001").collect())) == want


@pytest.mark.parametrize("size", [1, 3, 40])
def test_blocks_ties_negative_scores_and_large_numbers(spark, monkeypatch, size):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 7)
    vectors = [(i, [(i * 7) % 5 - 2, (i * 3) % 4 - 4, i % 2]) for i in range(size)]
    vectors += [(100, [-(10**8), 10**8, 3]), (101, [10**8, 10**8 + 1, 4]), (102, [5])]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    got = topk.top_k(table, table.where("vec_id % 2 = 0"), 5)
    assert sorted(map(tuple, got.collect())) == best(vectors, [v for v in vectors if v[0] % 2 == 0], 5)


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5]), (1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [1.0, inf]), (5, [-0.001, 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    scaled = table.select("vec_id", topk.scaled_components(F.col("embedding")).alias("vector"))
    assert [r["vector"] for r in scaled.collect()][:6] == [[256, 128], None, None, None, None, [-1, 256]]
    got = topk.top_k(scaled, scaled, 5).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 5, -256 + 128 * 256), (5, 1, 0, -256 + 128 * 256)]
    assert topk.top_k(scaled.limit(0), scaled.limit(0), 5).count() == 0


def test_repeated_rows(spark):
    table = spark.createDataFrame([(1, [2]), (1, [2]), (2, [3]), (2, [3]), (3, [1])], "vec_id long, vector array<long>")
    got = topk.top_k(table, table.where("vec_id = 1"), 4).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 6), (1, 2, 2, 6), (1, 3, 3, 2)]
