import math

import numpy as np

from clearwatch.llm.nearest import encode_vectors, nearest, nearest_embeddings


def brute_force(rows, asked, k):
    usable = {i: np.array(v, np.float64) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in asked:
        if q in usable:
            scores = [(-float(v @ usable[q] / np.sqrt((v @ v) * (usable[q] @ usable[q]))), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
            out[q] = sorted(scores)[:k]
    return out


def test_recall_on_the_stored_vectors(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    expected = brute_force(rows, [i for i, _ in rows if i % 50 == 0], 5)
    got = {}
    for r in nearest_embeddings(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got.keys() == expected.keys()
    hits = sum(len(set(got[q]) & {i for _, i in expected[q]}) for q in expected)
    assert hits >= 0.99 * sum(map(len, expected.values()))


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [0.0, 1.0]), (8, []), (9, [float("inf"), 0.0]), (10, [1.0, 1.0, 1.0])]
    index = encode_vectors(spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int"))
    got = [(r.query_id, r.rank, r.vec_id, round(r.score, 6)) for r in nearest(index, index, 2).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (1, 1, 0, 1.0), (1, 2, 2, 1.0), (2, 1, 0, 1.0), (2, 2, 1, 1.0), (7, 1, 0, 0.0), (7, 2, 1, 0.0)]
    assert nearest(index.limit(0), index.limit(0)).collect() == []
