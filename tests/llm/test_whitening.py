"""Whitened embeddings against numpy over all rows."""

from __future__ import annotations

import math

import numpy as np

from marquee.llm.whitening import distinct_vectors, fit_whitening, whiten, whitened_embeddings


def test_stored_embeddings(spark, odd_dir):
    x = {r["vec_id"]: [math.floor(64 * c) + 1_000_000 for c in r["embedding"]]
         for r in spark.read.parquet(odd_dir + "/embeddings.parquet").collect()
         if r["embedding"] is not None and all(c is not None and math.isfinite(c) for c in r["embedding"])}
    all_x = np.array(list(x.values()))
    n, sums = len(all_x), all_x.sum(axis=0)
    spread, directions = np.linalg.eigh(np.cov(all_x.T.astype(float), bias=True))
    rows = whitened_embeddings(spark, odd_dir).collect()
    assert sorted((r["vec_id"], r["component"]) for r in rows) == sorted((i, c) for i in x for c in range(1, 33))
    signs = {}
    for r in rows:
        own, c = np.array(x[r["vec_id"]]), r["component"]
        assert r["n"] == n and r["deviation"] == int(((n * own - sums) ** 2).sum()) and r["identity_error"] < 1e-9
        assert math.isclose(r["explained"], spread[-c] / spread.sum(), rel_tol=1e-9)
        expected = ((own * n - sums) / n) @ directions[:, -c] / math.sqrt(spread[-c])
        signs.setdefault(c, set()).add(np.sign(expected * r["whitened"]) if abs(expected) > 1e-6 else 0)
        assert math.isclose(abs(r["whitened"]), abs(expected), abs_tol=1e-7)
    assert all(len(found - {0}) == 1 for found in signs.values())


def test_copies_weigh_as_often_as_they_occur(spark):
    rows = [(i, x) for i, x in enumerate([[1, 5, 9]] * 300 + [[2, 5, 1], [7, 5, 3], [4, 5, 4]])]
    vectors = spark.createDataFrame(rows, "vec_id long, x array<bigint>")
    x = np.array([x for _, x in rows], float)
    model = fit_whitening(distinct_vectors(vectors))
    assert model.n == 303 and len(model.spread) == 2  # the second dimension is constant
    assert np.allclose(model.spread, np.linalg.eigvalsh(np.cov(x.T, bias=True))[:0:-1])
    assert fit_whitening(distinct_vectors(vectors, weighted=False)).n == 4
    assert whiten(distinct_vectors(vectors), model).count() == 4


def test_nothing_to_whiten(spark, scratch):
    schema = "vec_id long, embedding array<float>, x string"
    for name, rows in {"empty": [], "null": [(1, None, "a"), (2, [float("nan")], "b"), (3, [None], "c")], "equal": [(1, [2.0], "a"), (2, [2.0], "a")]}.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}/embeddings.parquet")
        assert whitened_embeddings(spark, f"{scratch}/{name}").count() == 0
