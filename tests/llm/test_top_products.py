"""Largest inner products against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marquee.llm import top_products
from marquee.llm.top_products import closest_embeddings, largest_products

SCHEMA = "vec_id long, x array<bigint>"


def brute_force(rows: list[tuple], asked: list[tuple], k: int) -> set[tuple]:
    answers = set()
    for query, x in asked:
        scores = sorted({(-sum(a * b for a, b in zip(x, y, strict=True)), other) for other, y in rows if other != query})
        answers |= {(query, rank + 1, other, -score) for rank, (score, other) in enumerate(scores[:k])}
    return answers


@pytest.mark.parametrize("sizes", [(16384, 32768, 1024), (40, 7, 5)])
def test_equals_brute_force(spark, monkeypatch, sizes):
    for name, size in zip(("BLOCK", "CHUNK", "HEAD"), sizes, strict=True):
        monkeypatch.setattr(top_products, name, size)
    rng = np.random.default_rng(5)
    x = np.rint(rng.normal(0, 40, (400, 12)) * rng.lognormal(0, 1, (400, 1))).astype(int).tolist()
    # A third of all vectors are equal, some are zero, and small whole numbers tie often.
    rows = list(enumerate(x[:200] + [x[7]] * 250 + [[0] * 12] * 20 + rng.integers(-1, 2, (200, 12)).tolist()))
    asked = rows[::9]
    found = largest_products(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(asked, SCHEMA), 4)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, asked, 4))


def test_few_and_odd_rows(spark):
    rows = [(1, [3, 4]), (1, [3, 4]), (2, [0, 0]), (None, [9, 9])]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, largest_products(table, table).collect())) == [(1, 1, 2, 0), (2, 1, 1, 0)]
    assert largest_products(table.limit(0), table).count() == 0
    assert largest_products(table, table.limit(0)).count() == 0


def test_stored_embeddings(spark, odd_dir):
    rows = [(r["vec_id"], [math.floor(256 * c) for c in r["embedding"]])
            for r in spark.read.parquet(odd_dir + "/embeddings.parquet").collect()
            if r["embedding"] is not None and all(c is not None and math.isfinite(c) for c in r["embedding"])]
    found = sorted(map(tuple, closest_embeddings(spark, odd_dir).collect()))
    assert found == sorted(brute_force(rows, [r for r in rows if r[0] % 50 == 0], 5))
