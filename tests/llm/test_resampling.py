"""Importance resampling against a plain version."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from marquee.llm.resampling import bucket_counts, bucket_gains, crc32_all, draw, resampled_documents, weigh_documents


def features(text: str | None, longest: int, buckets: int) -> list[int]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(" ".join(words[i:i + size]).encode()) % buckets
            for size in range(1, longest + 1) for i in range(len(words) - size + 1)]


def expected(docs: list[tuple], target: list[str | None]) -> list[tuple]:
    corpus = Counter(b for _, text in docs for b in features(text, 1, 10000))
    wanted = Counter(b for text in target for b in features(text, 1, 10000))
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc_id, text in docs:
        own = features(text, 1, 10000)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((corpus[b] + 1) * (t_all + 10000)))) for b in own)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[:10 * len(able) // 100])}
    return sorted((*r, ranks.get(r[0])) for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stored_documents(spark, data_root, folder):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{data_root}/{folder}/benchmark.parquet").collect()]
    assert sorted(map(tuple, resampled_documents(spark, f"{data_root}/{folder}").collect())) == expected(docs, target)


def test_checksums_of_all_lengths():
    items = [b"", b"a", b"ab", bytes(range(256)), b"x" * 257, b"y" * 5000, b"ab", "é".encode()]
    assert crc32_all(pa.array(items, pa.large_binary())[1:]).tolist() == [zlib.crc32(i) for i in items[1:]]
    assert not len(crc32_all(pa.array([], pa.large_binary())))


def test_runs_of_several_words(spark):
    texts = [None, "", "One, two; three", "été 7x", "one", "w" * 3000 + " two three one"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, weight string")
    counts = bucket_counts(docs, 3, 50)
    assert counts.tolist() == [Counter(b for t in texts for b in features(t, 3, 50))[b] for b in range(50)]
    gains = bucket_gains(counts, bucket_counts(docs.where("doc_id = 2"), 3, 50))
    rows = {r["doc_id"]: (r["n_features"], r["weight"]) for r in weigh_documents(docs, gains, 3).collect()}
    assert rows == {i: (len(f), sum(int(gains[b]) for b in f)) for i, f in enumerate(features(t, 3, 50) for t in texts)}


def test_ties_and_empty_tables(spark):
    weighted = spark.createDataFrame([(None, 20, 20, 5), (3, 20, 20, 5), (3, 20, 20, 5), (1, 19, 19, 10 ** 9)],
                                     "doc_id long, n_words long, n_features long, weight long")
    ranks = sorted((r["doc_id"] or 0, r["rank"] or 0) for r in draw(weighted, percent=100).collect())
    assert sorted(rank for _, rank in ranks) == [0, 1, 2, 3] and (1, 0) in ranks
    assert draw(weighted.limit(0)).count() == 0
