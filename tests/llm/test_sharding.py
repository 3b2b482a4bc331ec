"""Laws of rendezvous sharding."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from marquee.llm.sharding import document_shards, rendezvous_shard, shard_documents


def test_new_shard_takes_rows_only_into_itself(spark):
    rows = shard_documents(spark.range(20000).withColumnRenamed("id", "doc_id"), [1.0] * 16).collect()
    assert all(r["grown_shard"] in (r["shard"], 16) for r in rows)
    assert 0.8 < 17 * sum(r["grown_shard"] == 16 for r in rows) / len(rows) < 1.2
    for shard in range(16):
        own = sorted((r["slot"], r["doc_id"]) for r in rows if r["shard"] == shard)
        assert [s for s, _ in own] == list(range(len(own)))
        assert [d for _, d in own] == sorted(d for _, d in own)


def test_shares_follow_weights(spark):
    shares = {r[0]: r[1] / 40000 for r in spark.range(40000).groupBy(
        rendezvous_shard(F.col("id"), [1.0, 2.0, 5.0])).count().collect()}
    assert abs(shares[0] - 1 / 8) < .01 and abs(shares[1] - 2 / 8) < .01 and abs(shares[2] - 5 / 8) < .01


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (7, "c"), (7, "c")], "doc_id long, shard string")
    rows = shard_documents(docs, [1.0, 1.0]).collect()
    assert len(rows) == 4 and len({r["shard"] for r in rows if r["doc_id"] == 7}) == 1
    assert shard_documents(docs.limit(0), [1.0]).count() == 0


def test_sizes_and_checksums(spark, small_dir):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(small_dir + "/documents.parquet").collect()}
    rows = document_shards(spark, small_dir).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        k: (len(v) + 1, zlib.crc32(v)) for k, v in texts.items()}
