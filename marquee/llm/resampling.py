"""Importance resampling: draw the documents whose words resemble those of a target collection.

Every run of words is a feature that falls into one of a fixed number of buckets by its CRC-32. A bucket that is
more frequent in the target than in the corpus adds to a document's weight. A random part derived from the
document's id turns the weights into a draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.vectors import added_up
from marquee.llm.words import slices, text_bytes, word_spans
from marquee.operators.ranking import number_within
from marquee.session import checkpointed
from marquee.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

#: Letters a-z, digits and all bytes of non-ASCII characters make up words; A-Z count as a-z, all else as a space.
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[65:91] += 32
_BYTES[~np.isin(_BYTES, [*b"0123456789", *range(97, 123), *range(128, 256)])] = 0x20

#: Features of more bytes are summed one by one: they are too rare to fill a matrix, and each column is a step.
LONGEST_ROW = 256


def _crc_table() -> np.ndarray:
    """What each byte value contributes to a CRC-32 (reversed polynomial EDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1)
    return table


CRC_TABLE = _crc_table()


def crc32_all(values: pa.Array) -> np.ndarray:
    """CRC-32 of every item of a large binary array.

    Items of equal length form the rows of a matrix, and all their checksums advance together, column by column.
    """
    if not len(values):
        return np.zeros(0, np.uint32)
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    lengths = np.diff(offsets)
    sums = np.zeros(len(values), np.uint32)
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if (length := lengths[rows[0]]) > LONGEST_ROW:
            sums[rows] = [zlib.crc32(data[start:start + length]) for start in offsets[rows]]
            continue
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in data[offsets[rows] + np.arange(length)[:, None]]:
            crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
        sums[rows] = ~crc
    return sums


def text_features(texts: pa.Array, longest_run: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... words: the index of each run's text, and the run's bucket."""
    data, offsets = text_bytes(texts)
    data = _BYTES[data]
    starts, ends, firsts = word_spans(data, offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[data != 0x20])])
    runs = words
    for more in range(min(longest_run, len(words))):
        if more:
            runs = pc.binary_join_element_wise(runs[:-1], words[more:], pa.scalar(b" ", pa.large_binary()))
        inside = owner[more:] == owner[:len(owner) - more]
        known = runs.filter(pa.array(inside)).dictionary_encode()
        yield owner[more:][inside], (crc32_all(known.dictionary) % buckets)[np.asarray(known.indices)]


def bucket_counts(table: DataFrame, longest_run: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends one array of counts."""
    def counts(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(buckets, np.int64)
        for part in slices(batch):
            for _, places in text_features(part["text"], longest_run, buckets):
                total += np.bincount(places, minlength=buckets)
        return total

    found = added_up(table.select("text"), counts, "bigint")
    return found if len(found) else np.zeros(buckets, np.int64)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed share of the target and of the corpus."""
    size, corpus_all, target_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (corpus_all + size) / ((s + 1) * (target_all + size))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest_run: int = LONGEST_RUN) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the gains of a document's features added up; 0 without a word."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                figures = np.zeros((3, part.num_rows), np.int64)
                for more, (owner, places) in enumerate(text_features(part["text"], longest_run, len(gains))):
                    found = np.bincount(owner, minlength=part.num_rows)
                    figures[0] += found * (more == 0)
                    figures[1] += found
                    figures[2] += np.bincount(owner, gains[places], part.num_rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, figures)],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def draw(weighted: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """`weighted` with `score` and `rank`: the best `percent` of all documents with enough words, from rank 1.

    The score is the weight plus a Gumbel-distributed part from a hash of seed and document id. Ties go to the
    smaller id; documents that are not drawn have no rank.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    even = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    scored = checkpointed(weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(even)))))
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = number_within(scored, [], [enough.desc(), F.col("score").desc(), F.col("doc_id").asc()])
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw of a tenth of them towards the benchmark's texts.

    Null texts have no words. Repeated rows count and are returned each.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(read_table(spark, data_dir, "benchmark")))
    return draw(weigh_documents(docs, gains)).select("doc_id", "n_features", "weight", "score", "rank")
