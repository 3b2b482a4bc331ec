"""Byte-pair encoding of a corpus through a table of its distinct words, and decoding back to text.

Texts are cut into words where the tokenizer always cuts too. Every slice of texts lists its distinct words once
and notes the number of the word in each place. The lists meet by word, so each distinct word of the corpus is
encoded once; its ids go back to the slices that hold it and are joined to the places there. Decoding joins each
id with its piece of the vocabulary.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from marquee.llm.words import slices, text_bytes
from marquee.tables import read_table

#: Bytes of text whose distinct words are listed together.
SLICE_BYTES = 1 << 22
#: Bytes of text for each group of words that is encoded together; a group holds a small part of so many bytes.
GROUP_BYTES = 1 << 24
#: Words handed to the tokenizer at once.
WORDS_AT_ONCE = 2_000

#: Bytes that are certainly no white space as the last byte of a character, and as the first.
_CODES = np.arange(256)
SOLID_END = (_CODES > 0x20) & (_CODES < 0x7F)
SOLID_START = SOLID_END | (_CODES > 0xC2) & ~np.isin(_CODES, [0xE1, 0xE2, 0xE3])


@lru_cache(maxsize=2)
def _tokenizer(model: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(model)


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2**32, compressed: all first bytes, all second bytes and so on."""
    planes = np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd")
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every range, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def cut_words(texts: pa.Array, added: str = "") -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, each with the space before it, and how many words each text has.

    A space begins a word unless it may stand within white space, which the tokenizer keeps together. Texts that
    match the pattern `added` (tokens found before words are) stay whole.
    """
    data, offsets = text_bytes(texts)
    around = np.concatenate([[0], data, [0]])
    after = SOLID_START[around[2:]]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    cut = np.append((data == 0x20) & (SOLID_END[around[:-2]] | after), False)
    if added:
        for row in np.flatnonzero(np.asarray(pc.match_substring_regex(texts.fill_null(""), added))).tolist():
            cut[offsets[row]:offsets[row + 1]] = False
    cut[offsets] = True
    starts = np.flatnonzero(cut)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
    return words, np.diff(np.searchsorted(starts, offsets))


def _slices(batches: Iterator[pa.RecordBatch], added: str, slice_bytes: int) -> Iterator[tuple]:
    """Each slice of texts with its name, its distinct words, frequent ones first, and the word in each place.

    The name depends on the texts, so that two reads of the same rows can be told from reads of others.
    """
    place = TaskContext.get().partitionId()
    for batch in batches:
        for texts in slices(batch, limit=slice_bytes):
            words, counts = cut_words(texts["text"], added)
            name = hashlib.blake2b(words.buffers()[2], digest_size=8, key=f"{place} {batch.num_rows}".encode())
            name.update(counts)
            place += 1 << 32
            coded = words.dictionary_encode()
            order = np.argsort(-np.bincount(coded.indices, minlength=len(coded.dictionary)), kind="stable")
            number = np.empty(len(order), np.int64)
            number[order] = np.arange(len(order))
            yield (int.from_bytes(name.digest(), "little", signed=True), texts, coded.dictionary.take(pa.array(order)),
                   number[np.asarray(coded.indices)], counts)


def _text_rows(added: str, slice_bytes: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, texts, _, places, counts in _slices(batches, added, slice_bytes):
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts["doc_id"]),
                 pa.array([pack(counts)]), pa.array([pack(places)])], ["part", "doc_ids", "counts", "places"])
    return rows


def _word_rows(added: str, slice_bytes: int, groups: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, words, _, _ in _slices(batches, added, slice_bytes):
            if not len(words):
                continue
            group = (pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(groups)).astype(np.int64)
            members = np.argsort(group, kind="stable")
            members = np.split(members, np.flatnonzero(np.diff(group[members])) + 1)
            lists = [words.take(pa.array(some)) for some in members]
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(lists)), pa.array([group[some[0]] for some in members]),
                 pa.array([pack(np.diff(some, prepend=0)) for some in members]),
                 pa.array([pack(pc.binary_length(some)) for some in lists]),
                 pa.array([pa.compress(b"".join(some.to_pylist()), "zstd", asbytes=True) for some in lists])],
                ["part", "word_group", "numbers", "sizes", "letters"])
    return rows


def _encoded_words(model: str):
    """For one group of words: each distinct one is encoded once, and every list gets the ids of its words."""
    def encode(lists: pa.Table) -> pa.Table:
        tokenizer = _tokenizer(model)
        sizes = [unpack(s) for s in lists["sizes"].to_pylist()]
        ends = np.cumsum(np.concatenate([[0], *sizes]).astype(np.int64))
        letters = b"".join(pa.decompress(some, int(n.sum()), "zstd", asbytes=True)
                           for some, n in zip(lists["letters"].to_pylist(), sizes, strict=True))
        words = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters)])
        coded = words.dictionary_encode()
        ids, counts = [], []
        for start in range(0, len(coded.dictionary), WORDS_AT_ONCE):
            found = tokenizer.encode_batch_fast(coded.dictionary.slice(start, WORDS_AT_ONCE).to_pylist(), add_special_tokens=False)
            found = [e.ids for e in found]
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter((i for some in found for i in some), np.int64, counts[-1].sum()))
        ids, counts = np.concatenate(ids), np.concatenate(counts)
        firsts, rows, at = np.cumsum(counts) - counts, [], 0
        for some in sizes:
            own = np.asarray(coded.indices[at:at + len(some)])
            rows.append((pack(counts[own]), pack(ids[ranges(firsts[own], counts[own])])))
            at += len(some)
        return pa.table({"part": lists["part"], "numbers": lists["numbers"], "counts": pa.array([c for c, _ in rows], pa.binary()),
                         "ids": pa.array([i for _, i in rows], pa.binary())})
    return encode


def _joined(texts: pa.Table, words: pa.Table) -> pa.Table:
    """The ids of one slice's texts, by the places of their words."""
    numbers, counts, ids = (np.concatenate([np.zeros(0, np.int64), *some]) for some in (
        (np.cumsum(unpack(n)) for n in words["numbers"].to_pylist()),
        map(unpack, words["counts"].to_pylist()), map(unpack, words["ids"].to_pylist())))
    places = np.concatenate([np.zeros(0, np.int64), *map(unpack, texts["places"].to_pylist())])
    if len(texts) != 1 or len(numbers) != places.max(initial=-1) + 1:
        raise RuntimeError("the documents came in another order when they were read again; write them to a table first")
    by_number = np.argsort(numbers)
    firsts, counts = (np.cumsum(counts) - counts)[by_number], counts[by_number]
    ends = np.append(0, np.cumsum(counts[places]))[np.cumsum(np.append(0, unpack(texts["counts"][0].as_py())))]
    ids = ids.astype(np.int32)[ranges(firsts[places], counts[places])]
    return pa.table({"doc_id": texts["doc_ids"].combine_chunks().flatten(),
                     "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))})


def encode_documents(docs: DataFrame, tokenizer_file: str, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Token ids of each text: (doc_id, ids), as the tokenizer gives them without adding special tokens.

    Holds for byte-level vocabularies that split words before a space. Null and empty texts have no ids.
    Repeated rows are encoded each; other columns are ignored. Texts are read three times and must come in the
    same order each time, as from files; otherwise the job fails. Slices hold about `slice_bytes` of text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = "|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values())
    kind, texts = docs.schema["doc_id"].dataType.simpleString(), docs.select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(docs.sparkSession.sparkContext.defaultParallelism, size // GROUP_BYTES)

    words = (texts.mapInArrow(_word_rows(added, slice_bytes, groups),
                              "part long, word_group long, numbers binary, sizes binary, letters binary")
             .groupBy("word_group").applyInArrow(_encoded_words(tokenizer.to_str()), "part long, numbers binary, counts binary, ids binary"))
    places = texts.mapInArrow(_text_rows(added, slice_bytes), f"part long, doc_ids array<{kind}>, counts binary, places binary")
    return (places.groupBy("part").cogroup(words.groupBy("part")).applyInArrow(_joined, f"doc_id {kind}, ids array<int>"))


def vocabulary_pieces(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes that each id stands for.

    Byte-level vocabularies write a byte as the Latin-1 character of its code if that is visible, and the
    others, in order, as the characters from U+0100 on.
    """
    visible = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    hidden = [b for b in range(256) if b not in visible]
    codes = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    added = tokenizer.get_added_tokens_decoder()
    return [added[i].content.encode() if i in added else bytes(codes[c] for c in tokenizer.id_to_token(i) or "")
            for i in range(tokenizer.get_vocab_size())]


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add the text that each row's `ids` stand for, special tokens included; no ids give an empty text.

    Bytes that are not UTF-8 become U+FFFD. An existing column `text` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary_pieces(Tokenizer.from_file(tokenizer_file)))
    kept = encoded.drop("text")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value, pa.large_binary())
        sizes = np.asarray(pc.binary_length(pieces))
        for batch in (some.slice(start, 1000) for some in batches for start in range(0, some.num_rows, 1000)):
            ids = pc.list_flatten(batch["ids"])
            letters = pieces.take(ids).buffers()[2] or pa.py_buffer(b"")
            ends = np.cumsum(np.append(0, sizes[np.asarray(ids)]))[np.cumsum(np.append(0, pc.list_value_length(batch["ids"]).fill_null(0)))]
            texts = [letters[a:b].to_pybytes().decode("utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return kept.mapInArrow(decoded, T.StructType([*kept.schema, T.StructField("text", T.StringType())]))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text, for every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_documents(encode_documents(read_table(spark, data_dir, "documents"), path), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"))
