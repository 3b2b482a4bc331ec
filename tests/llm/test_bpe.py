"""Token ids against the tokenizer's own encoding of whole texts."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm import bpe
from marquee.llm.bpe import cut_words, decode_documents, document_tokens, encode_documents

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
WHOLE = Tokenizer.from_file(PATH)

TEXTS = ["", " ", "  ", "\n", "a", " a", "a ", "a  b", "a   b", "a \n b", "a\n b", "a\n  b", "x\n\n\ny", "it's we'll", "a  b",
         "a <|endoftext|> b", "a\n <|endoftext|> b", "<|endoftext|>", "<|endoftext|><|endoftext|>\n x", "é ñ 漢字 🙂🙂", "1 22 a1b2",
         "tab\t tab", "a   b", "\x1c x \x1c y", "end  ", "word " * 30000, "\x85 a", "a\r\n b"]


SOME = st.text(st.sampled_from(list("ab1'. \n\t  \x1cé漢s\x85\u3000")) | st.characters(exclude_categories=["Cs"]), max_size=24)


@settings(max_examples=1500, deadline=None)
@given(st.lists(SOME | st.sampled_from(TEXTS), max_size=4))
def test_words_encode_like_the_whole_text(texts):
    words, counts = cut_words(pa.array(texts, pa.string()), "<\\|endoftext\\|>")
    words, ends = [w.decode() for w in words.to_pylist()], np.cumsum([0, *counts])
    for text, first, last in zip(texts, ends[:-1], ends[1:], strict=True):
        assert "".join(words[first:last]) == text
        assert [i for w in words[first:last] for i in WHOLE.encode(w, add_special_tokens=False).ids] == WHOLE.encode(
            text, add_special_tokens=False).ids


@given(st.lists(st.integers(0, 2 ** 32 - 1)))
def test_packed_numbers_come_back(numbers):
    assert bpe.unpack(bpe.pack(np.array(numbers, np.int64))).tolist() == numbers


def test_round_trip(spark):
    whole = Tokenizer.from_file(PATH)
    rows = [*enumerate(TEXTS), (900, None), (901, "twice"), (901, "twice")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    found = decode_documents(encode_documents(docs, PATH, slice_bytes=40), PATH).collect()
    assert sorted((r["doc_id"], r["ids"], r["text"]) for r in found) == sorted(
        (i, (e := whole.encode(t or "", add_special_tokens=False).ids), whole.decode(e, skip_special_tokens=False)) for i, t in rows)


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_digests_of_every_document(spark, small_dir):
    whole = Tokenizer.from_file(PATH)
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(small_dir + "/documents.parquet").collect()}
    found = {r["doc_id"]: tuple(r)[1:] for r in document_tokens(spark, small_dir).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {i: (len(ids := whole.encode(text, add_special_tokens=False).ids), sha(",".join(map(str, ids))), sha(text))
                     for i, text in texts.items()}
