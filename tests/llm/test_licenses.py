"""Licence phrases against a plain scan of all words."""

from __future__ import annotations

import re

from marquee.llm.licenses import NOTICES, PHRASES, document_licenses, scan_licenses


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for label, phrase in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_base_places(spark):
    texts = [None, "", "...", "MIT-License", "mit licenses", "the MIT\nLicense, mit license; Apache License, Version 2.0!",
             "GNU General Public License version 3", "é MİT license K 漢字 mit", "licensed under CC BY-NC 4.0.", "license " * 5000,
             "general public mit license general public license"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    found = {r["doc_id"]: r["license"] for r in scan_licenses(docs).collect()}
    assert {i: tuple(r)[:5] for i, r in found.items()} == {i: plain(t) for i, t in enumerate(texts)}
    assert found[5]["labels"] == "apache,apache-2.0,mit" and found[8]["labels"] == "cc-by-nc-4.0" and found[8]["score"] == 1.0
    assert found[6]["labels"] == "gpl,gpl-3.0" and found[2]["score"] == 0.0
    assert scan_licenses(docs.limit(0)).count() == 0


def test_all_notices_of_one_document_are_found(spark):
    docs = spark.createDataFrame([(1, ".\n".join(notice for _, notice, _ in NOTICES))], "doc_id long, text string")
    assert scan_licenses(docs).first()["license"]["labels"] == ",".join(sorted({label for label, _, _ in NOTICES} | set(PHRASES)))


def test_documents(spark, medium_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(medium_dir + "/documents.parquet").collect()}
    assert {r["doc_id"]: tuple(r)[1:6] for r in document_licenses(spark, medium_dir).collect()} == {i: plain(t) for i, t in texts.items()}
