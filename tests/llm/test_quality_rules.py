"""Text statistics against plain counts, and the learned rules on labelled documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from marquee.llm.quality_rules import document_quality, keep_good_documents, learn_rules, with_statistics


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    inside = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_statistics(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "a", "a b c d e f g h", "x " * 9, "x " * 30000, "  é é <b>|**", "a\na\n\n \n a\na"]
    texts += [" ".join(rng.choice("abcé") for _ in range(rng.randrange(200))) for _ in range(40)]
    texts += ["\n".join([" ".join(f"w{rng.randrange(40)}" for _ in range(12))] * rng.randrange(4)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    for row in with_statistics(docs).collect():
        s = row["_stats"]
        assert (s["n_words"], s["word_chars"], s["n_symbols"], s["n_dup_lines"], s["n_repeat_words"]) == plain(row["text"])


def test_rules_find_a_planted_conjunction():
    rng = np.random.default_rng(0)
    rows = {n: rng.random(3000) for n in ("words", "symbols_per_word", "word_length")}
    bad = (rows["symbols_per_word"] >= .8) & (rows["words"] < .5)
    rules = learn_rules(rows, bad)
    caught = np.zeros(3000, bool)
    for rule in rules:
        caught |= np.logical_and.reduce([c.holds(rows) for c in rule])
    assert (caught == bad).mean() > .97


def test_labelled_documents(spark, medium_dir):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(medium_dir + "/labels.parquet").collect()}
    rows = [r for r in document_quality(spark, medium_dir).collect() if r["doc_id"] in labels and r["n_words"] >= 20]
    assert sum(r["kept"] == (labels[r["doc_id"]] == 1) for r in rows) > .95 * len(rows)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "a " * 50, 5)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert keep_good_documents(docs, labels).count() == 0
    assert keep_good_documents(docs.limit(0), labels.limit(0)).columns == docs.columns
