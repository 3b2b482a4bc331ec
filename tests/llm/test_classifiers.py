"""Chain marginals against an enumeration of all labellings, and held-out accuracy of the classifiers."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from marquee.llm.crf import ChainModel
from marquee.llm.line_quality import document_line_quality, fit_line_quality, score_quality
from marquee.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity


def test_marginals_equal_an_enumeration():
    rng = np.random.default_rng(4)
    model = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    lengths = [1, 4, 0, 3, 6, 6]
    ends, features = np.cumsum([0, *lengths]), rng.normal(size=(sum(lengths), 3))
    expected = []
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        total = np.zeros(b - a + 1)
        for labels in product((0, 1), repeat=int(b - a)):
            score = sum(y * (x @ model.weights) for y, x in zip(labels, features[a:b], strict=True))
            score += sum(model.pairs[i, j] for i, j in zip(labels, labels[1:], strict=False))
            total += np.exp(score) * np.array([*labels, 1])
        expected.extend(total[:-1] / total[-1])
    np.testing.assert_allclose(model.marginals(features, ends), expected, atol=1e-9)


@pytest.mark.parametrize("query,label,least", [(document_line_quality, "quality", .95), (document_toxicity, "toxic", .93)])
def test_held_out_accuracy(spark, medium_dir, query, label, least):
    labels = {r["doc_id"]: r[label] for r in spark.read.parquet(medium_dir + "/labels.parquet").collect()}
    rows = query(spark, medium_dir).collect()
    assert len(rows) == spark.read.parquet(medium_dir + "/documents.parquet").count()
    held = [r["predicted"] == labels[r["doc_id"]] for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert sum(held) >= least * len(held) and all(0 <= r["score"] <= 1 for r in rows)


def test_spans_and_odd_rows(spark):
    # The texts, "grumble" as the bad word and all labels are made up for this test.
    clean = [f"a quiet line {i} about trees and you now" for i in range(40)]
    model = fit_toxicity(clean + [x.replace("you", "you grumble") for x in clean], np.repeat([0.0, 1.0], 40))
    text = "Ünder trees, GRUMBLE! and more"
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "", 0), (3, "", 0)], "doc_id long, text string, score int")
    rows = sorted(score_toxicity(docs, model).collect(), key=lambda r: r["doc_id"])
    assert [text.encode()[s["start"]:s["end"]] for s in rows[0]["spans"]] == [b"GRUMBLE"]
    assert rows[0]["score"] > .5 and all(r["score"] < .5 and not r["spans"] for r in rows[1:]) and len(rows) == 4
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_quality_of_odd_rows(spark):
    import pyarrow as pa

    good, bad = ["some plain words in a line\nand another one"] * 30, ["### $$$ !!! ***\n%%% &&&"] * 30
    model = fit_line_quality(pa.array(good + bad), np.repeat([1.0, 0.0], 30))
    docs = spark.createDataFrame([(1, good[0]), (2, bad[0]), (3, None), (4, ""), (5, "\n \n")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, model).collect()}
    assert scores[1] > .5 > max(scores[i] for i in (2, 3, 4, 5))
    assert score_quality(docs.limit(0), model).count() == 0


def test_quality_depends_on_the_text_alone(spark):
    import pyarrow as pa

    texts = ["a b c d e foo foo", "foo bar foo bar foo bar", "one", "", "foo foo\nfoo foo", "b c d e\n### b c d", "e foo foo a b c"] * 3
    model = fit_line_quality(pa.array(texts), np.arange(len(texts)) % 2.0)
    alone = [model.goodness(pa.array([t]))[0] for t in texts]
    order = np.random.default_rng(1).permutation(len(texts))
    np.testing.assert_allclose(model.goodness(pa.array([texts[i] for i in order])), np.array(alone)[order], atol=1e-12)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one, many = ({r["doc_id"]: r["score"] for r in score_quality(docs.repartition(n), model).collect()} for n in (1, 7))
    assert one == pytest.approx(many, abs=1e-12)
