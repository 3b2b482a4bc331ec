"""Edited benchmark passages: exact edit distances, recall and clean documents."""

from __future__ import annotations

import random

from marquee.llm.decontamination import benchmark_leaks, contaminated_spans, drop_contaminated, edit_distance


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def whole_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_edit_distance():
    rng = random.Random(2)
    for _ in range(300):
        item, text = (bytes(rng.choices(b"abc", k=rng.randrange(1, 14))) for _ in range(2))
        edits, start, end = edit_distance(item, text)
        assert edits == plain_distance(item, text) == whole_distance(item, text[start:end])


def made_up_words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))


def test_edited_passages_are_found(spark):
    rng = random.Random(7)
    items = [(i, made_up_words(rng, rng.randrange(15, 50))) for i in range(60)]
    rows = []
    for i in range(600):
        passage = list(rng.choice(items)[1]) if i % 2 else []
        for _ in range(len(passage) * rng.choice([0, 3, 8, 12]) // 100):
            at = rng.randrange(len(passage))
            passage[at] = rng.choice(["", "z", passage[at] + "y"])
        rows.append((i, made_up_words(rng, 80) + " " + "".join(passage).upper() + "\n" + made_up_words(rng, 30)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (100, None), (101, " ")], "item_id long, text string")
    found = {r["doc_id"] for r in contaminated_spans(docs, benchmark).collect()}
    assert not [i for i in found if i % 2 == 0]
    assert len(found) >= .97 * 300
    assert drop_contaminated(docs, benchmark).count() == 602 - len(found)
    assert contaminated_spans(docs, benchmark.limit(0)).count() == contaminated_spans(docs.limit(0), benchmark).count() == 0


def test_heavily_edited_passages_are_found(spark):
    rng = random.Random(11)
    items = [(i, made_up_words(rng, rng.randrange(15, 50))) for i in range(60)]
    rows = []
    for i in range(400):
        passage = list(items[i % 60][1])
        for at in rng.sample(range(len(passage)), len(passage) * rng.randrange(15, 21) // 100):
            passage[at] = rng.choice(["", "z", passage[at] + "y"])
        rows.append((i, made_up_words(rng, 40) + " " + "".join(passage) + " " + made_up_words(rng, 30)))
    found = contaminated_spans(spark.createDataFrame(rows, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len({r["doc_id"] for r in found if r["item_id"] == r["doc_id"] % 60}) >= .95 * 400


def test_short_items_are_found(spark):
    rng = random.Random(12)
    items = [(i, "".join(rng.choices("abcdefghij ", k=size - 2)) + "kq") for i, size in enumerate([3, 5, 9, 16, 21, 30, 45, 60] * 5)]
    rows = [(i, made_up_words(rng, 30) + rng.choice([" ", "x"]) + text + rng.choice([" ", "x", ""])) for i, text in items]
    rows += [(100 + i, made_up_words(rng, 30) + " " + text[:4] + "z" + text[5:]) for i, text in items if len(text) > 4]
    found = {(r["doc_id"], r["item_id"]) for r in contaminated_spans(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert {(d, d % 100) for d, _ in rows} <= found


def test_every_whole_passage_is_found(spark, medium_dir):
    def fold(text):
        return " ".join((text or "").lower().split())

    items = [(r["item_id"], fold(r["text"])) for r in spark.read.parquet(medium_dir + "/benchmark.parquet").collect()]
    docs = [(r["doc_id"], fold(r["text"])) for r in spark.read.parquet(medium_dir + "/documents.parquet").collect()]
    held = {(d, i) for d, text in docs for i, item in items if item in text}
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(spark, medium_dir).collect()}
    assert held <= found and len(found - held) <= .02 * len(docs)
