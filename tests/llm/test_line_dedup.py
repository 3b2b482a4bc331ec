"""Removal of shared lines against a plain count, and its reversal."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from marquee.llm.line_dedup import CuckooFilter, add_documents, drop_shared_lines, empty_index, remove_documents


def plain(rows):
    def key(line):
        key = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))
        return key if len(key) >= 40 else None

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = []
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if key(x) is None or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        found.append((i, "\n".join(stay) if text is not None else None, len(lines), len(lines) - len(stay)))
    return sorted(found, key=lambda r: r[0])


def made_up_texts():
    rng = random.Random(3)
    shared = [f"Line {i} " + "é" * rng.choice([20, 34, 60]) for i in range(30)]
    rows = [(i, "\n".join(rng.choice(["", "short", f"own line {i} " * 9, *[rng.choice(shared).upper() + " \t", " " + rng.choice(shared)] * 3])
                          for _ in range(rng.randrange(9)))) for i in range(150)]
    return rows + [(500, None), (501, ""), (502, "\n\n")]


def cleaned(docs, index):
    return sorted([tuple(r) for r in drop_shared_lines(docs, index).select("doc_id", "text", "n_lines", "n_dropped").collect()],
                  key=lambda r: r[0])


def test_adding_and_removing_documents(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_lines int")
    index = add_documents(add_documents(empty_index(spark), docs.where("doc_id % 3 = 0")), docs)
    assert cleaned(docs, index) == plain(rows)
    left = docs.where("doc_id % 2 = 0")
    assert cleaned(left, remove_documents(index, docs.where("doc_id % 2 = 1"))) == plain([r for r in rows if r[0] % 2 == 0])


def test_odd_rows(spark):
    line = "the same line in all of these documents, long enough"
    docs = spark.createDataFrame([(None, line)] * 6 + [(1, line)] * 6, "doc_id long, text string")
    assert {r["n_dropped"] for r in drop_shared_lines(docs, add_documents(empty_index(spark), docs)).collect()} == {0}
    assert drop_shared_lines(docs.limit(0), add_documents(empty_index(spark), docs.limit(0))).count() == 0


def test_filter_never_misses_and_forgets_removed_keys():
    rng = random.Random(1)
    keys = [rng.randbytes(16) for _ in range(5000)]
    own = CuckooFilter.sized_for(3000)
    own.insert(keys[:3000])
    assert own.holds(keys[:3000]).all() and own.holds(keys[3000:]).mean() < .01
    own.delete(keys[:2000])
    assert own.holds(keys[2000:3000]).all() and own.holds(keys[:2000]).mean() < .01
    tiny = CuckooFilter.sized_for(1)
    tiny.insert(keys)
    assert tiny.holds(keys).all()
