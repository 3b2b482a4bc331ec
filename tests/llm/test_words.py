"""Cutting batches of texts and hashing their words."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa

from marquee.llm import words


def test_freed_memory_goes_back_before_and_after_a_batch(monkeypatch):
    released = []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(1)))
    batch = pa.RecordBatch.from_pydict({"text": ["some words", None, "more words"]})
    parts = list(words.slices(batch, limit=12))
    assert [part["text"].to_pylist() for part in parts] == [["some words", None], ["more words"]]
    assert len(released) == 2


def test_a_full_slice_needs_no_larger_tables_of_powers():
    words._powers.cache_clear()
    text = "ab " * (words.SLICE_BYTES // 3) + "c"
    assert len(text) == words.SLICE_BYTES
    hashes, firsts = words.word_hashes(pa.array([text]))
    assert len(set(hashes[:-1].tolist())) == 1 and firsts.tolist() == [0, len(hashes)]
    assert len(words._powers(20)[0]) == words.SLICE_BYTES and words._powers.cache_info().misses == 1
