"""Licence notices found through a positional index of their rare words.

The index holds, for each notice, the words of its key phrase that the fewest documents contain, with their
positions. A document is looked up by all of these words that it has. Places where all rare words of a notice
stand at the right distance from each other are candidates, and count once the whole key phrase is there.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.tables import read_table

#: Phrases that name a licence on their own.
PHRASES = {"apache": "apache license", "gpl": "general public license", "mit": "mit license"}
#: Label, notice and key phrase within it, as words.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person", "permission is hereby granted free of charge"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms"),
]
RARE_WORDS = 2
SEPARATOR = "[^0-9a-z\\x{80}-\\x{10FFFF}]+"


def _with_words(docs: DataFrame) -> DataFrame:
    """Add `_words`: runs of digits, ASCII letters in lower case and characters beyond ASCII."""
    return docs.withColumn("_words", F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATOR), ""))


def document_frequencies(docs: DataFrame) -> dict[str, int]:
    """Number of documents with each word of the key phrases, over the whole table."""
    known = sorted({w for _, _, key in NOTICES for w in key.split()})
    found = (_with_words(docs.select("text"))
             .select(F.explode(F.array_intersect("_words", F.array(*map(F.lit, known)))).alias("word"))
             .groupBy("word").count().collect())
    return dict.fromkeys(known, 0) | {r["word"]: r["count"] for r in found}


def _places(word: str, back: int = 0) -> Column:
    """Positions of a word, counted from 0, less `back`."""
    return F.filter(F.transform("_words", lambda w, i: F.when(w == word, i - back)), lambda i: i.isNotNull())


def _standing(words: list[str], start: Column) -> Column:
    """Whether the words stand one after another from `start` on."""
    return F.slice("_words", start + 1, F.lit(len(words))) == F.array(*map(F.lit, words))


def _phrase_starts(phrase: str) -> Column:
    words = phrase.split()
    return F.filter(_places(words[0]), lambda start: _standing(words, start))


def _notice(label: str, notice: str, key: str, frequency: dict[str, int]) -> Column:
    """Struct of the label and the largest share of the notice's words in place around its key phrase; else null."""
    words, phrase = notice.split(), key.split()
    rare = sorted(set(phrase), key=lambda w: (frequency[w], w))[:RARE_WORDS]
    starts = reduce(F.array_intersect, [_places(w, phrase.index(w)) for w in rare])
    starts = F.filter(starts, lambda s: (s >= 0) & _standing(phrase, s))
    before = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)

    def share(start: Column) -> Column:
        in_place = [F.coalesce((F.get("_words", start - before + i) == w).cast("int"), F.lit(0)) for i, w in enumerate(words)]
        return reduce(operator.add, in_place) / F.lit(float(len(words)))

    looked_up = reduce(operator.and_, [F.array_contains("_lookup", w) for w in rare])
    best = F.array_max(F.transform(starts, share))
    return F.when(looked_up & (F.size(starts) > 0), F.struct(F.lit(label).alias("label"), best.alias("share")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add the struct column `license` to the documents.

    Its fields: n_words, n_base (places of PHRASES), first_word and last_word (the smallest and largest start
    of these places, null without any), base_labels and labels (sorted, joined by commas, empty without any)
    and score (1 for a phrase of PHRASES, else the share of a notice's words that are in place, else 0). A
    null text has no words. An existing column `license` is replaced.
    """
    frequency = document_frequencies(docs)
    named = {w for phrase in PHRASES.values() for w in phrase.split()}
    worded = _with_words(docs.drop("license")).withColumn(
        "_lookup", F.array_intersect(F.array(*map(F.lit, sorted(frequency))), "_words"))
    worded = worded.withColumn("_likely", F.arrays_overlap("_words", F.array(*map(F.lit, sorted(named)))) | (F.size("_lookup") > 1))
    bases = F.array(*[F.struct(F.lit(label).alias("label"), _phrase_starts(phrase).alias("starts"))
                      for label, phrase in PHRASES.items()])
    notices = F.array_compact(F.array(*[_notice(*n, frequency) for n in NOTICES]))
    found = (worded.withColumn("_bases", F.when(F.col("_likely"), F.filter(bases, lambda b: F.size(b["starts"]) > 0)))
             .withColumn("_notices", F.when(F.col("_likely"), notices))
             .withColumn("_starts", F.flatten(F.coalesce(F.col("_bases.starts"), F.array().cast("array<array<int>>")))))
    base_labels = F.coalesce(F.col("_bases.label"), F.array().cast("array<string>"))
    labels = F.array_union(base_labels, F.coalesce(F.col("_notices.label"), F.array().cast("array<string>")))
    return found.withColumn("license", F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.size("_starts").cast("long").alias("n_base"),
        F.array_min("_starts").cast("long").alias("first_word"),
        F.array_max("_starts").cast("long").alias("last_word"),
        F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.when(F.size("_starts") > 0, 1.0).otherwise(F.coalesce(F.array_max("_notices.share"), F.lit(0.0))).alias("score"),
    )).drop("_words", "_lookup", "_likely", "_bases", "_notices", "_starts")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names."""
    return scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "license.*")
