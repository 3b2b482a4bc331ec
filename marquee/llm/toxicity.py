"""Toxic spans found by a conditional random field over the words of a text.

Only whole documents carry labels, so the training words are labelled from them: a word of a toxic document
counts as toxic if it, or the way it begins, hardly ever stands in clean documents. The field then learns how
far to trust each of these signs and how toxic words follow one another. It runs over the surroundings of
words with a sign; further away only neutral words stand, which count as clean. The marginals give the
offending spans and, summed up and scaled, the score of the document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.crf import ChainModel, fit_chain, fit_scale, scaled
from marquee.llm.training_rows import in_fold, labelled_texts
from marquee.tables import read_table

SAMPLE_ROWS = 6000
FOLDS, HELD_OUT = 5, 0
REACH = 3
#: A sign must stand in this share of the toxic sample documents, and in at least so many.
LEAST_SHARE, LEAST_DOCS = 0.01, 4
STRONG = 3.5
#: Bytes of a word's beginning that count as signs besides the word itself.
STEMS = (4, 5, 6)
#: Letters in lower case, everything else within ASCII as a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

Sign = tuple[int, bytes]


def _signs(word: bytes) -> list[Sign]:
    return [(0, word), *((n, word[:n]) for n in STEMS if len(word) > n)]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


@dataclass
class ToxicityModel:
    odds: dict[Sign, float]
    chain: ChainModel
    scale: tuple[float, float]

    def __post_init__(self) -> None:
        self.begins = {sign[:STEMS[0]] for _, sign in self.odds}

    def surroundings(self, words: list[bytes]) -> list[np.ndarray]:
        """Positions of the words near a sign, in runs."""
        short = STEMS[0]
        hits = [i for i, w in enumerate(words) if w[:short] in self.begins and any(s in self.odds for s in _signs(w))]
        if not hits:
            return []
        near = np.unique(np.add.outer(hits, np.arange(-REACH, REACH + 1)))
        near = near[(near >= 0) & (near < len(words))]
        return np.split(near, np.flatnonzero(np.diff(near) > 1) + 1)

    def features(self, words: list[bytes], run: np.ndarray) -> np.ndarray:
        """Log odds of the word and of its beginnings, and the strongest sign of either neighbour."""
        own = np.array([[self.odds.get((n, words[i][:n] if n else words[i]), 0.0) for n in (0, *STEMS)] for i in run])
        top = own.max(axis=1)
        return np.column_stack([own, own > 0, top >= STRONG, np.append(top[1:], 0), np.append(0, top[:-1]), np.ones(len(run))])

    def spans(self, texts: list[list[bytes]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text, positions of words near a sign and the chance of each to be toxic."""
        runs = [self.surroundings(words) for words in texts]
        parts = [self.features(words, run) for words, own in zip(texts, runs, strict=True) for run in own]
        if not parts:
            return [(np.zeros(0, int), np.zeros(0))] * len(texts)
        chances = self.chain.marginals(np.concatenate(parts), np.cumsum([0, *map(len, parts)]))
        places = [np.concatenate(own) if own else np.zeros(0, int) for own in runs]
        return list(zip(places, np.split(chances, np.cumsum([len(p) for p in places])[:-1]), strict=True))

    def scores(self, spans: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return scaled(np.log1p([chances.sum() for _, chances in spans]), self.scale)


def fit_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit on texts with a label each (1 toxic, 0 clean); equal texts count once for the signs."""
    words = [words_of(t) for t in texts]
    once = {t: i for i, t in enumerate(texts)}.values()
    seen = {label: Counter(s for i in once if toxic[i] == label for s in {s for w in set(words[i]) for s in _signs(w)})
            for label in (1, 0)}
    n = {label: sum(toxic[i] == label for i in once) + 1 for label in (1, 0)}
    least = max(LEAST_DOCS, LEAST_SHARE * n[1])
    odds = {s: float(np.log((c + 0.5) / n[1]) - np.log((seen[0][s] + 0.5) / n[0])) for s, c in seen[1].items() if c >= least}
    odds = {s: x for s, x in odds.items() if x > 2}
    model = ToxicityModel(odds, ChainModel(np.zeros(9 + len(STEMS) * 2 - 2), np.zeros((2, 2))), (1.0, 0.0))
    parts, labels = [np.zeros((0, len(model.features([b""], np.array([0]))[0])))], [np.zeros(0)]
    for own, label in zip(words, toxic, strict=True):
        for run in model.surroundings(own):
            parts.append(model.features(own, run))
            labels.append(label * (parts[-1][:, :1 + len(STEMS)].max(axis=1) >= STRONG))
    model.chain = fit_chain(np.concatenate(parts), np.concatenate(labels), np.cumsum([0, *map(len, parts[1:])]))
    model.scale = fit_scale(np.log1p([chances.sum() for _, chances in model.spans(words)]), toxic)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of each document: (doc_id, score, spans).

    `spans` lists the words that are more likely toxic than not, with start and end in UTF-8 bytes and their
    chance. Null and empty texts score like a clean text. Repeated rows are scored each; other columns are
    ignored.
    """
    def found(text: str, places: np.ndarray, chances: np.ndarray) -> list[dict]:
        """Byte offsets of the offending words."""
        wanted, out, at = dict(zip(places[chances >= 0.5].tolist(), chances[chances >= 0.5].tolist(), strict=True)), [], 0
        if not wanted:
            return out
        plain = text.encode().translate(LETTERS)
        for i, word in enumerate(plain.split()[:max(wanted) + 1]):
            at = plain.index(word, at)
            if i in wanted:
                out.append({"start": at, "end": at + len(word), "chance": wanted[i]})
            at += len(word)
        return out

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())]))
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = part["text"].to_pylist()
                spans = model.spans([words_of(t) for t in texts])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(model.scores(spans)), pa.array([found(t or "", *s) for t, s in zip(texts, spans, strict=True)], kind)],
                    ["doc_id", "score", "spans"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {key}, score double, spans array<struct<start: long, end: long, chance: double>>")


def document_toxicity(spark: SparkSession, data_dir: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the labels of the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~in_fold(FOLDS, HELD_OUT))
    known = labelled_texts(docs, labels, "toxic", sample_rows)
    model = fit_toxicity(known["text"].to_pylist(), np.asarray(known["label"]))
    return score_toxicity(docs, model).select(
        "doc_id", in_fold(FOLDS, HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
