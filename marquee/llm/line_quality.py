"""Document quality from a conditional random field that labels every line good or bad.

A line is described by its own statistics and those of the lines before and after it. The chain's
forward-backward marginals tell how likely each line is good; weighted by line length, they make up the
quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.crf import ChainModel, fit_chain, fit_scale, scaled
from marquee.llm.training_rows import in_fold, labelled_texts
from marquee.llm.words import mix, slices, text_bytes, word_hashes, word_spans
from marquee.tables import read_table

SAMPLE_ROWS = 4000
FOLDS, HELD_OUT = 3, 1
BINS = 5
_KINDS = {"symbols": b"#*$%&|<>", "marks": b"!?", "stops": b".,;:", "digits": b"0123456789", "capitals": bytes(range(65, 91))}
_MEMBERS = np.stack([np.isin(np.arange(256), list(kind)) for kind in _KINDS.values()])


def line_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Statistics of every line with a word, the lines' lengths in bytes, and the index of each text's first line."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets)
    if not len(starts):
        return np.zeros((0, 9)), np.zeros(0), np.zeros(len(offsets), np.int64)
    hashes, _ = word_hashes(texts)
    breaks = np.union1d(np.flatnonzero(data == 10), offsets)
    line = np.searchsorted(breaks, starts, side="right")
    heads = np.flatnonzero(np.diff(line, prepend=-1))  # each line's first word
    tails = np.append(heads[1:], len(starts)) - 1
    words = tails - heads + 1.0
    spans = ends[tails] - starts[heads]

    counts = []
    for member in _MEMBERS:
        total = np.concatenate([[0], np.cumsum(member[data])])
        counts.append(total[ends[tails]] - total[starts[heads]])
    owner = np.searchsorted(firsts, np.arange(len(starts)), side="right").astype(np.uint64)
    # Three words in a row, all of one text; a text's last two words begin none.
    whole = np.flatnonzero(owner[:-2] == owner[2:])
    trios = mix(hashes[whole] + mix(hashes[whole + 1] + mix(hashes[whole + 2] + owner[whole])))
    _, where, copies = np.unique(trios, return_inverse=True, return_counts=True)
    again = np.zeros(len(starts))
    again[whole] = copies[where] > 1
    repeated = np.add.reduceat(again, heads)
    changed = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    distinct = np.add.reduceat(np.concatenate([[1.0], changed]), heads)
    stats = np.stack([np.log1p(words), spans / words, repeated / words, distinct / words,
                      counts[0] / words, counts[1] / words, counts[2] / words, counts[3] / words, counts[4] / spans], axis=1)
    return stats, spans.astype(float), np.searchsorted(heads, firsts)


@dataclass
class LineQualityModel:
    cuts: np.ndarray
    chain: ChainModel
    scale: tuple[float, float]

    def features(self, stats: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One indicator per statistic and bin, of the line itself and of both neighbours in its text."""
        bins = np.stack([(stats[:, i, None] >= cuts).sum(axis=1) for i, cuts in enumerate(self.cuts)], axis=1)
        width = bins.shape[1] * BINS
        # Filled in place: the indicators of all lines are by far the largest array of a fit.
        made = np.ones((len(stats), 3 * width + 1))
        own, before, after = made[:, :width], made[:, width:2 * width], made[:, 2 * width:-1]
        own[:] = (bins[:, :, None] == np.arange(BINS)).reshape(len(stats), width)
        before[1:], after[:-1] = own[:-1], own[1:]
        before[ends[:-1][ends[:-1] < len(own)]] = 0
        after[ends[1:][ends[1:] > 0] - 1] = 0
        return made

    def line_marginals(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chance of every line to be good, its length, and the index of each text's first line."""
        stats, lengths, ends = line_statistics(texts)
        return self.chain.marginals(self.features(stats, ends), ends), lengths, ends

    def goodness(self, texts: pa.Array) -> np.ndarray:
        """Length-weighted mean of the lines' marginals; 0 for a text without words."""
        good, lengths, ends = self.line_marginals(texts)
        total = np.concatenate([[0], np.cumsum(good * lengths)])[ends]
        return np.diff(total) / np.maximum(1, np.diff(np.concatenate([[0], np.cumsum(lengths)])[ends]))


def fit_line_quality(texts: pa.Array, good: np.ndarray) -> LineQualityModel:
    """Fit on texts with a label each (1 good, 0 bad), which all their lines take."""
    stats, _, ends = line_statistics(texts)
    cuts = np.quantile(stats, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T if len(stats) else np.zeros((9, BINS - 1))
    # A statistic that is 0 almost everywhere still gets bins for its other values.
    for i in range(stats.shape[1]):
        if len(other := stats[stats[:, i] > 0, i]) and cuts[i, -1] <= 0:
            cuts[i] = np.quantile(other, np.linspace(0, 0.8, BINS - 1))
    model = LineQualityModel(cuts, ChainModel(np.zeros(1), np.zeros((2, 2))), (1.0, 0.0))
    model.chain = fit_chain(model.features(stats, ends), np.repeat(good, np.diff(ends)), ends)
    model.scale = fit_scale(model.goodness(texts), good)
    return model


def score_quality(docs: DataFrame, model: LineQualityModel) -> DataFrame:
    """Quality of each document: (doc_id, score), from 0 to 1.

    Null texts and texts without words score as bad. Repeated rows are scored each; other columns are ignored.
    """
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scaled(model.goodness(part["text"]), model.scale))],
                                                 ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scores, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def document_line_quality(spark: SparkSession, data_dir: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Quality of every document, by a model that has not seen the labels of the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~in_fold(FOLDS, HELD_OUT))
    known = labelled_texts(docs, labels, "quality", sample_rows)
    model = fit_line_quality(known["text"].combine_chunks(), np.asarray(known["label"]))
    return score_quality(docs, model).select(
        "doc_id", in_fold(FOLDS, HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
