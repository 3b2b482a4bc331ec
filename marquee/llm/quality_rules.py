"""Quality rules learned from labelled documents and applied as ordered Spark conditions.

Each text is described by a few statistics of its words and lines. Sequential covering grows one conjunction
of thresholds at a time that picks out low-quality documents, prunes it on rows kept back for that, and goes
on with the documents that no rule has caught yet. The rules read as plain sentences about a text, such as
"symbols per word >= 0.6 and words >= 35".
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.tables import read_table

SAMPLE_ROWS = 4000
WINDOW = 8
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
SPACE = " \t\n\u000b\f\r"
FEATURES = ["words", "word_length", "symbols_per_word", "capitals_per_char", "repeated_words", "repeated_lines"]


def _joined(hashes: Column, shift: int) -> Column:
    """Hash of each element with the one `shift` places on."""
    left = F.greatest(F.size(hashes) - shift, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), left), F.slice(hashes, F.lit(1 + shift), left), lambda a, b: F.xxhash64(a, b))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the struct column `_stats` of word and line statistics; a null text counts as empty.

    Repeated words are those inside windows of eight words that stand in the text more than once. Windows
    are compared by hash; only texts with an equal pair are sorted to find where the windows lie.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\x09-\\x0D]"))
    staged = (docs.withColumn("_words", F.when(trimmed == "", F.array().cast("array<string>"))
                              .otherwise(F.split(trimmed, "[ \\x09-\\x0D]+")))
              .withColumn("_lines", lines)
              .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))))
    for shift in (1, 2, 4):
        staged = staged.withColumn("_hashes", _joined(F.col("_hashes"), shift))
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    staged = staged.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def twice(x: Column, i: Column) -> Column:
        return (F.coalesce(F.get("_sorted", i - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get("_sorted", i + 1)["h"] == x["h"], F.lit(False)))

    starts = F.sort_array(F.transform(F.filter("_sorted", twice), lambda x: x["i"]))
    staged = staged.withColumn("_starts", starts)
    steps = F.zip_with(F.slice("_starts", F.lit(1), F.size("_starts") - 1), F.slice("_starts", F.lit(2), F.size("_starts") - 1),
                       lambda a, b: F.least(F.lit(WINDOW), b - a))
    covered = F.when(F.col("_starts").isNull(), 0).otherwise(F.aggregate(steps, F.lit(WINDOW), lambda total, x: total + x))
    return staged.withColumn("_stats", F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long").alias("n_capitals"),
    )).drop("_words", "_lines", "_hashes", "_sorted", "_starts")


def features() -> dict[str, Column]:
    """The quantities that rules speak of, from `_stats`."""
    s = F.col("_stats")
    words, chars = F.greatest(s["n_words"], F.lit(1)), F.greatest(s["word_chars"], F.lit(1))
    return dict(zip(FEATURES, [
        s["n_words"].cast("double"), s["word_chars"] / words, s["n_symbols"] / words, s["n_capitals"] / chars,
        s["n_repeat_words"] / words, s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1))], strict=True))


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.feature] >= self.threshold if self.at_least else rows[self.feature] < self.threshold

    def column(self) -> Column:
        value = features()[self.feature]
        return value >= self.threshold if self.at_least else value < self.threshold


Rule = tuple[Condition, ...]


def _caught(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(operator.and_, [c.holds(rows) for c in rule], np.ones(len(rows["words"]), bool))


def _grown(rows: dict[str, np.ndarray], bad: np.ndarray, open_rows: np.ndarray, longest: int) -> Rule:
    """Add the condition with the largest information gain until only low-quality rows are caught."""
    rule: Rule = ()
    inside = open_rows.copy()
    while len(rule) < longest and (inside & ~bad).any() and (inside & bad).any():
        before = np.log2((inside & bad).sum() / inside.sum())
        best, gain = None, 1e-9
        for name, values in rows.items():
            for threshold in np.unique(np.quantile(values[inside], np.linspace(0.02, 0.98, 49))):
                for at_least in (True, False):
                    condition = Condition(name, at_least, float(threshold))
                    caught = inside & condition.holds(rows)
                    hits = (caught & bad).sum()
                    if hits and (found := hits * (np.log2(hits / caught.sum()) - before)) > gain:
                        best, gain = condition, found
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(rows)
    return rule


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, longest: int = 3,
                most: int = 12) -> list[Rule]:
    """Ordered rules that catch low-quality rows, each right for at least `precision` of the rows kept back.

    Every third row is kept back for pruning: a rule loses its last conditions as long as that does not
    lower its worth there. Learning ends when the next rule is not precise enough or catches under 3 rows.
    """
    back = np.arange(len(bad)) % 3 == 2
    open_rows, rules = np.ones(len(bad), bool), []

    def worth(rule: Rule) -> tuple[float, int]:
        caught = _caught(rule, rows) & open_rows & back
        right = int((caught & bad).sum())
        return (right + 0.5) / (caught.sum() + 1), right

    while len(rules) < most and (open_rows & bad).any():
        rule = _grown(rows, bad, open_rows & ~back, longest)
        if not rule:
            break
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth)
        caught = _caught(rule, rows) & open_rows
        if caught.sum() < 3 or (caught & bad).sum() < precision * caught.sum():
            break
        rules.append(rule)
        open_rows &= ~caught
    return rules


def rules_from_labels(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn rules from at most `sample_rows` labelled documents (`quality`: 1 good, 0 bad), drawn by hash of doc_id."""
    chosen = (labels.where("doc_id is not null and quality is not null").select(F.col("doc_id").alias("_id"), "quality")
              .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))
    known = with_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")))
    found = known.select("_id", "quality", *[c.alias(n) for n, c in features().items()]).collect()
    found.sort(key=lambda r: hash(r["_id"] * 2654435761 % 2**32))
    rows = {name: np.array([r[name] for r in found], float) for name in FEATURES}
    return learn_rules(rows, np.array([r["quality"] == 0 for r in found], bool))


def base_failed() -> Column:
    """Too few words, or too large a share of them in repeated windows."""
    s = F.col("_stats")
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])


def verdict(rules: list[Rule]) -> Column:
    """Whether a document stays: one condition after another, the first that holds decides."""
    decision = F.when(base_failed(), False)
    for rule in rules:
        decision = decision.when(reduce(operator.and_, [c.column() for c in rule]), False)
    return decision.otherwise(True)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that no rule rejects. Rows with null or empty text go; repeated rows are judged alike."""
    # The row number makes the column fixed where it stands. Otherwise the optimiser moves the filter below the
    # statistics and writes them out again for every condition.
    stays = verdict(rules_from_labels(docs, labels)) & (F.monotonically_increasing_id() >= 0)
    return with_statistics(docs).withColumn("_stays", stays).where("_stays").select(docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether it stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = rules_from_labels(docs, read_table(spark, data_dir, "labels"))
    return with_statistics(docs).select(
        "doc_id", *[F.col("_stats")[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed().alias("base_failed"), verdict(rules).alias("kept"))
