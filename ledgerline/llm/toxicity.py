"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, letters that only look Latin, and digits or signs
that stand for letters. An Aho-Corasick automaton then finds all terms in one
pass. Terms inside an exception phrase do not count. The summed weights are
normalised by the length of the text and turned into a probability.

Terms, weights and the probability curve are learned from a labelled table.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read, written

THRESHOLD = 0.3
#: Most labelled rows that training reads; beyond it, those with the smallest hash of ``doc_id``.
TRAINING_ROWS = 20_000
#: A term must occur in this many toxic training texts. No share of them is asked for, which rare languages would miss.
LEAST_TEXTS = 3
#: Largest chance that a word which says nothing about toxicity is in as many toxic texts as a term.
CHANCE = 0.01
#: Least log-odds of a term.
LEAST_WEIGHT = 2.0
#: Phrases in which a term is harmless.
EXCEPTIONS = ("trash can", "trash bin", "class clown", "clown fish", "sore loser")

#: Letters of other scripts and the Latin letters they are read as.
HOMOGLYPHS = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "ё": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m",
    "н": "h", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i",
    "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
}
#: Digits and signs that stand for letters. 1 is read as i and as l, so those two letters are one here.
SUBSTITUTES = {"0": "o", "1": "i", "l": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
_WIDE = {chr(0xFF41 + k): chr(97 + k) for k in range(26)}
_FOLD = str.maketrans({c: SUBSTITUTES.get(to, to) for c, to in (HOMOGLYPHS | _WIDE).items()} | SUBSTITUTES)
_LOOSE_SIGNS = re.compile(r"[@$]+(?!\w)|(?<!\w)[@$]+(?=\s|$)")
_WORD = re.compile(r"\w+")


def fold(text: str) -> str:
    """Lower case with look-alikes and substitutes replaced; signs that end a word are not letters."""
    text = text.lower()
    if "$" in text or "@" in text:
        text = _LOOSE_SIGNS.sub(" ", text)
    return text.translate(_FOLD)


@dataclass(frozen=True)
class ToxicityModel:
    """Folded terms with their weights, folded exception phrases, and the curve's slope and offset."""

    terms: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        if len(found):
            found.make_automaton()
        return found

    def density(self, text: str, automaton) -> tuple[float, int]:
        """Weight of the terms found per root of the text's length in words, and their number."""
        if not len(automaton) or not text:
            return 0.0, 0
        text, hits, exempt = fold(text), [], []
        for last, (size, weight) in automaton.iter(text):
            start, end = last - size + 1, last + 1
            if (start and text[start - 1].isalnum()) or (end < len(text) and text[end].isalnum()):
                continue
            (exempt if weight is None else hits).append((start, end, weight))
        hits = [h for h in hits if not any(a <= h[0] and h[1] <= b for a, b, _ in exempt)]
        return sum(h[2] for h in hits) / math.sqrt(10 + text.count(" ")), len(hits)

    def probability(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * density + self.offset, -30, 30)))


def fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton's method with a small penalty on the slope."""
    beta, design = np.zeros(2), np.column_stack([x, np.ones_like(x)])
    ridge = np.diag([penalty, 1e-9]) * max(1, len(x))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve((design.T * np.maximum(p * (1 - p), 1e-9)) @ design + ridge,
                               design.T @ (y - p) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def _folded_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, toxic = [], []
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            own = {w for w in _WORD.findall(fold(text or "")) if len(w) > 2}
            words += own
            toxic += [label] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(toxic, pa.int32())], ["word", "toxic"])


def learn(docs: DataFrame, labels: DataFrame, exceptions=EXCEPTIONS, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn a model from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    Terms are the words over-represented in toxic texts, by smoothed log-odds
    and by Chernoff's bound on the chance of that.
    Equal texts count once. Without a toxic and a clean text the model has no
    terms and gives every text the share of toxic labels.
    """
    chosen = (labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = written(docs.select("doc_id", F.col("text").cast("string"))
                     .join(F.broadcast(chosen), "doc_id")  # at most ``rows`` short rows
                     .groupBy("text").agg(F.max("toxic").alias("toxic")))
    clean, toxic = (sample.filter(F.col("toxic") == k).count() for k in (0, 1))
    terms = {}
    if clean and toxic:
        odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1))
        share, t, c = toxic / (clean + toxic), F.col("t"), F.col("n") - F.col("t")
        surprise = (t * F.log(t / (F.col("n") * share))
                    + F.when(c > 0, c * F.log(c / (F.col("n") * (1 - share)))).otherwise(0.0))
        found = (sample.mapInArrow(_folded_words, "word string, toxic int").groupBy("word")
                 .agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
                 .filter(t >= LEAST_TEXTS).withColumn("w", odds)
                 .filter((F.col("w") >= LEAST_WEIGHT) & (surprise >= -math.log(CHANCE))))
        terms = {r.word: r.w for r in found.collect()}
    model = ToxicityModel(terms, tuple(fold(e) for e in exceptions))
    scored = sample.select(F.lit(None).cast("long").alias("doc_id"), "text", "toxic")
    pairs = np.array([(r.density, r.toxic) for r in _densities(scored, model, "toxic int").collect()] or [(0.0, 0)])
    slope, offset = fit_curve(pairs[:, 0], pairs[:, 1])
    return ToxicityModel(terms, model.exceptions, slope, offset)


def _densities(rows: DataFrame, model: ToxicityModel, kept: str = "") -> DataFrame:
    """``rows`` with ``text`` replaced by ``density`` and ``hits``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = [model.density(t.as_py() or "", automaton) for t in batch.column("text")]
            others = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in others), pa.array([f[0] for f in found], pa.float64()),
                 pa.array([f[1] for f in found], pa.int32())], [*others, "density", "hits"])

    return rows.mapInArrow(run, ", ".join(filter(None, ["doc_id long", kept, "density double, hits int"])))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``hits``.

    Empty and null texts get the score of a text without terms. All rows come
    back, repeated ones too.
    """
    found = _densities(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), model)
    power = F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), F.col("density") * model.slope + model.offset)))
    return (found.withColumn("score", 1 / (1 + power))
            .select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "hits"))


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, which training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score the whole ``documents`` table with a model learned from the labels outside the held-out quarter."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = learn(docs, labels.filter(~is_held_out(F.col("doc_id"))))
    return (toxicity_scores(docs, model)
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "hits"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text a model learned from ``labels`` rejects.

    Each row is judged by its own text, whatever its ``doc_id``; repeated rows
    share one fate. Null and empty texts stay unless toxic labels prevail.
    """
    model, place = learn(docs, labels), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = np.array([model.density(str(t.as_py() or ""), automaton)[0] for t in batch.column(place)])
            yield batch.filter(pa.array(model.probability(found) < threshold, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
