"""Language identification by sparse logistic regression on TF-IDF character n-grams.

A text is the mean, over the n-grams of its words, of each n-gram's inverse
document frequency: term frequency times IDF. Multinomial logistic regression
is fitted with follow-the-regularised-leader and elastic-net penalties, which
leaves most weights at exactly zero, and a temperature fitted on rows kept out
of the fit turns its scores into probabilities.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gesso.llm.common import free_name, held_out, prepare

BITS = 15
BUCKETS = 1 << BITS
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(x).isalpha() for x in range(sys.maxunicode + 1)), bool,
                       sys.maxunicode + 1)


def gram_counts(text: str | None) -> np.ndarray:
    """How often each hash bucket's character n-grams (one to three characters) occur.

    Case is ignored, and whatever stands between two words counts as one space.
    A text without letters has no n-grams.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(BUCKETS, np.int64)
    codes = np.where(letter, codes, np.uint32(32))[letter | np.append(True, letter[:-1])]
    two = codes[1:] * np.uint32(0x9E3779B1) + codes[:-1]
    three = two[1:] * np.uint32(0x85EBCA6B) + codes[:-2]
    grams = np.concatenate([codes[codes != 32], two, three]) * np.uint32(0xC2B2AE35)
    grams ^= grams >> np.uint32(15)
    return np.bincount((grams * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BITS), minlength=BUCKETS)


@dataclass
class LanguageModel:
    """Weights already multiplied by the n-grams' IDF; ``weights`` has a column per language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def scores(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        found, sure = [], np.zeros(len(texts))
        for i, text in enumerate(texts):
            counts = gram_counts(text)
            n = counts.sum()
            if not n or not self.languages:
                found.append(UNDETERMINED)
                continue
            p = softmax((counts @ self.weights / n + self.bias) / self.temperature)
            best = int(p.argmax())
            found.append(self.languages[best])
            sure[i] = p[best]
        return found, sure


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int,
                      l1: float = 0.02, l2: float = 0.02, rate: float = 1.0,
                      epochs: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Fit multinomial weights by FTRL-proximal steps; rows are (features, values, class).

    The last feature is a bias that every row has.
    """
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, -(z[at] - np.sign(z[at]) * l1)
                        / ((1.0 + np.sqrt(n[at])) / rate + l2))

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, values, label = rows[i]
            at, values = np.append(at, BUCKETS), np.append(values, 0.1)
            w = weights(at)
            error = softmax(values @ w)
            error[label] -= 1
            step = values[:, None] * error
            sigma = (np.sqrt(n[at] + step ** 2) - np.sqrt(n[at])) / rate
            z[at] += step - sigma * w
            n[at] += step ** 2
    w = weights(np.arange(BUCKETS + 1))
    return w[:-1], 0.1 * w[-1]


def fitted_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on scores of rows that were not fitted."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.1, 10, 81)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
            for t in grid]
    return float(grid[int(np.argmin(loss))])


def _document_frequencies(rows: DataFrame) -> np.ndarray:
    """In how many of the rows' texts each n-gram bucket occurs; every row counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, docs = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch["text"].to_pylist():
                found += gram_counts(text) > 0
                docs += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)),
                                          pa.array(np.append(found[at], docs))],
                                         names=["bucket", "n"])

    sums = (rows.select("text").mapInArrow(count, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    found = np.zeros(BUCKETS + 1)
    found[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return found


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang",
                  rows_per_language: int = 1000) -> LanguageModel:
    """Fit a model on labelled rows; null texts and labels are left out.

    Document frequencies count every row. The weights are fitted on at most
    ``rows_per_language`` rows of each language, a quarter of them kept for the
    temperature; only their n-gram counts reach the driver.
    """
    prepare(labelled.sparkSession)
    rows = (labelled.select(F.col(text).alias("text"), F.col(language).alias("lang"))
            .where("text is not null and lang is not null"))
    frequency = _document_frequencies(rows)
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, one in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                counts = gram_counts(one)
                at = np.flatnonzero(counts)
                n = counts[at]
                yield pa.RecordBatch.from_pylist(
                    [{"lang": name, "at": at.astype("<i4").tobytes(),
                      "n": n.astype("<i4").tobytes()}])

    # A hash range that holds about twice the texts wanted of each language, copies counted
    # once, so that a frequent language never gathers in one task.
    sizes = rows.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("n"))
    order = Window.partitionBy("lang").orderBy("h", "text")
    sample = (rows.join(F.broadcast(sizes), "lang").withColumn("h", F.xxhash64("text"))
              .where(F.pmod("h", F.lit(1 << 30)) * F.col("n") < (2 * rows_per_language) << 30)
              .select("lang", "text", "h").distinct()
              .withColumn("r", F.row_number().over(order))
              .where(F.col("r") <= rows_per_language)
              .mapInArrow(count, "lang string, at binary, n binary").toPandas())
    languages = sorted(set(sample["lang"]))
    data = []
    for name, at, n in sample.itertuples(index=False):
        at, n = np.frombuffer(at, "<i4"), np.frombuffer(n, "<i4")
        if len(at):
            data.append((at, n / n.sum() * idf[at], languages.index(name)))
    kept = [x for i, x in enumerate(data) if i % 4]
    scale = 10.0
    weights, bias = follow_the_leader([(at, scale * v, k) for at, v, k in kept], len(languages))
    rest = data[::4]
    scores = np.array([v @ weights[at] * scale + bias for at, v, _ in rest]
                      ).reshape(-1, max(1, len(languages)))
    temperature = fitted_temperature(scores, np.array([k for *_, k in rest], np.int64))
    return LanguageModel(languages, scale * weights * idf[:, None], bias, temperature)


def identify(model: LanguageModel, text: Column) -> Column:
    """Struct (lang_pred, score) of a whole text; ``und`` with score 0 if it has no letter."""
    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        found, sure = model.scores(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(sure)],
                                          names=["lang_pred", "score"])

    # Nondeterministic, so that a filter on the result does not run it a second time.
    return predicted.asNondeterministic()(text)


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    """Fit on the labelled documents outside the held-out fifth."""
    return fit_languages(docs.where(~held_out(F.col("doc_id"))))


def identify_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document's whole text; a fifth of them is held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit_on_documents(docs)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        identify(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.35,
                    text: str = "text") -> DataFrame:
    """Drop the rows whose text has no letter or no language of that probability."""
    name = free_name(docs, "language")
    found = docs.withColumn(name, identify(model, F.col(text)))
    return (found.where((F.col(name)["lang_pred"] != UNDETERMINED)
                        & (F.col(name)["score"] >= min_score)).drop(name))
