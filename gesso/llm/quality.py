"""Quality rules: boosted trees over document statistics, behind two plain base rules.

The trees are fitted with monotonic constraints on chosen statistics, so more
symbols or more repetition can never raise a document's score, and are then
flattened into node arrays that score a whole batch of documents at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gesso.llm.common import WordTable, prepare, remembered, written

THRESHOLD = 0.5
SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\v\f\r"
UPPER = bytes(range(ord("A"), ord("Z") + 1))

# Statistics of a text, in the order of ``text_stats``.
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals",
         "n_marks", "n_digits", "n_distinct_words"]
STATS_TYPE = "struct<" + ", ".join(f"{x}: bigint" for x in STATS) + ">"

# Features of the trees with the direction in which each may move the score
# (-1: never up, 0: free).
FEATURES = {"symbols_per_word": -1, "marks_per_word": -1, "capitals_per_char": 0,
            "duplicate_lines": -1, "repeated_words": -1, "digits_per_char": 0,
            "chars_per_word": 0, "distinct_words": 0, "words": 0}


def text_stats(text: str | None, numbers: WordTable) -> list[int]:
    """Counts over a whole text; words are stretches without ASCII white space.

    ``numbers`` gives each word a number, so that three words make one exact
    key: the window positions whose key recurs mark their words as repeated.
    """
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    repeated = 0
    if n >= 3:
        at = numbers.index(words)
        if numbers.extra:  # words beyond the table's memory have a number for each occurrence
            own = {w: i for i, w in enumerate(dict.fromkeys(words))}
            at = np.fromiter(map(own.__getitem__, words), np.int64, n)
        if at.max() < 1 << 21:
            keys = (at[:-2] << 42) | (at[1:-1] << 21) | at[2:]
        else:  # a text with millions of different words: number the windows themselves
            _, keys = np.unique(np.column_stack([at[:-2], at[1:-1], at[2:]]), axis=0,
                                return_inverse=True)
            keys = keys.ravel()
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        if same.any():
            twice = np.zeros(n, bool)
            starts = order[np.append(same, False) | np.append(False, same)]
            for shift in range(3):
                twice[starts + shift] = True
            repeated = int(twice.sum())
    return [n, len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(raw) - len(raw.translate(None, UPPER)),
            text.count("!") + text.count("?"), len(raw) - len(raw.translate(None, b"0123456789")),
            len(set(words))]


def stats_matrix(texts: pa.Array) -> np.ndarray:
    """A row of statistics for every text."""
    numbers = remembered("word numbers", lambda: WordTable(lambda _: 0, 1, np.int8))
    return np.array([text_stats(x, numbers) for x in texts.to_pylist()],
                    np.int64).reshape(-1, len(STATS))


def stats(text: Column) -> Column:
    """Struct of the statistics of a whole text; a null text has none of anything."""
    @F.arrow_udf(STATS_TYPE)
    def counted(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in stats_matrix(texts).T], names=STATS)

    # Nondeterministic, so that selecting single fields does not run it for each.
    return counted.asNondeterministic()(text)


def features(s: np.ndarray) -> np.ndarray:
    """Feature matrix of a matrix of statistics."""
    n, chars, symbols, lines, repeats, capitals, marks, digits, distinct = s.T.astype(np.float64)
    words, chars = np.maximum(n, 1), np.maximum(chars, 1)
    return np.column_stack([symbols / words, marks / words, capitals / chars, lines, repeats / words,
                            digits / chars, chars / words, distinct / words, n])


@dataclass
class FlatTrees:
    """Complete binary trees of equal depth: node k has the children 2k+1 and 2k+2."""

    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    value: np.ndarray      # trees x leaves
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 40, depth: int = 3,
              rate: float = 0.2, bins: int = 64, ridge: float = 1.0, least: int = 10) -> FlatTrees:
    """Boost regression trees on the log loss with histogram splits.

    A split on a constrained feature is taken only if its sides are ordered as
    asked, and the middle between them bounds everything below, so the whole
    sum is monotonic.
    """
    inner, share = 2 ** depth - 1, float(np.clip(y.mean() if len(y) else 1.0, 1e-3, 1 - 1e-3))
    flat = FlatTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                     np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if not len(y) or y.min() == y.max():
        return flat
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
    total = np.full(len(y), flat.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        bounds = {0: (-np.inf, np.inf)}
        members = {0: np.arange(len(y))}
        for node in range(2 * inner + 1):
            rows, (low, high) = members[node], bounds[node]
            weight = lambda g, h: np.clip(g / (h + ridge), low, high)
            g, h = slope[rows].sum(), bend[rows].sum()
            if node >= inner:
                value = rate * float(weight(g, h))
                flat.value[t, node - inner] = value
                total[rows] += value
                continue
            gain = lambda g, h: 2 * g * weight(g, h) - (h + ridge) * weight(g, h) ** 2
            best = (1e-6, 0, len(cuts[0]), weight(g, h), weight(g, h))
            for f, c in enumerate(cuts):
                if not len(c):
                    continue
                left = [np.cumsum(np.bincount(binned[rows, f], w, len(c) + 1))[:-1]
                        for w in (slope[rows], bend[rows], None)]
                wl, wr = weight(left[0], left[1]), weight(g - left[0], h - left[1])
                won = gain(left[0], left[1]) + gain(g - left[0], h - left[1]) - gain(g, h)
                bad = ((left[2] < least) | (len(rows) - left[2] < least)
                       | (directions[f] * (wr - wl) < 0))
                won[bad] = -np.inf
                k = int(won.argmax())
                if won[k] > best[0]:
                    best = (won[k], f, k, wl[k], wr[k])
            _, f, k, wl, wr = best
            right = binned[rows, f] > k
            flat.feature[t, node] = f
            flat.threshold[t, node] = cuts[f][k] if k < len(cuts[f]) else np.inf
            middle = (wl + wr) / 2
            ranges = {-1: ((middle, high), (low, middle)), 1: ((low, middle), (middle, high)),
                      0: ((low, high), (low, high))}[directions[f] if k < len(cuts[f]) else 0]
            for side, part, bound in ((1, rows[~right], ranges[0]), (2, rows[right], ranges[1])):
                members[2 * node + side], bounds[2 * node + side] = part, bound
    return flat


def label_sample(labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """(doc_id, quality) of at most ``max_rows`` labelled documents, the first in a hash order.

    Null labels are left out. The bound lets the sample be broadcast.
    """
    return F.broadcast(labels.where("quality is not null").select("doc_id", "quality")
                       .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))


def fit_quality(sample: DataFrame) -> FlatTrees:
    """Fit the trees on a bounded sample of (the statistics' columns, quality)."""
    rows = sample.select(*STATS, "quality").orderBy(*STATS, "quality").toPandas()
    return fit_trees(features(rows[STATS].to_numpy(np.int64)), rows["quality"].to_numpy(np.float64),
                     list(FEATURES.values()))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def quality_score(trees: FlatTrees, *columns: Column) -> Column:
    @F.arrow_udf("double")
    def scored(*columns: pa.Array) -> pa.Array:
        return pa.array(trees.scores(features(np.column_stack([x.to_numpy() for x in columns]))))

    return scored(*columns)


def judge(found: DataFrame, trees: FlatTrees) -> DataFrame:
    """Add ``base_failed``, ``score`` and ``kept`` to rows that hold the statistics."""
    return (found.withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))
            .withColumn("score", quality_score(trees, *(F.col(x) for x in STATS)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= THRESHOLD)))


def document_stats(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every document, written once: fitting and scoring both read them."""
    prepare(docs.sparkSession)
    return written(docs.select("doc_id", stats(F.col("text")).alias("s")).select("doc_id", "s.*"),
                   "text-stats")


def judge_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics and verdict for every document, with trees fitted on the labelled ones."""
    found = document_stats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return (judge(found, fit_quality(found.join(label_sample(labels), "doc_id")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept", "score"))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> FlatTrees:
    """Fit the trees on a bounded sample of labelled documents, measuring only those texts."""
    prepare(docs.sparkSession)
    rows = docs.select("doc_id", "text").join(label_sample(labels), "doc_id")
    return fit_quality(rows.select("quality", stats(F.col("text")).alias("s"))
                       .select("quality", "s.*"))


def keep_good(docs: DataFrame, trees: FlatTrees, text: str = "text") -> DataFrame:
    """The rows whose text passes the base rules and the trees, with their columns unchanged."""
    prepare(docs.sparkSession)

    # One function for both steps, as each one in a row takes its own Python worker per task.
    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        s = stats_matrix(texts)
        failed = base_failed(s[:, STATS.index("n_words")], s[:, STATS.index("n_repeat_words")])
        return pa.array(~failed & (trees.scores(features(s)) >= THRESHOLD))

    return docs.where(good(F.col(text)))
