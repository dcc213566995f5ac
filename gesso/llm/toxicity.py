"""Toxicity by a small bidirectional gated recurrent network with attention pooling.

Every word enters as two inputs, a vector for the word and one for the most telling
of its character n-grams, so inflected and unseen forms of an insult are still
recognised by their stem. A text is scored over all overlapping windows of
words and takes the highest window's score. The network is trained in numpy on
a bounded sample of labelled rows; at scoring time the inputs' part of the
gates is computed once per distinct word.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gesso.llm.common import Memory, WordTable, held_out, prepare, remembered

WINDOW, STRIDE = 32, 16  # every passage of up to 17 words is whole in some window
SIZE = 8        # hidden units of each direction
INPUT = 8       # numbers of the word vector, and of the character vector
GRAMS = 4, 6, 8  # characters in an n-gram, with the marks of a word's start and end
PRIOR = 4       # texts of the usual share of toxic ones added to every word's and n-gram's counts
SURE = 4.0      # log odds times the root of the number of texts, below which a feature may be chance
_LETTERS = regex.compile(r"[\p{L}\p{M}]+")


def plain(word: str) -> str:
    """The letters of a lower-cased word."""
    return word if word.isalpha() else "".join(_LETTERS.findall(word))


def grams_of(word: str) -> list[str]:
    marked = f"^{word}$"
    return [marked[i:i + n] for n in GRAMS for i in range(len(marked) - n + 1)]


def telling(word: str, grams: dict[str, int]) -> int:
    """The number of the word's most telling n-gram, the lowest of those known; 0 without any."""
    return min((grams[x] for x in grams_of(word) if x in grams), default=0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def run_direction(inputs: np.ndarray, mask: np.ndarray, u: np.ndarray, keep: list | None = None
                  ) -> np.ndarray:
    """Hidden states of one direction; inputs are (steps, windows, 3 * SIZE), mask (steps, windows).

    ``keep`` collects what the way back needs.
    """
    steps, n, _ = inputs.shape
    h = np.zeros((n, SIZE), inputs.dtype)
    out = np.empty((steps, n, SIZE), inputs.dtype)
    for t in range(steps):
        inner = h @ u
        gates = sigmoid(inputs[t, :, :2 * SIZE] + inner[:, :2 * SIZE])
        z, r = gates[:, :SIZE], gates[:, SIZE:]
        new = np.tanh(inputs[t, :, 2 * SIZE:] + r * inner[:, 2 * SIZE:])
        if keep is not None:
            keep.append((h, z, r, new, inner[:, 2 * SIZE:]))
        h = h + mask[t, :, None] * ((1 - z) * (new - h))
        out[t] = h
    return out


def back_direction(grads: np.ndarray, mask: np.ndarray, u: np.ndarray, keep: list
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of ``u`` from the gradients of the hidden states."""
    steps, n, _ = grads.shape
    d_inputs, d_u = np.empty((steps, n, 3 * SIZE), grads.dtype), np.zeros_like(u)
    carry = np.zeros((n, SIZE), grads.dtype)
    for t in reversed(range(steps)):
        h, z, r, new, inner = keep[t]
        d = carry + grads[t]
        on = mask[t, :, None] * d
        d_new = on * (1 - z) * (1 - new * new)
        d_z = on * (h - new) * z * (1 - z)
        d_r = d_new * inner * r * (1 - r)
        d_inputs[t] = np.concatenate([d_z, d_r, d_new], axis=1)
        d_inner = np.concatenate([d_z, d_r, d_new * r], axis=1)
        d_u += h.T @ d_inner
        carry = d - on * (1 - z) + d_inner @ u.T
    return d_inputs, d_u


def pooled(states: np.ndarray, mask: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Attention weights over the steps and the pooled state."""
    score = np.where(mask > 0, states @ v, -1e9)
    weight = np.exp(score - score.max(axis=0)) * (mask > 0)
    weight = weight / np.maximum(weight.sum(axis=0), 1e-9)
    return weight, np.einsum("tn,tnh->nh", weight, states)


@dataclass
class Network:
    """Vocabularies, n-grams from the most telling on, and parameters; ``scale`` and ``shift`` turn the highest score into log odds."""

    words: dict[str, int]
    grams: dict[str, int]
    params: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0
    key: str = field(default_factory=lambda: f"toxicity-{uuid.uuid4().hex}")

    def gates_table(self) -> WordTable:
        """For every word the inputs' share of both directions' gates."""
        p = self.params
        both = np.concatenate([p["wf"], p["wb"]], axis=1)
        bias = np.concatenate([p["bf"], p["bb"]])
        by_word = (p["word"] @ both[:INPUT] + bias).astype(np.float32)
        by_gram = (p["gram"] @ both[INPUT:]).astype(np.float32)

        grams = self.grams

        def row(word: str) -> np.ndarray:
            word = plain(word)
            return by_word[self.words.get(word, 0)] + by_gram[telling(word, grams)]

        return WordTable(row, 6 * SIZE, limit=300_000)

    def window_scores(self, rows: np.ndarray, index: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Scores of windows given as word indices (windows, steps)."""
        p, out = self.params, []
        for at in range(0, len(index), 4096):
            part, on = index[at:at + 4096].T, mask[at:at + 4096].T.astype(np.float32)
            inputs = rows[part]
            forth = run_direction(inputs[:, :, :3 * SIZE], on, p["uf"])
            back = run_direction(inputs[::-1, :, 3 * SIZE:], on[::-1], p["ub"])[::-1]
            _, state = pooled(np.concatenate([forth, back], axis=2), on, p["v"])
            out.append(state @ p["out"] + p["bias"][0])
        return np.concatenate(out) if out else np.zeros(0, np.float32)

    def highest(self, texts: list[str | None]) -> np.ndarray:
        """The highest window score of each whole text; minus infinity without words."""
        table = remembered(self.key, self.gates_table)
        best = np.full(len(texts), -np.inf)
        for i, text in enumerate(texts):
            words = text.lower().split() if text else []
            if words:
                index = table.index(words)
                at, mask = windows(len(words))
                # Texts are scored one by one only while the windows fill a batch.
                self._queue.append((i, table.rows[index], at, mask))
            if self._queue and (i == len(texts) - 1 or sum(len(x[2]) for x in self._queue) > 4096):
                self._score_queue(best)
        self._score_queue(best)
        return best

    _queue: list = field(default_factory=list, repr=False)

    def _score_queue(self, best: np.ndarray) -> None:
        if self._queue:
            owners, rows, at, mask = zip(*self._queue, strict=True)
            starts = np.cumsum([0, *map(len, rows)])
            index = np.concatenate([a + s for a, s in zip(at, starts)])
            scores = self.window_scores(np.concatenate(rows), index, np.concatenate(mask))
            np.maximum.at(best, np.repeat(owners, [len(a) for a in at]), scores)
            self._queue.clear()

    def probability(self, texts: list[str | None]) -> np.ndarray:
        return sigmoid(np.maximum(self.scale * self.highest(texts) + self.shift, -30.0))


def windows(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Word places and mask of all overlapping windows over ``n`` words."""
    starts = np.arange(0, max(1, n - (WINDOW - STRIDE)), STRIDE)
    at = starts[:, None] + np.arange(WINDOW)
    return np.minimum(at, n - 1), at < n


def _log_odds(texts: Iterable[set[str]], labels: np.ndarray, size: int) -> dict[str, float]:
    """The features most associated with either label, and by how much, the most toxic first."""
    bad, all_ = Counter(), Counter()
    for found, label in zip(texts, labels, strict=True):
        all_.update(found)
        if label:
            bad.update(found)
    share = max(labels.sum(), 1) / max(len(labels), 1)
    odds = {x: float(np.log((bad[x] + PRIOR * share) / (n + PRIOR) / share))
            for x, n in all_.items() if n > 2}
    weight = {x: abs(v) * all_[x] ** 0.5 for x, v in odds.items()}
    best = sorted((x for x, v in weight.items() if v > SURE), key=lambda x: (-weight[x], x))[:size]
    return {x: odds[x] for x in sorted(best, key=lambda x: (-odds[x], x))}


def train(texts: list[str], labels: np.ndarray, vocabulary: int = 6000, epochs: int = 4,
          batch: int = 128, rate: float = 0.01, least_steps: int = 150, text_windows: int = 3
          ) -> Network:
    """Train on labelled texts.

    A toxic text is toxic somewhere: its windows with the strongest evidence
    by word odds stand for it, at most ``text_windows`` of them. Clean texts give
    their most suspicious window and one at random. The first number of every word
    and n-gram vector starts at its log odds, so a few examples are enough; small
    samples are gone through more often, for ``least_steps`` steps in all. A fifth
    of the texts is kept to scale the scores.
    """
    rng = np.random.default_rng(11)
    same: dict[str, str] = {}  # one string for every distinct word keeps the driver small
    split = [[same.setdefault(x, x) for x in map(plain, text.lower().split())] for text in texts]
    fold = np.arange(len(texts)) % 5 == 0
    own = [i for i in range(len(texts)) if split[i] and not fold[i]]
    word_odds = _log_odds((set(split[i]) for i in own), labels[own], vocabulary)
    gram_odds = _log_odds(({g for x in set(split[i]) for g in grams_of(x)} for i in own), labels[own],
                          vocabulary)
    evidence = Memory(lambda x: max(word_odds.get(x, 0.0), 0.0, *(gram_odds.get(g, 0.0) for g in grams_of(x))))
    words, grams = ({x: i + 1 for i, x in enumerate(odds)} for odds in (word_odds, gram_odds))
    number = {"": 0}
    examples, targets = [], []
    for i in own:
        at, mask = windows(len(split[i]))
        proof = np.array([evidence[x] for x in split[i]])
        top = np.where(mask, proof[at], -9.0).max(axis=1)
        if labels[i]:
            chosen = np.flatnonzero(top >= top.max() - 0.3)[:text_windows]
        else:
            chosen = np.unique(np.append(rng.integers(len(at), size=1), top.argmax()))
        for k in chosen:
            examples.append([number.setdefault(split[i][j], len(number)) if on else -1
                             for j, on in zip(at[k], mask[k])])
            targets.append(labels[i])
    examples, targets = np.array(examples).reshape(-1, WINDOW), np.array(targets, np.float32)
    gram_at = np.array([telling(x, grams) for x in number])
    word_at = np.array([words.get(x, 0) for x in number])

    normal = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    p = {"word": normal(len(words) + 1, INPUT) / 10, "gram": normal(len(grams) + 1, INPUT) / 10,
         "wf": normal(2 * INPUT, 3 * SIZE), "wb": normal(2 * INPUT, 3 * SIZE),
         "bf": np.zeros(3 * SIZE, np.float32), "bb": np.zeros(3 * SIZE, np.float32),
         "uf": normal(SIZE, 3 * SIZE), "ub": normal(SIZE, 3 * SIZE),
         "v": normal(2 * SIZE), "out": normal(2 * SIZE), "bias": np.zeros(1, np.float32)}
    p["word"][1:, 0], p["gram"][1:, 0] = list(word_odds.values()), list(gram_odds.values())
    p["word"][0] = p["gram"][0] = 0
    first = {k: np.zeros_like(x) for k, x in p.items()}
    second = {k: np.zeros_like(x) for k, x in p.items()}
    weight = np.where(targets > 0, min(8.0, (targets == 0).sum() / max(targets.sum(), 1)), 1.0)
    step = 0
    if len(targets):
        epochs = max(epochs, -(-least_steps // -(-len(targets) // batch)))
    for epoch in range(epochs if len(targets) and targets.min() < targets.max() else 0):
        order = rng.permutation(len(targets))
        for start in range(0, len(order), batch):
            rows = order[start:start + batch]
            step += 1
            grads = _gradients(p, examples[rows], targets[rows], weight[rows], word_at, gram_at)
            now = rate * 0.5 ** (3 * epoch // epochs)
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                p[k] -= now * (first[k] / (1 - 0.9 ** step)
                               / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6))
            p["word"][0] = p["gram"][0] = 0
    network = Network(words, grams, p)
    kept = [i for i in range(len(texts)) if split[i] and fold[i]]
    if kept:
        _fit_scale(network, network.highest([texts[i] for i in kept]), labels[kept])
    return network


def _gradients(p: dict, index: np.ndarray, target: np.ndarray, weight: np.ndarray,
               word_at: np.ndarray, gram_at: np.ndarray) -> dict:
    """Gradients of the weighted log loss over a batch of windows of word numbers (-1: none)."""
    mask = (index.T >= 0).astype(np.float32)
    index = np.maximum(index.T, 0)
    distinct, place = np.unique(index, return_inverse=True)
    place = place.reshape(index.shape)
    x = np.concatenate([p["word"][word_at[distinct]], p["gram"][gram_at[distinct]]], axis=1)
    keep_f, keep_b = [], []
    forth = run_direction((x @ p["wf"] + p["bf"])[place], mask, p["uf"], keep_f)
    back = run_direction((x @ p["wb"] + p["bb"])[place][::-1], mask[::-1], p["ub"], keep_b)[::-1]
    states = np.concatenate([forth, back], axis=2)
    attention, state = pooled(states, mask, p["v"])
    error = (weight * (sigmoid(state @ p["out"] + p["bias"][0]) - target) / weight.sum()
             ).astype(np.float32)
    d_state = error[:, None] * p["out"]
    d_attention = np.einsum("tnh,nh->tn", states, d_state)
    d_score = attention * (d_attention - (attention * d_attention).sum(axis=0))
    d_states = attention[:, :, None] * d_state + d_score[:, :, None] * p["v"]
    in_f, u_f = back_direction(d_states[:, :, :SIZE], mask, p["uf"], keep_f)
    in_b, u_b = back_direction(d_states[::-1, :, SIZE:], mask[::-1], p["ub"], keep_b)
    per_word = np.zeros((len(distinct), 6 * SIZE), np.float32)
    np.add.at(per_word, place.ravel(), np.concatenate([in_f, in_b[::-1]], axis=2
                                                      ).reshape(-1, 6 * SIZE))
    d_f, d_b = per_word[:, :3 * SIZE], per_word[:, 3 * SIZE:]
    d_x = d_f @ p["wf"].T + d_b @ p["wb"].T
    d_word, d_gram = np.zeros_like(p["word"]), np.zeros_like(p["gram"])
    np.add.at(d_word, word_at[distinct], d_x[:, :INPUT])
    np.add.at(d_gram, gram_at[distinct], d_x[:, INPUT:])
    return {"word": d_word, "gram": d_gram, "wf": x.T @ d_f, "wb": x.T @ d_b, "bf": d_f.sum(axis=0),
            "bb": d_b.sum(axis=0), "uf": u_f, "ub": u_b,
            "v": np.einsum("tn,tnh->h", d_score, states), "out": state.T @ error,
            "bias": error.sum(keepdims=True)}


def _fit_scale(network: Network, highest: np.ndarray, labels: np.ndarray) -> None:
    """Logistic regression of the label on the highest score, lightly held to slope one."""
    scale, shift, y = 1.0, 0.0, labels.astype(np.float64)
    x = np.maximum(highest, -30.0)
    for _ in range(50):
        q = sigmoid(scale * x + shift)
        w = q * (1 - q)
        g = np.array([((y - q) * x).sum() - (scale - 1), (y - q).sum() - 0.1 * shift])
        h = np.array([[(w * x * x).sum() + 1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        move = np.clip(np.linalg.solve(h, g), -1, 1)
        scale, shift = max(0.1, scale + move[0]), shift + move[1]
    network.scale, network.shift = float(scale), float(shift)


def fit_toxicity(labelled: DataFrame, max_rows: int = 8000) -> Network:
    """Train on rows of (text, toxic): at most ``max_rows`` whole texts, the first in a hash order.

    Rows with a null text or label are left out.
    """
    rows = (labelled.select("text", "toxic").where("text is not null and toxic is not null")
            .orderBy(F.xxhash64("text"), "text", "toxic").limit(max_rows).toPandas())
    return train(list(rows["text"]), rows["toxic"].to_numpy(np.int64))


def toxicity(network: Network, text: Column) -> Column:
    """Probability that a whole text is toxic; 0 if it has no words."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(network.probability(texts.to_pylist()))

    return scored(text)


def score_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's whole text, having learnt from labels outside the held-out fifth."""
    prepare(spark)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic")
    sample = (labels.where(~held_out(F.col("doc_id"))).where("toxic is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(8000))
    network = fit_toxicity(docs.join(F.broadcast(sample), "doc_id"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        toxicity(network, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
