"""The mix against targets computed step by step in plain Python, and its promises."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from gesso.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, size string, copies int"


def table(spark, rows):
    return spark.createDataFrame([(i, text, source, "x", 7) for i, text, source in rows], SCHEMA)


def reshared(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Targets by giving out the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = dict.fromkeys(names, 0.0), set(names), share * sum(sizes.values())
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(target[s] - most * sizes[s], 0) for s in free)
        free = {s for s in free if target[s] < most * sizes[s]}
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
    return target


def made_up(rng, sources, docs):
    return [(i, " ".join(["w"] * min(int(rng.paretovariate(0.9) * 20), 20_000)), rng.choice(sources))
            for i in range(docs)]


@pytest.mark.parametrize("group_size", [8, 500])
def test_sources_meet_their_targets(spark, group_size):
    rng = random.Random(4)
    rows = made_up(rng, ["a"] * 6 + ["b", "c", "Z", "é", "\U0001F600", "�", None], 1500)
    rows += [(1500, None, "a"), (1501, "", "b"), (1502, " \t\n", "empty source"), (1503, "one", "tiny"),
             (1504, "a b c\x1cd", "c"), (None, "x y", "a"), (None, "x y z", None)]
    rows += [(1505, "again and again", "b")] * 40
    docs = table(spark, rows).repartition(5)
    found = mixing.mix_documents(docs, group_size=group_size).collect()
    assert len(found) == len(rows)

    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, _ in rows if i is not None}
    assert all(r["size"] == size[r.doc_id] for r in found if r.doc_id is not None)
    total, taken, smallest = defaultdict(int), defaultdict(int), defaultdict(list)
    for r in found:
        total[r.source] += r["size"]
        taken[r.source] += r.taken
        smallest[r.source].append(r["size"])
        assert r.taken == r.copies * r["size"] and 0 <= r.taken <= 2 * r["size"]
    target = reshared(total)
    for r in found:
        assert r.source_size == total[r.source]
        assert r.target == pytest.approx(target[r.source])
    for s, t in target.items():
        assert abs(taken[s] - t) <= max(smallest[s])
    if group_size > 100:  # then there are small documents to settle the last ones with
        assert abs(taken["a"] - target["a"]) <= 100

    again = mixing.mix_documents(docs.repartition(3), group_size=group_size).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    other = mixing.mix_documents(docs, group_size=group_size, seed=1).collect()
    assert sorted(map(str, other)) != sorted(map(str, found))


def test_documents_of_a_source_are_taken_alike_on_average(spark):
    rows = [(i, "w " * (1 + i % 7), "a" if i % 2 else "b") for i in range(1400)]
    docs, copies = table(spark, rows).coalesce(1), defaultdict(int)
    for seed in range(2):
        for r in mixing.mix_documents(docs, share=0.5, weights=[1], seed=seed, group_size=50).collect():
            copies[r["size"]] += r.copies
    count = defaultdict(int)
    for _, text, _ in rows:
        count[len(text.split())] += 2
    assert all(abs(copies[s] / n - 0.5) < 0.2 for s, n in count.items()), (copies, count)


def test_drawn_documents_and_empty_tables(spark):
    docs = table(spark, [(i, "a b c", "s") for i in range(20)])
    mix = mixing.mix_documents(docs)
    drawn = mixing.draw_mix(docs, mix)
    assert drawn.columns == docs.columns and drawn.count() == 30
    assert mixing.mix_documents(table(spark, [])).count() == 0
    assert mixing.mix_documents(table(spark, [(1, None, None)])).first().taken == 0
