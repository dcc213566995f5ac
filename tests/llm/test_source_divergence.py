"""The audit of sources against a plain Python version that looks at every term of every pair."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from gesso.llm import source_divergence


def brute_force(rows, top=200):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [w.translate(lower) for w in term.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        in_docs[lang or ""].update(set(words))
    out = {}
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in in_docs[lang].items() if n >= 3]
        groups = {s: c for (x, s), c in counts.items() if x == lang}
        groups_and_lang = groups | {None: sum(groups.values(), Counter())}
        shares = {}
        for s, c in groups_and_lang.items():
            total = sum(c[t] for t in kept)
            shares[s] = {t: 1 + 10 ** 9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        def value(p, q):
            return (p - q) * (p - q) // q

        for s in groups:
            pairs = [(sum(value(shares[s][t], shares[o][t]) for t in kept), o)
                     for o in groups if o != s]
            terms = [(value(shares[s][t], shares[None][t]), t) for t in kept
                     if groups[s][t] and shares[s][t] > shares[None][t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                for rank, (v, item) in enumerate(found[:top if part == "term" else None], 1):
                    out[lang, s, part, item] = (v, rank)
    return out


def compared(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 "text string, lang string, source string, value int, term string")
    found = source_divergence.compare_sources(docs.repartition(3), **options).collect()
    out = {(r.lang, r.source, r.part, r["item"]): (r.value, r["rank"]) for r in found}
    assert len(out) == len(found)
    return out


def test_equals_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{chr(97 + i % 26)}{'ABcé漢'[i % 5]}{chr(97 + i // 26)}" for i in range(120)]
    rows = [(" ".join(rng.choices(words, [1 / (i + 1) for i in range(120)], k=rng.randrange(60))),
             rng.choice(["en", "de"]), rng.choice(["a", "b", "c", "Z", "é", "d"])) for _ in range(150)]
    rows += rows[:20]  # repeated rows count each
    rows += [(None, "en", "a"), ("", "en", "only empty"), ("wa wa", None, None), ("x1y", "", ""),
             ("one word", "fr", "s"), ("12 34", "fr", "t"), ("don't ÀB àb", None, "u")] * 2
    rows.append(("word " * 30_000, "en", "b"))
    assert compared(spark, rows) == brute_force(rows)
    assert compared(spark, rows, top_terms=5) == brute_force(rows, top=5)


def test_no_documents(spark):
    assert compared(spark, []) == {}
