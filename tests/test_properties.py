"""Property checks: parsers against Python's exact arithmetic, keys against ranking."""

from __future__ import annotations

import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gesso.functions import parse_int, parse_money
from gesso.operators.keys import dense_keys
from gesso.plans.product_history import apply_price_changes, open_product_versions

money_texts = st.one_of(
    st.from_regex(r"\A-?[0-9]{1,10}(\.[0-9]{1,5})?\Z", fullmatch=True),
    st.text(alphabet="0123456789.,- e", max_size=8),
)


def _expected_money(text: str):
    t = text.strip(" \t\n\x0b\f\r")
    body = t[1:] if t.startswith("-") else t
    whole, _, frac = body.partition(".")
    if not whole.isdigit() or ("." in body and not frac.isdigit()):
        return None
    value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) <= Decimal("99999999.99") else None


def _expected_int(text: str):
    t = text.strip(" \t\n\x0b\f\r")
    body = t[1:] if t.startswith("-") else t
    if not body.isdigit():
        return None
    value = int(t)
    return value if -2**31 <= value < 2**31 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(money_texts, min_size=1, max_size=200))
def test_money_and_integers_match_exact_arithmetic(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_money("t").alias("m"), parse_int("t").alias("i")).collect()
    for r in rows:
        assert r.m == _expected_money(r.t), r.t
        assert r.i == _expected_int(r.t), r.t


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=6), min_size=1, max_size=300, unique=True),
       st.integers(min_value=1, max_value=9))
def test_dense_keys_equal_rank_in_code_point_order(spark, names, parts):
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(parts)
    got = {r.name: r.k for r in dense_keys(df, "k", [F.col("name")], start=5).collect()}
    ranked = sorted(names, key=lambda s: s.encode("utf-8"))
    assert got == {n: i + 6 for i, n in enumerate(ranked)}


# Made-up products and change streams for the history property.
_NAMES = ["Pen", "Ink", "Pad"]
_START = datetime.datetime(2022, 12, 31)
_OPEN = datetime.datetime(9999, 12, 31)

change_lists = st.lists(
    st.tuples(st.sampled_from(_NAMES + ["pen"]),
              st.sampled_from([Decimal("1.00"), Decimal("2.00"), Decimal("3.00")]),
              st.sampled_from([None, "a", "b"]),
              st.integers(min_value=0, max_value=5 * 24 * 4 - 1)),
    min_size=0, max_size=40)


def _sequential_history(products, changes):
    """Apply changes one at a time per product, as the rules state."""
    best = {}
    for cid, (name, price, desc, quarter) in enumerate(changes, start=1):
        t = datetime.datetime(2023, 1, 1) + datetime.timedelta(minutes=15 * quarter)
        if (name, t) not in best or best[(name, t)][0] < cid:
            best[(name, t)] = (cid, price, desc)
    out = set()
    for pid, name, price, desc in products:
        versions = [[_START, price, desc]]
        for (n, t), (_, p, d) in sorted(best.items(), key=lambda kv: kv[0][1]):
            if n != name:
                continue
            cur = versions[-1]
            if p != cur[1] or (d is not None and cur[2] is not None and d != cur[2]):
                versions.append([t, p, d])
            else:
                cur[2] = d
        for i, (start, p, d) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else _OPEN
            out.add((pid, start, end, p, d, i + 1 == len(versions)))
    return out


@settings(max_examples=6, deadline=None)
@given(change_lists)
def test_history_matches_sequential_application(spark, changes):
    products = [(1, "Pen", Decimal("1.00"), "a"), (2, "Pen", Decimal("2.00"), None),
                (3, "Ink", Decimal("3.00"), "b")]
    pdf = spark.createDataFrame(
        [(pid, 1, 1, n, d, p, 1) for pid, n, p, d in products],
        "product_id long, category_id long, supplier_id long, product_name string, "
        "product_description string, price decimal(10,2), stock_quantity int")
    rows = [(cid, n, p, d, datetime.datetime(2023, 1, 1) + datetime.timedelta(minutes=15 * q))
            for cid, (n, p, d, q) in enumerate(changes, start=1)]
    cdf = spark.createDataFrame(rows, "change_id long, product_name string, price decimal(10,2), "
                                      "product_description string, changed_at timestamp_ntz")
    got = {(r.product_id, r.start_date, r.end_date, r.price, r.product_description, r.current_flag)
           for r in apply_price_changes(open_product_versions(pdf), cdf).collect()}
    assert got == _sequential_history(products, changes)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=1, max_value=40), st.integers(min_value=0, max_value=25)),
                min_size=1, max_size=80),
       st.integers(min_value=2, max_value=30))
def test_components_match_union_find(spark, links, chain):
    from gesso.operators.graph import connected_components
    # A long path (node i shares token "c<i>" with node i+1) plus random links.
    rows = [(n, f"t{t}") for n, t in links]
    rows += [(100 + i, f"c{i}") for i in range(chain)] + [(101 + i, f"c{i}") for i in range(chain)]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(rows, "node long, token string"),
                                "node", "token").collect()}
    parent = {n: n for n, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_token = {}
    for n, t in rows:
        if t in by_token:
            a, b = find(n), find(by_token[t])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_token[t] = n
    assert got == {n: find(n) for n in parent}
