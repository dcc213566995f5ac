"""Tables with random links, against plain Python versions built from the same valid feed lines."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gesso.plans.audits import profile_columns
from gesso.plans.normalize import OperationalLoad, read_feeds


def _by(rows, key):
    found = defaultdict(list)
    for r in rows:
        found[r[key]].append(r)
    return found


def _tuples(df, *columns):
    rows = [tuple(r) for r in df.select(*columns).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def operational(spark, source):
    return OperationalLoad(*read_feeds(spark, source))


def test_orders_are_the_first_hundred_pairs(operational):
    products, customers = _by(operational.products.collect(), "product_name"), operational.customers.collect()
    lines = {(t.product_name, t.order_date, t.total_amount, p.product_id)
             for t in operational.feeds.typed.collect() for p in products[t.product_name]}
    pairs = sorted((name, date, total, c.email, c.customer_id, product)
                   for name, date, total, product in sorted(lines)[:200] for c in customers)[:100]
    found = operational.orders.orderBy("order_id").collect()
    assert [r.order_id for r in found] == list(range(1, len(pairs) + 1))
    assert [(r.product_name, r.order_date, r.total_amount, r.email, r.customer_id, r.product_id)
            for r in found] == pairs


def _shipments(typed, products, orders, dated_only):
    lowest = {name: min(p.product_id for p in rows) for name, rows in _by(products, "product_name").items()}
    by_product = _by(orders, "product_id")
    return {(o.order_id, t.shipment_date, t.status) for t in typed
            if t.shipment_date or not dated_only for o in by_product[lowest.get(t.product_name)]}


def test_shipments_attach_to_every_order_of_the_product(operational):
    expected = _shipments(operational.feeds.typed.collect(), operational.products.collect(),
                          operational.orders.collect(), dated_only=False)
    assert expected and _tuples(operational.shipments, "order_id", "shipment_date", "status") == expected


def test_profile_of_an_empty_feed_has_every_column(spark):
    empty = spark.createDataFrame([], "a string, b string")
    assert sorted(map(tuple, profile_columns(empty, ["a", "b"]).collect())) == [
        ("a", 0, 0, 0, 0, 0, None), ("b", 0, 0, 0, 0, 0, None)]
    one = empty.unionByName(spark.range(1).select(F.lit(" x").alias("a"), F.lit(None).alias("b")))
    assert sorted(map(tuple, profile_columns(one, ["a", "b"]).collect())) == [
        ("a", 1, 0, 0, 1, 1, 2), ("b", 1, 1, 0, 0, 0, None)]
