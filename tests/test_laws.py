"""Queries without a fixed output, checked against their laws or brute force."""

from __future__ import annotations

import math
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gesso import schema
from gesso.operators.checks import primary_key_violations, require_clean
from gesso.plans import audits, models, reports
from gesso.sources.tables import CommittedStore, read_table


def _orders(spark, sf):
    return read_table(spark, sf, "src_orders")


def test_identity_clusters_match_union_find(spark, sf_small):
    customers = read_table(spark, sf_small, "src_customers")
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in audits.customer_identity_clusters(customers).collect()}
    rows = customers.select("customer_id", "email", "phone").collect()
    parent = {r.customer_id: r.customer_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_token = defaultdict(list)
    for r in rows:
        by_token["e" + r.email.strip().lower()].append(r.customer_id)
        digits = "".join(ch for ch in (r.phone or "") if ch.isdigit())
        if r.phone is not None and len(digits) >= 7:
            by_token["p" + digits[-7:]].append(r.customer_id)
    for ids in by_token.values():
        for other in ids[1:]:
            union(ids[0], other)
    sizes = Counter(find(c) for c in parent)
    want = {c: (find(c), sizes[find(c)]) for c in parent}
    assert got == want


def test_distinct_customer_estimates_within_five_percent(spark, sf_mid):
    orders = _orders(spark, sf_mid)
    est = {r.order_month: r.customers for r in reports.approx_distinct_customers_by_month(orders).collect()}
    exact = {r.m: r.n for r in orders.groupBy(F.trunc("order_date", "month").alias("m"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_have_bounded_rank_error(spark, sf_small):
    orders, products, categories = (read_table(spark, sf_small, n) for n in
                                    ("src_orders", "src_products", "src_categories"))
    got = reports.approx_order_amount_quantiles(orders, products, categories).collect()
    rows = reports.orders_with_category(orders, products, categories).select(
        "category_name", "total_amount").collect()
    amounts = defaultdict(list)
    for r in rows:
        amounts[r.category_name].append(r.total_amount)
    for g in got:
        values = sorted(amounts[g.category_name])
        n = len(values)
        assert g.orders == n
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert v in values
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            slack = max(1, 0.01 * n)
            assert lo - slack <= q * n <= hi + slack, (g.category_name, q)


def test_top_products_within_error_bound(spark, sf_small):
    orders = _orders(spark, sf_small)
    got = reports.top_products_by_orders(orders).collect()
    exact = Counter(r.product_id for r in orders.select("product_id").collect())
    n = sum(exact.values())
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    assert len(got) == min(20, len(exact))
    for r in got:
        assert abs(r.est_orders - exact[r.product_id]) <= 0.001 * n
        assert exact[r.product_id] >= twentieth - 0.002 * n
    returned = {r.product_id for r in got}
    assert all(p in returned for p, c in exact.items() if c > twentieth + 0.002 * n)


def test_stratified_sample_is_repeatable_and_sized(spark, sf_mid):
    orders = _orders(spark, sf_mid)
    a = {r.order_id for r in reports.stratified_order_sample(orders).collect()}
    b = {r.order_id for r in reports.stratified_order_sample(orders.repartition(5)).collect()}
    assert a == b
    kept = reports.stratified_order_sample(orders).groupBy(F.year("order_date").alias("y")).count()
    totals = {r.y: r["count"] for r in orders.distinct().groupBy(F.year("order_date").alias("y")).count().collect()}
    for r in kept.collect():
        expected = 0.01 * totals[r.y]
        assert abs(r["count"] - expected) <= max(5, 5 * math.sqrt(expected))


def test_random_supplier_pick(spark, sf_small):
    first = audits.pick_random_supplier_job(spark, sf_small).collect()
    again = audits.pick_random_supplier_job(spark, sf_small).collect()
    assert len(first) == 1 and first == again
    picks = {tuple(audits.pick_random_supplier_job(spark, sf_small, seed=s).first()) for s in range(8)}
    assert len(picks) > 1


def test_forecast_beats_seasonal_naive_on_held_out_year(spark, sf_mid):
    orders, products, categories = (read_table(spark, sf_mid, n) for n in
                                    ("src_orders", "src_products", "src_categories"))
    forecast = {(r.category_name, r.month.month): r.forecast_orders for r in
                models.forecast_category_demand(orders, products, categories).collect()}
    actual = {(r.category_name, r.month.month, r.month.year): r.orders for r in
              models.monthly_category_orders(orders, products, categories).collect()}
    cats = {c for c, _ in forecast}
    err_model = err_naive = 0.0
    for c in cats:
        for m in range(1, 13):
            truth = actual.get((c, m, 2024), 0)
            err_model += abs(forecast[(c, m)] - truth)
            err_naive += abs(actual.get((c, m, 2023), 0) - truth)
    assert len(forecast) == 12 * len(cats)
    assert err_model < 0.9 * err_naive


def test_segments_are_numbered_by_value(spark, sf_mid):
    seg = models.customer_value_segments_job(spark, sf_mid)
    means = {r.segment: r.v for r in seg.groupBy("segment")
             .agg(F.avg(F.col("monetary").cast("double")).alias("v")).collect()}
    assert sorted(means) == [1, 2, 3, 4]
    assert [means[s] for s in sorted(means)] == sorted(means.values())


def test_delay_model_is_calibrated_on_held_out_orders(spark, sf_mid):
    tables = [read_table(spark, sf_mid, n) for n in
              ("src_orders", "src_shipments", "src_products", "src_categories")]
    examples = models.delay_examples(*tables)
    train, test = models.split_examples(examples)
    model = models.delay_pipeline().fit(train)
    mean = train.agg(F.avg("delay_days")).first()[0]
    scored = model.transform(test)
    rmse = scored.agg(F.sqrt(F.avg((F.col("predicted_delay_days") - F.col("delay_days")) ** 2))).first()[0]
    base = test.agg(F.sqrt(F.avg((F.lit(mean) - F.col("delay_days")) ** 2))).first()[0]
    # In this data the delay hardly depends on the features, so the model must
    # at least not do worse than the mean and must be right on average.
    assert rmse <= 1.01 * base
    bias = scored.agg(F.avg(F.col("predicted_delay_days") - F.col("delay_days"))).first()[0]
    assert abs(bias) < 0.5


def test_late_keyed_orders_match_block_medians(spark, sf_small):
    import datetime as dt
    orders = _orders(spark, sf_small)
    got = audits.late_keyed_orders(orders).collect()
    rows = {(r.order_id, r.order_date) for r in orders.select("order_id", "order_date").collect()}
    blocks = defaultdict(list)
    for oid, d in rows:
        blocks[oid // 1000].append((oid, d))
    late = Counter()
    total = Counter()
    for members in blocks.values():
        dates = sorted(d for _, d in members)
        median = dates[math.ceil(0.5 * len(dates)) - 1]
        month = dt.date(median.year, median.month, 1)
        total[month] += len(members)
        late[month] += sum(1 for _, d in members if (median - d).days > 60)
    assert {r.keyed_month: (r.orders, r.late_orders) for r in got} == {
        m: (total[m], late[m]) for m in total}


def test_rows_that_fail_their_check_are_never_seen(spark):
    store = CommittedStore(spark, tempfile.mkdtemp(prefix="gesso-wh-") + "/wh")
    spec = schema.DIM_CATEGORY
    rows = spark.createDataFrame([(1, "Ink", None), (1, "Glue", None)], spec.struct())

    def unique(written):
        require_clean(primary_key_violations(written, spec.name, ["category_id"]))

    with pytest.raises(ValueError, match="primary_key: 2"):
        store.append(spec, rows, "r1", check=unique)
    assert store.read(spec).isEmpty()
    store.append(spec, rows.limit(1), "r1", check=unique)
    assert store.read(spec).count() == 1
