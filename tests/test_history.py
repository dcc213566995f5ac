"""Type 2 history rules on small made-up version tables."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gesso.operators.history import as_of, interval_audit
from gesso.plans.product_history import (apply_price_changes, open_product_versions,
                                         price_change_effect, update_product_by_name)

# Products, names and changes below are made up for the tests.
PRODUCTS = "product_id long, category_id long, supplier_id long, product_name string, " \
           "product_description string, price decimal(10,2), stock_quantity int"
CHANGES = "change_id long, product_name string, price decimal(10,2), " \
          "product_description string, changed_at timestamp_ntz"


def _ts(day: int) -> datetime.datetime:
    return datetime.datetime(2023, 1, day)


def _history(spark, products, changes, null_safe=False):
    versions = open_product_versions(spark.createDataFrame(products, PRODUCTS))
    out = apply_price_changes(versions, spark.createDataFrame(changes, CHANGES), null_safe=null_safe)
    return sorted(out.collect(), key=lambda r: (r.product_id, r.start_date))


def test_price_moves_open_versions_and_repeats_do_not(spark):
    rows = _history(spark, [(1, 1, 1, "Pen", "d", Decimal("10"), 5)],
                    [(1, "Pen", Decimal("12"), "d", _ts(2)), (2, "Pen", Decimal("12"), "d", _ts(3)),
                     (3, "Pen", Decimal("10"), "d", _ts(4))])
    assert [r.price for r in rows] == [Decimal("10"), Decimal("12"), Decimal("10")]
    assert [r.current_flag for r in rows] == [False, False, True]
    assert rows[0].end_date == rows[1].start_date == _ts(2)
    assert rows[1].end_date == rows[2].start_date == _ts(4)
    assert rows[2].end_date == datetime.datetime(9999, 12, 31)
    assert len({r.product_scd_id for r in rows}) == 3


def test_description_to_or_from_null_is_in_place_unless_null_safe(spark):
    products = [(1, 1, 1, "Pen", None, Decimal("10"), 5)]
    changes = [(1, "Pen", Decimal("10"), "text", _ts(2))]
    plain = _history(spark, products, changes)
    assert len(plain) == 1 and plain[0].product_description == "text"
    safe = _history(spark, products, changes, null_safe=True)
    assert [r.product_description for r in safe] == [None, "text"]


def test_late_and_repeated_changes_give_time_ordered_history(spark):
    changes = [(2, "Pen", Decimal("14"), "d", _ts(9)), (1, "Pen", Decimal("12"), "d", _ts(2)),
               (1, "Pen", Decimal("12"), "d", _ts(2)), (3, "Pen", Decimal("13"), "d", _ts(2))]
    rows = _history(spark, [(1, 1, 1, "Pen", "d", Decimal("10"), 5)], changes)
    # Of two changes at one instant the higher change id wins.
    assert [r.price for r in rows] == [Decimal("10"), Decimal("13"), Decimal("14")]


def test_changes_hit_every_product_of_the_name_and_unknown_names_do_nothing(spark):
    products = [(1, 1, 1, "Pen", "d", Decimal("10"), 5), (2, 1, 1, "Pen", "d", Decimal("11"), 5),
                (3, 1, 1, "Ink", "d", Decimal("3"), 5)]
    rows = _history(spark, products, [(1, "Pen", Decimal("11"), "d", _ts(2)),
                                      (2, "pen", Decimal("99"), "d", _ts(3))])
    by_product = {}
    for r in rows:
        by_product.setdefault(r.product_id, []).append(r.price)
    assert by_product == {1: [Decimal("10"), Decimal("11")], 2: [Decimal("11")], 3: [Decimal("3")]}


def test_history_has_one_current_version_and_no_gaps(spark):
    products = [(i, 1, 1, f"P{i % 3}", "d", Decimal(i), 1) for i in range(1, 7)]
    changes = [(i, f"P{i % 3}", Decimal(i % 4), "d" if i % 2 else None, _ts(1 + i % 20))
               for i in range(1, 40)]
    versions = apply_price_changes(open_product_versions(spark.createDataFrame(products, PRODUCTS)),
                                   spark.createDataFrame(changes, CHANGES))
    audit = interval_audit(versions, "product_id").collect()
    assert all((r.current_versions, r.gaps, r.overlaps, r.inverted) == (1, 0, 0, 0) for r in audit)
    assert as_of(versions, "2023-01-10 00:00:00").groupBy("product_id").count() \
        .where(F.col("count") != 1).count() == 0


def test_update_by_name_closes_and_opens_versions(spark):
    versions = open_product_versions(spark.createDataFrame(
        [(1, 1, 1, "Pen", "d", Decimal("10"), 5), (2, 1, 1, "Pen", "d", Decimal("29.99"), 5)],
        PRODUCTS))
    out = sorted(update_product_by_name(versions, "Pen", "29.99", "2024-06-01 00:00:00").collect(),
                 key=lambda r: (r.product_id, r.start_date))
    assert [(r.product_id, r.price, r.current_flag) for r in out] == [
        (1, Decimal("10.00"), False), (1, Decimal("29.99"), True), (2, Decimal("29.99"), True)]
    assert out[0].end_date == out[1].start_date == datetime.datetime(2024, 6, 1)


def test_a_change_before_the_current_version_fails_instead_of_vanishing(spark):
    versions = open_product_versions(spark.createDataFrame(
        [(1, 1, 1, "Pen", "d", Decimal("10"), 5)], PRODUCTS))
    later = apply_price_changes(versions, spark.createDataFrame(
        [(1, "Pen", Decimal("12"), "d", _ts(9))], CHANGES)).checkpoint()
    late = spark.createDataFrame([(2, "Pen", Decimal("11"), "d", _ts(5))], CHANGES)
    with pytest.raises(Exception, match="predates the current version"):
        apply_price_changes(later, late).collect()


def test_demand_around_price_changes_is_summed_without_copying_their_days(spark):
    day = datetime.date(2023, 6, 30)
    versions = spark.createDataFrame(
        [(1, _ts(1), Decimal("5.00")), (1, datetime.datetime(2023, 6, 30, 9), Decimal("6.00"))],
        "product_id long, start_date timestamp_ntz, price decimal(10,2)")
    # Made-up orders 29, 28 and 1 days before the change, on its day, and 28 and 29 days after it.
    orders = spark.createDataFrame(
        [(i, 1, day + datetime.timedelta(days=d), Decimal(10 ** i))
         for i, d in enumerate((-29, -28, -1, 0, 28, 29))],
        "order_id long, product_id long, order_date date, total_amount decimal(10,2)")
    found = price_change_effect(versions, orders)
    assert [tuple(r)[4:] for r in found.collect()] == [(2, Decimal("110.00"), 1, Decimal("10000.00"))]
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
