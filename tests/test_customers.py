"""Customer history and merged customers: reference statements and the laws of both jobs."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from gesso.plans import customers
from gesso.sources.tables import read_table
from tests.oracle import assert_same_rows


def _folder(name):
    return tempfile.mkdtemp(prefix=f"gesso-{name}-") + "/out"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_reference(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    assert_same_rows(customers.dim_customer_history_job(spark, source), source,
                     customers.DIM_CUSTOMER_HISTORY_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_customers_equal_reference(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    assert_same_rows(customers.merge_duplicate_customers_job(spark, source), source,
                     customers.MERGE_DUPLICATE_CUSTOMERS_SQL)


def _rows(versions):
    return sorted((tuple(r)[1:] for r in versions.collect()), key=str)


def test_extracts_one_by_one_equal_all_at_once(spark, sf_small):
    extracts = read_table(spark, sf_small, "src_customer_extracts")
    at_once = customers.dim_customer_history_job(spark, sf_small)
    history = customers.CustomerHistory(spark, _folder("history"))
    times = sorted(r[0] for r in extracts.select("extracted_at").distinct().collect())
    for at in times:
        versions = history.apply(extracts.where(extracts.extracted_at == at))
    assert _rows(versions) == _rows(at_once)
    keys = [r.customer_scd_id for r in versions.collect()]
    assert len(keys) == len(set(keys))

    commits = len(history.store.commits())
    assert _rows(history.apply(extracts.where(extracts.extracted_at == times[-1]))) == _rows(at_once)
    assert len(history.store.commits()) == commits


def test_nulls_case_and_gaps_in_extracts(spark):
    # Made-up customers for the test.
    day = [dt.datetime(2024, m, 1) for m in range(1, 7)]
    rows = [(1, day[0], "Ann", "Lee", "a@x", None, "R1"), (1, day[1], "Ann", "Lee", "a@x", None, "R1"),
            (1, day[2], "Ann", "Lee", "a@x", "5", "R1"), (1, day[4], "Ann", "Lee", "a@x", None, "R1"),
            (1, day[5], "ann", "Lee", "a@x", None, "R1"), (2, day[3], "Bo", "Ray", "b@x", None, None)]
    extracts = spark.createDataFrame(rows + rows[:2], "customer_id bigint, extracted_at timestamp_ntz,"
                                     " first_name string, last_name string, email string, phone string,"
                                     " address string")
    history = customers.CustomerHistory(spark, _folder("history"))
    found = history.apply(extracts).collect()
    assert sorted((r.customer_id, r.start_date, r.phone, r.current_flag) for r in found) == [
        (1, day[0], None, False), (1, day[2], "5", False), (1, day[4], None, False),
        (1, day[5], None, True), (2, day[3], None, True)]
    late = extracts.limit(1).withColumn("extracted_at", extracts.extracted_at.cast("date").cast("timestamp_ntz"))
    assert history.apply(late).count() == len(found)
    with pytest.raises(ValueError, match="older"):
        history.apply(spark.createDataFrame([(3, day[4].replace(day=9), "Cy", "Fox", "c@x", None, None)],
                                            extracts.schema))
    assert history.apply(extracts.limit(0)).count() == len(found)


def test_orders_carry_surviving_ids(spark, sf_small):
    target = _folder("merged")
    merged = customers.merge_duplicate_customers_job(spark, sf_small, target).collect()
    source = read_table(spark, sf_small, "src_customers")
    assert sum(r.merged_records for r in merged) == source.count()
    ids = {r.customer_id for r in merged}
    mapped = {r.customer_id: r.surviving_id for r in spark.read.parquet(f"{target}/customer_map").collect()}
    assert set(mapped) == {r.customer_id for r in source.collect()} and set(mapped.values()) == ids
    orders = {r.order_id: r for r in spark.read.parquet(f"{target}/orders").collect()}
    known = {r.order_id: r for r in read_table(spark, sf_small, "src_orders").collect() if r.customer_id in mapped}
    assert {k: r.customer_id for k, r in orders.items()} == {k: mapped[r.customer_id] for k, r in known.items()}
    assert sum(r.order_count for r in merged) == len(known)
