"""Whole pipelines: empty feeds, reruns and declared schemas."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest

from gesso import schema
from gesso.plans.normalize import load_shop_from_csv
from gesso.sources.tables import read_snapshot
from gesso.streaming.common import run
from gesso.streaming.prices import CHANGES_SCHEMA, PriceHistoryStream


def _target():
    return tempfile.mkdtemp(prefix="gesso-snapshot-") + "/out"


def _feed(name, records):
    """A folder with CSV files: a header and records of twelve fields."""
    folder = tempfile.mkdtemp(prefix=f"gesso-{name}-")
    for file, rows in records.items():
        with open(os.path.join(folder, file), "w", encoding="utf-8", newline="") as f:
            f.write(",".join(f"c{i}" for i in range(12)) + "\n" + "".join(r + "\n" for r in rows))
    return folder


def _staged_files(spark):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return {f for f in glob.glob(f"{root}/rdd-*/**", recursive=True) if os.path.isfile(f)}


def test_shop_loads_from_csv_paths(spark):
    # Made-up shop records; the descriptions and the address hold line breaks.
    paint = 'Paint,For\xa0walls,Red,"Bright\nand ""warm""\n",1.5,10,3,Aisle 1,1/2/2024,3.00,1/5/2024,Shipped'
    catalog = _feed("catalog", {
        "a.csv": [paint, paint, paint.replace("1.5", "N/A"), paint.replace("Red", '"Blue, dark"')],
        "b.csv": [paint.replace("1/2/2024", "2/30/2024")], "header only.csv": []})
    people = _feed("people", {"p.csv": [
        'Ann,Lee,a@x,,"1 Road\nTown",Acme,,,Bo,Ray,Clerk,', ',Lee,a@x,,,Acme,,,Bo,Ray,Clerk,']})
    target, before = _target(), _staged_files(spark)
    account = {tuple(r) for r in load_shop_from_csv(spark, catalog, people, target).collect()}
    assert account == {("catalog", "a.csv", 4, 1, 3), ("catalog", "b.csv", 1, 1, 0),
                       ("catalog", "header only.csv", 0, 0, 0), ("people", "p.csv", 2, 1, 1)}
    tables = read_snapshot(spark, target, schema.OPERATIONAL)
    assert {(r.product_name, r.product_description) for r in tables["products"].collect()} == {
        ("Red", 'Bright\nand "warm"\n'), ("Blue, dark", 'Bright\nand "warm"\n')}
    assert [r.address for r in tables["customers"].collect()] == ["1 Road\nTown"]
    assert {tuple(r) for r in spark.read.parquet(f"{target}/_quarantine/catalog").collect()} == {
        ("a.csv", 4, "bad_money"), ("b.csv", 2, "bad_date")}
    assert _staged_files(spark) == before  # only the snapshot and what was set aside remain

    again = _target()
    load_shop_from_csv(spark, [f"{catalog}/b.csv", f"{catalog}/a.csv"], people, again)
    for name, table in read_snapshot(spark, again, schema.OPERATIONAL).items():
        assert table.exceptAll(tables[name]).isEmpty() and tables[name].exceptAll(table).isEmpty(), name


def test_a_wrong_field_count_writes_nothing(spark):
    target = _target()
    with pytest.raises(ValueError, match="field count"):
        load_shop_from_csv(spark, _feed("catalog", {"a.csv": ["1,2"]}), _feed("people", {}), target)
    assert not os.path.exists(target)


def test_price_stream_keeps_a_name_bucket_in_one_file(spark):
    """A bucket's closed and new versions are computed apart and still land in one file."""
    folder = tempfile.mkdtemp(prefix="gesso-prices-")
    products = spark.createDataFrame(
        [(i, 1, 1, f"brush {i}", "round", Decimal(5), 1) for i in range(40)], schema.PRODUCTS.struct())
    changes = spark.createDataFrame(
        [(i, f"brush {i}", Decimal(6), "round", datetime(2024, 3, 1)) for i in range(40)], CHANGES_SCHEMA)
    changes.write.parquet(f"{folder}/in")
    stream = PriceHistoryStream(spark, products, f"{folder}/state")
    run(stream.start(f"{folder}/in", f"{folder}/progress"))
    for table in ("changes/batch=0", "dim/run=0"):
        buckets = glob.glob(f"{folder}/state/{table}/bucket=*")
        assert len(buckets) > 1
        assert all(len(glob.glob(f"{b}/*.parquet")) == 1 for b in buckets)
    prices = stream.versions().groupBy("price").count().collect()
    assert {int(r["price"]): r["count"] for r in prices} == {5: 40, 6: 40}
