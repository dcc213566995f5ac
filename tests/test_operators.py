"""Keys, joins, checks and conformance on small made-up frames."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gesso import schema
from gesso.operators.checks import (column_violations, foreign_key_violations,
                                    primary_key_violations, require_clean, table_report)
from gesso.operators.conform import apply_defaults, conform
from gesso.operators.graph import connected_components
from gesso.operators.joins import anti_join_new, assign_random, attach_picked, lowest_id_by, random_pick
from gesso.operators.keys import dense_keys
from gesso.session import releasing, stored


# Every frame below is made up for the test.


def test_dense_keys_do_not_depend_on_partitioning(spark):
    rows = [(f"n{i:03d}",) for i in range(200)]
    one = dense_keys(spark.createDataFrame(rows, "name string").coalesce(1), "k", ["name"])
    many = dense_keys(spark.createDataFrame(rows, "name string").repartition(7), "k", ["name"],
                      partitions=5)
    a = sorted((r.name, r.k) for r in one.collect())
    b = sorted((r.name, r.k) for r in many.collect())
    assert a == b
    assert sorted(k for _, k in a) == list(range(1, 201))
    assert dict(a)["n000"] == 1


def test_dense_keys_continue_a_numbering(spark):
    df = spark.createDataFrame([("b",), ("a",)], "name string")
    assert sorted((r.name, r.k) for r in dense_keys(df, "k", ["name"], start=10).collect()) == [
        ("a", 11), ("b", 12)]


def test_anti_join_keeps_repeats_and_null_keys(spark):
    src = spark.createDataFrame([(1, "x"), (2, "x"), (3, None)], "id int, k string")
    target = spark.createDataFrame([("y",), (None,)], "k string")
    plain = sorted(r.id for r in anti_join_new(src, target, ["k"]).collect())
    safe = sorted(r.id for r in anti_join_new(src, target, ["k"], null_safe=True).collect())
    assert plain == [1, 2, 3]
    assert safe == [1, 2]


def test_lowest_id_wins_for_a_shared_name(spark):
    df = spark.createDataFrame([(5, "a"), (2, "a"), (9, "b")], "id int, name string")
    got = {r.name: (r.id, r.n) for r in lowest_id_by(df, "name", "id", count_col="n").collect()}
    assert got == {"a": (2, 2), "b": (9, 1)}


def test_random_pick_is_repeatable_and_layout_free(spark):
    rows = [(i, f"s{i}") for i in range(50)]
    a = random_pick(spark.createDataFrame(rows, "id int, name string").coalesce(1), 42).collect()
    b = random_pick(spark.createDataFrame(rows, "id int, name string").repartition(6), 42).collect()
    c = random_pick(spark.createDataFrame(rows, "id int, name string"), 7).collect()
    assert a == b and len(a) == 1
    assert len(c) == 1


def test_picked_name_joins_every_row_bearing_it(spark):
    products = spark.createDataFrame([(1,), (2,)], "product_id int")
    suppliers = spark.createDataFrame([(10, "same"), (11, "same"), (12, "same")],
                                      "supplier_id int, supplier_name string")
    assert attach_picked(products, suppliers, "supplier_name", 42).count() == 6


def test_random_assignment_spreads_over_the_table(spark):
    lines = spark.range(3000).withColumnRenamed("id", "line")
    table = spark.createDataFrame([(i + 1, f"c{i}") for i in range(10)], "k long, name string")
    drawn = assign_random(lines, table, "k", 42, ["line"])
    counts = [r["count"] for r in drawn.groupBy("k").count().collect()]
    assert drawn.count() == 3000 and len(counts) == 10
    assert all(abs(c - 300) < 6 * (3000 * 0.1 * 0.9) ** 0.5 for c in counts)


def test_key_checks_count_each_violating_row(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None), (3, "x" * 65)],
                               "category_id long, category_name string")
    pk = primary_key_violations(df, "categories", ["category_id"]).first()["n_rows"]
    assert pk == 3
    cols = {(r.column_name, r.rule): r.n_rows for r in
            column_violations(df.withColumn("category_description", F.lit(None).cast("string")),
                              schema.CATEGORIES).collect()}
    assert cols[("category_name", "not_null")] == 1
    assert cols[("category_name", "width")] == 1
    parent = spark.createDataFrame([(1,)], "category_id long")
    child = spark.createDataFrame([(1,), (7,), (None,)], "category_id long")
    fk = foreign_key_violations(child, "products", "category_id", parent, "categories",
                                "category_id").first()["n_rows"]
    assert fk == 1


def test_require_clean_raises_on_violations(spark):
    bad = spark.createDataFrame([(1, "a", None), (1, "b", None)],
                                "category_id long, category_name string, category_description string")
    with pytest.raises(ValueError):
        require_clean(table_report({"categories": bad}, schema.SPECS))


def test_conform_casts_by_name_and_keeps_empty_typed(spark):
    text = spark.createDataFrame([("x", "1", "2.50")], "name string, id string, price string")
    spec = schema.TableSpec("t", (schema.Col("id", "bigint"), schema.Col("price", "decimal(10,2)"),
                                  schema.Col("name", "string")), ("id",))
    out = conform(text, spec)
    assert out.columns == ["id", "price", "name"]
    assert out.dtypes == [("id", "bigint"), ("price", "decimal(10,2)"), ("name", "string")]
    empty = conform(text.limit(0), spec)
    assert empty.count() == 0 and empty.dtypes == out.dtypes
    with pytest.raises(Exception):
        conform(spark.createDataFrame([("x", "one", "1")], "name string, id string, price string"),
                spec).collect()


def test_defaults_fill_absent_columns_only(spark):
    spec = schema.TableSpec("t", (schema.Col("id", "bigint"),
                                  schema.Col("flag", "boolean", default=True)), ("id",))
    absent = apply_defaults(spark.createDataFrame([(1,)], "id long"), spec).first()
    present = apply_defaults(spark.createDataFrame([(2, None)], "id long, flag boolean"), spec).first()
    assert absent.flag is True and present.flag is None


def test_components_follow_links_transitively(spark):
    links = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"),
                                   (5, "e"), (6, "e"), (6, "f"), (7, "f")], "node long, token string")
    got = {r.node: r.component for r in connected_components(links, "node", "token").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 5}


def test_stored_tables_are_columnar_and_leave_with_their_block(spark):
    with releasing(spark):
        inside = stored(spark.range(5))
        assert inside.count() == 5
        files = inside.inputFiles()
        assert files and all(f.endswith(".parquet") for f in files)
    outside = stored(spark.range(3))
    with releasing(spark):
        pass
    assert outside.count() == 3
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        spark.read.parquet(*files).count()
