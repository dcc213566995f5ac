"""CSV staging: text kept exactly, files split by block, bad field counts fail."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from gesso.sources.feeds import stage_csv


def _write(folder, name, text, bom=False):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        if bom:
            f.write("﻿")
        f.write(text)


def test_fields_are_kept_as_written(spark):
    folder = tempfile.mkdtemp(prefix="gesso-csv-")
    # Made-up rows for the test: a quoted comma, a doubled quote, a leading
    # space, an empty string and a bare empty field.
    _write(folder, "a.csv", 'x,y,z\n"1,5"," lead",""\n"say ""hi""",,plain\n', bom=True)
    _write(folder, "b.csv", "x,y,z\n7,8,9\n")
    rows = sorted(stage_csv(spark, folder, ["x", "y", "z"]).collect(),
                  key=lambda r: (r.source_file, r.line_no))
    assert [tuple(r) for r in rows] == [
        ("1,5", " lead", "", "a.csv", 2),
        ('say "hi"', None, "plain", "a.csv", 3),
        ("7", "8", "9", "b.csv", 2),
    ]
    trimmed = stage_csv(spark, folder, ["x", "y", "z"], trim=True).where("line_no = 2 and source_file = 'a.csv'")
    assert trimmed.first().y == "lead"


def test_wrong_field_count_fails_the_load(spark):
    folder = tempfile.mkdtemp(prefix="gesso-csv-")
    _write(folder, "a.csv", "x,y,z\n1,2,3\n1,2\n")
    with pytest.raises(ValueError):
        stage_csv(spark, folder, ["x", "y", "z"])
    folder2 = tempfile.mkdtemp(prefix="gesso-csv-")
    _write(folder2, "a.csv", "x,y,z\n1,2,3,4\n")
    with pytest.raises(ValueError):
        stage_csv(spark, folder2, ["x", "y", "z"])


def test_line_numbers_hold_across_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="gesso-csv-")
    body = "".join(f"{i},v{i},w{i}\n" for i in range(20000))
    _write(folder, "big.csv", "x,y,z\n" + body)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = stage_csv(spark, folder, ["x", "y", "z"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 20000
    assert all(r.line_no == int(r.x) + 2 for r in rows)


def test_blank_lines_fail_the_load(spark):
    folder = tempfile.mkdtemp(prefix="gesso-csv-")
    _write(folder, "a.csv", "x,y,z\n1,2,3\n\n4,5,6\n")
    with pytest.raises(ValueError, match="blank"):
        stage_csv(spark, folder, ["x", "y", "z"])


def test_files_of_one_name_are_numbered_separately(spark):
    folders = [tempfile.mkdtemp(prefix="gesso-csv-") for _ in range(2)]
    for folder in folders:
        _write(folder, "c.csv", "x,y,z\n1,2,3\n4,5,6\n")
    rows = stage_csv(spark, folders, ["x", "y", "z"]).collect()
    assert sorted(r.line_no for r in rows) == [2, 2, 3, 3]


def _csv(value):
    if value is None:
        return ""
    return '"' + value.replace('"', '""') + '"' if value == "" or set(value) & set(',"\n\r ') else value


@pytest.mark.parametrize("block", [500, 1 << 20])
def test_records_with_line_breaks_survive_any_split(spark, block):
    rng = random.Random(block)
    texts = ["a", "", None, " b", "x\ny", "\n", 'say "hi"\n\nthere, you', "é\r\nz", '"', "tail\r", "1\n2\n3"]
    files = {f"{name}.csv": [rng.choices(texts, k=3) for _ in range(400)] for name in "ab"}
    folder = tempfile.mkdtemp(prefix="gesso-csv-")
    for name, rows in files.items():
        end = "\r\n" if name == "b.csv" else "\n"
        _write(folder, name, end.join(['x,"y\nof two lines",z'] + [
            ",".join(map(_csv, row)) for row in rows]), bom=True)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        found = stage_csv(spark, folder, ["x", "y", "z"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted((r.source_file, r.line_no, [r.x, r.y, r.z]) for r in found) == [
        (name, i, row) for name, rows in files.items() for i, row in enumerate(rows, 2)]


def test_a_quoted_field_that_never_ends_fails_the_load(spark):
    folder = tempfile.mkdtemp(prefix="gesso-csv-")
    _write(folder, "a.csv", 'x,y,z\n1,"2,3\n4,5,6\n')
    with pytest.raises(ValueError, match="never ends"):
        stage_csv(spark, folder, ["x", "y", "z"])
