"""Parsers, cuts and calendar parts on hand-written values."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from gesso.functions import (cut, date_parts, is_blank, normalize_email, parse_int,
                             parse_mdy_date, parse_money, phone_tail, tracked_change)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_money_rounds_half_away_from_zero(spark):
    assert _one(spark, parse_money, "1.005") == Decimal("1.01")
    assert _one(spark, parse_money, "-1.005") == Decimal("-1.01")
    assert _one(spark, parse_money, " 12 ") == Decimal("12.00")
    assert _one(spark, parse_money, "99999999.994") == Decimal("99999999.99")


def test_money_rejects_other_forms_and_overflow(spark):
    for text in ["12,50", "N/A", "", "1e5", "+5", "1.", ".5", "99999999.995", "100000000", None]:
        assert _one(spark, parse_money, text) is None, text


def test_int_accepts_padding_and_rejects_fractions(spark):
    assert _one(spark, parse_int, " 12 ") == 12
    assert _one(spark, parse_int, "-7") == -7
    for text in ["1.5", "", "abc", "2147483648", "1/2/2024", None]:
        assert _one(spark, parse_int, text) is None, text


def test_month_first_dates(spark):
    assert _one(spark, parse_mdy_date, "1/2/2024") == datetime.date(2024, 1, 2)
    assert _one(spark, parse_mdy_date, "01/02/2024") == datetime.date(2024, 1, 2)
    assert _one(spark, parse_mdy_date, "2/29/2024") == datetime.date(2024, 2, 29)
    assert _one(spark, parse_mdy_date, " 12/31/2024 ") == datetime.date(2024, 12, 31)
    for text in ["2/30/2024", "2024-03-05", "13/1/2024", "1/2/24", "", None]:
        assert _one(spark, parse_mdy_date, text) is None, text


def test_iso_week_and_calendar_year(spark):
    df = spark.createDataFrame([(datetime.date(2024, 12, 30),), (datetime.date(2021, 1, 1),)], "d date")
    rows = df.select(*[c.alias(k) for k, c in date_parts("d").items()]).collect()
    assert (rows[0]["week_of_year"], rows[0]["year"]) == (1, 2024)
    assert (rows[1]["week_of_year"], rows[1]["year"]) == (53, 2021)


def test_cut_counts_characters_and_keeps_leading_space(spark):
    name = " " + "é" * 70
    assert _one(spark, lambda c: cut(c, 64), name) == name[:64]
    assert _one(spark, lambda c: cut(c, 64), "short") == "short"


def test_blank_and_identity_normalisation(spark):
    assert _one(spark, is_blank, " \t") is True
    assert _one(spark, is_blank, None) is True
    assert _one(spark, is_blank, " x") is False
    # A made-up address and phone number for the test.
    assert _one(spark, normalize_email, "  Ann.Lee@Example.COM ") == "ann.lee@example.com"
    assert _one(spark, phone_tail, "+1 (555) 123-4567") == "1234567"
    assert _one(spark, phone_tail, "12-34") is None


def test_tracked_change_plain_and_null_safe(spark):
    df = spark.createDataFrame([(1.0, 1.0, None, "x"), (1.0, 2.0, "a", "a"), (1.0, 1.0, None, None)],
                               "p0 double, p1 double, d0 string, d1 string")
    pairs = [(F.col("p0"), F.col("p1")), (F.col("d0"), F.col("d1"))]
    rows = df.select(tracked_change(pairs).alias("plain"),
                     tracked_change(pairs, null_safe=True).alias("safe")).collect()
    assert [(r.plain, r.safe) for r in rows] == [(False, True), (True, True), (False, False)]
