"""Validation of staged feed rows: quarantine reasons and typed valid rows.

Identical repeated rows (the same file line delivered twice) count once.
Values are trimmed of surrounding white space only to test them; valid rows
keep their staged text, cut to the target widths when loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gesso.functions.parse import parse_int, parse_mdy_date, parse_money
from gesso.functions.text import cut, is_blank

# Catalog rules in the order they are tested; the first broken one is the reason.
CATALOG_REQUIRED = ("category_name", "product_name", "inventory_location", "shipment_status")
CATALOG_MONEY = ("product_price", "order_total_amount")
CATALOG_INTEGER = ("product_stock_quantity", "inventory_quantity")
# People columns that the customer, supplier and employee tables require.
PEOPLE_REQUIRED = ("first_name", "last_name", "email", "supplier_name", "employee_name",
                   "employee_surname", "role")


def _any(conds):
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(True))
    return out


def catalog_reason():
    """The first catalog rule a staged row breaks, or null when it is valid."""
    missing = _any(is_blank(c) for c in CATALOG_REQUIRED)
    bad_money = _any(parse_money(c).isNull() for c in CATALOG_MONEY)
    bad_integer = _any(parse_int(c).isNull() for c in CATALOG_INTEGER)
    bad_date = (parse_mdy_date("order_date").isNull()
                | (~is_blank("shipment_date") & parse_mdy_date("shipment_date").isNull()))
    return (F.when(missing, "missing_value").when(bad_money, "bad_money")
            .when(bad_integer, "bad_integer").when(bad_date, "bad_date"))


def people_missing_column():
    """The first required people column that is null or blank, or null."""
    out = F.lit(None).cast("string")
    for c in reversed(PEOPLE_REQUIRED):
        out = F.when(is_blank(c), F.lit(c)).otherwise(out)
    return out


def catalog_quarantine(staged: DataFrame) -> DataFrame:
    """One row per invalid catalog line: source_file, line_no, reason."""
    return (staged.distinct().withColumn("reason", catalog_reason())
            .where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "reason"))


def people_quarantine(staged: DataFrame) -> DataFrame:
    """One row per invalid people line: source_file, line_no, column_name."""
    return (staged.distinct().withColumn("column_name", people_missing_column())
            .where(F.col("column_name").isNotNull())
            .select("source_file", "line_no", "column_name"))


def valid_catalog(staged: DataFrame) -> DataFrame:
    """Distinct staged catalog rows that break no rule, text as staged."""
    return staged.distinct().where(catalog_reason().isNull())


def valid_people(staged: DataFrame) -> DataFrame:
    """Distinct staged people rows that hold every required value, text as staged."""
    return staged.distinct().where(people_missing_column().isNull())


def typed_catalog(staged: DataFrame) -> DataFrame:
    """Valid catalog lines with target types and widths applied.

    Names and location are cut to 64 characters and status to 32; prices and
    totals become decimals rounded half away from zero; an empty ship date is
    null.
    """
    return valid_catalog(staged).select(
        "source_file", "line_no",
        cut("category_name", 64).alias("category_name"),
        F.col("category_description"),
        cut("product_name", 64).alias("product_name"),
        F.col("product_description"),
        parse_money("product_price").alias("price"),
        parse_int("product_stock_quantity").alias("stock_quantity"),
        parse_int("inventory_quantity").alias("inventory_quantity"),
        cut("inventory_location", 64).alias("location"),
        parse_mdy_date("order_date").alias("order_date"),
        parse_money("order_total_amount").alias("total_amount"),
        parse_mdy_date("shipment_date").alias("shipment_date"),
        cut("shipment_status", 32).alias("status"),
    )


# ------------------------------------------------------- reference SQL
# DuckDB forms of the rules above, over the staged feeds registered as views
# ``catalog_feed`` and ``people_feed``; tests compare them with the Spark rules.
def sql_trim(x: str) -> str:
    """DuckDB: the value without surrounding white space."""
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def sql_blank(x: str) -> str:
    """DuckDB: null, empty or only white space."""
    return f"({x} IS NULL OR {sql_trim(x)} = '')"


def sql_money(x: str) -> str:
    """DuckDB: the two-decimal amount of a money text, or null."""
    t = sql_trim(x)
    return (rf"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\.[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DECIMAL(10,2)) END)")


def sql_int(x: str) -> str:
    """DuckDB: the 32-bit integer of a text, or null."""
    t = sql_trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def sql_date(x: str) -> str:
    """DuckDB: the month-first date of a text, or null."""
    t = sql_trim(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(TRY_STRPTIME({t}, '%m/%d/%Y') AS DATE) END)")


CATALOG_REASON_SQL = (
    "CASE WHEN " + " OR ".join(sql_blank(c) for c in CATALOG_REQUIRED) + " THEN 'missing_value'"
    " WHEN " + " OR ".join(f"{sql_money(c)} IS NULL" for c in CATALOG_MONEY) + " THEN 'bad_money'"
    " WHEN " + " OR ".join(f"{sql_int(c)} IS NULL" for c in CATALOG_INTEGER) + " THEN 'bad_integer'"
    f" WHEN {sql_date('order_date')} IS NULL OR (NOT {sql_blank('shipment_date')}"
    f" AND {sql_date('shipment_date')} IS NULL) THEN 'bad_date' END")

QUARANTINE_CATALOG_ROWS_SQL = f"""
SELECT source_file, line_no, reason FROM (
  SELECT *, {CATALOG_REASON_SQL} AS reason FROM (SELECT DISTINCT * FROM catalog_feed))
WHERE reason IS NOT NULL
"""

PEOPLE_MISSING_SQL = ("CASE " + " ".join(f"WHEN {sql_blank(c)} THEN '{c}'" for c in PEOPLE_REQUIRED)
                      + " END")

QUARANTINE_PEOPLE_ROWS_SQL = f"""
SELECT source_file, line_no, column_name FROM (
  SELECT *, {PEOPLE_MISSING_SQL} AS column_name FROM (SELECT DISTINCT * FROM people_feed))
WHERE column_name IS NOT NULL
"""

VALID_PEOPLE_SQL = f"SELECT * FROM (SELECT DISTINCT * FROM people_feed) WHERE ({PEOPLE_MISSING_SQL}) IS NULL"

TYPED_CATALOG_SQL = f"""
SELECT source_file, line_no, substring(category_name, 1, 64) AS category_name,
       category_description, substring(product_name, 1, 64) AS product_name,
       product_description, {sql_money('product_price')} AS price,
       {sql_int('product_stock_quantity')} AS stock_quantity,
       {sql_int('inventory_quantity')} AS inventory_quantity,
       substring(inventory_location, 1, 64) AS location, {sql_date('order_date')} AS order_date,
       {sql_money('order_total_amount')} AS total_amount,
       {sql_date('shipment_date')} AS shipment_date, substring(shipment_status, 1, 32) AS status
FROM (SELECT DISTINCT * FROM catalog_feed) WHERE ({CATALOG_REASON_SQL}) IS NULL
"""
