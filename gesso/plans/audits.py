"""Audits of the operational source and the staged feeds.

Constraint checks the source database would have enforced, profiles of what
validation must handle, and the identity collisions that make business-key
matching multiply or split rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gesso import schema
from gesso.functions.parse import parse_int, parse_mdy_date, parse_money
from gesso.functions.text import cut, normalize_email, phone_tail, trim_ws
from gesso.operators.checks import (column_violations, foreign_key_violations,
                                    primary_key_violations)
from gesso.operators.graph import connected_components
from gesso.operators.joins import lowest_id_by, random_pick
from gesso.plans import validate
from gesso.session import run_dir
from gesso.sources.feeds import CATALOG_COLUMNS
from gesso.sources.tables import count_tables, read_id_ranges, read_table, write_snapshot

SOURCE_TABLES = ("categories", "suppliers", "products", "customers", "employees", "inventory",
                 "orders", "shipments")


def read_source(spark: SparkSession, source_dir: str,
                names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """The operational extracts of a source folder, keyed by operational name."""
    return {n: read_table(spark, source_dir, schema.SOURCE_PREFIX + n) for n in names}


# ----------------------------------------------------------- source checks
def list_source_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open every operational extract and report (table_name, row_count)."""
    return count_tables(read_source(spark, source_dir))


def check_source_primary_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per extract whose primary key is null or repeated."""
    tables = read_source(spark, source_dir)
    parts = [primary_key_violations(df, name, schema.SPECS[name].primary_key)
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", "column_name", "n_rows")


def check_source_foreign_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows per foreign key whose reference is missing from the parent extract."""
    tables = read_source(spark, source_dir)
    parts = []
    for name in SOURCE_TABLES:
        for fk in schema.SPECS[name].foreign_keys:
            parts.append(foreign_key_violations(tables[name], name, fk.column,
                                                tables[fk.parent], fk.parent, fk.parent_column))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "parent_table", "n_rows")


def check_source_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null and width violations of every constrained extract column."""
    tables = read_source(spark, source_dir)
    parts = [column_violations(df, schema.SPECS[name], name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "rule", "n_rows")


# -------------------------------------------------------- repeated deliveries
REPEATABLE = (("src_orders", "order_id"), ("src_shipments", "shipment_id"),
              ("price_changes", "change_id"))


def dedupe_repeated_deliveries(spark: SparkSession, tables: dict[str, DataFrame],
                               target: str) -> DataFrame:
    """Write each table without identical repeats; report rows in, out and removed."""
    deduped = {name: df.distinct() for name, df in tables.items()}
    write_snapshot(deduped, target)
    parts = []
    for name, df in tables.items():
        written = spark.read.parquet(f"{target}/{name}")
        rows_in = df.agg(F.count(F.lit(1)).alias("rows_in"))
        rows_out = written.agg(F.count(F.lit(1)).alias("rows_out"))
        parts.append(rows_in.crossJoin(rows_out).select(
            F.lit(name).alias("table_name"), "rows_in", "rows_out",
            (F.col("rows_in") - F.col("rows_out")).alias("removed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_repeated_deliveries_job(spark: SparkSession, source_dir: str,
                                   target: str | None = None) -> DataFrame:
    """Deduplicate the at-least-once extracts of a source folder."""
    tables = {name: read_table(spark, source_dir, name) for name, _ in REPEATABLE}
    return dedupe_repeated_deliveries(spark, tables, target or run_dir(spark, "deduped"))


# ------------------------------------------------------------- feed profile
def profile_columns(df: DataFrame, columns) -> DataFrame:
    """Per text column: rows, nulls, blanks, leading spaces, distinct values, longest value.

    The columns are unpivoted to (column_name, value) and counted per value
    first, so the exact distinct counts come from one partially aggregated
    shuffle instead of one per column. Without rows every count is 0.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("cell")).select("cell.column_name", "cell.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(trim_ws("value") == "", F.col("n"))), F.lit(0)).cast("bigint").alias("blanks"),
        F.coalesce(F.sum(F.when(F.col("value").startswith(" "), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("leading_space"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_length"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").fillna(0, [c for c in found.columns if c != "max_length"])


def catalog_feed_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the twelve staged catalog columns and the file name."""
    feed = read_table(spark, source_dir, "catalog_feed")
    return profile_columns(feed, [*CATALOG_COLUMNS, "source_file"])


# -------------------------------------------------------------- feed parsing
def _distinct_texts(feed: DataFrame, columns) -> DataFrame:
    parts = [feed.select(F.col(c).alias("raw_text")) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("raw_text").isNotNull()).distinct()


def parse_feed_quantities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw quantity text and its integer value (null if not one)."""
    feed = read_table(spark, source_dir, "catalog_feed")
    texts = _distinct_texts(feed, ["product_stock_quantity", "inventory_quantity"])
    return texts.select("raw_text", parse_int("raw_text").alias("quantity"))


def parse_feed_money_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw price or total text and its two-decimal amount (or null)."""
    feed = read_table(spark, source_dir, "catalog_feed")
    texts = _distinct_texts(feed, ["product_price", "order_total_amount"])
    return texts.select("raw_text", parse_money("raw_text").alias("amount"))


def parse_feed_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw order or ship date text and its month-first date (or null)."""
    feed = read_table(spark, source_dir, "catalog_feed")
    texts = _distinct_texts(feed, ["order_date", "shipment_date"])
    return texts.select("raw_text", parse_mdy_date("raw_text").alias("parsed"))


def truncate_to_width_job(spark: SparkSession, source_dir: str, width: int = 64) -> DataFrame:
    """Each distinct product name, its cut to ``width`` characters and whether it lost any."""
    feed = read_table(spark, source_dir, "catalog_feed")
    names = _distinct_texts(feed, ["product_name"])
    return names.select("raw_text", cut("raw_text", width).alias("cut"),
                        (cut("raw_text", width) != F.col("raw_text")).alias("truncated"))


# --------------------------------------------------------------- quarantine
def quarantine_catalog_rows_job(spark: SparkSession, source_dir: str,
                                target: str | None = None) -> DataFrame:
    """Invalid catalog lines with the first rule each breaks, written beside the load."""
    out = target or run_dir(spark, "quarantine")
    rows = validate.catalog_quarantine(read_table(spark, source_dir, "catalog_feed"))
    write_snapshot({"catalog": rows}, out)
    return spark.read.parquet(f"{out}/catalog")


def quarantine_people_rows_job(spark: SparkSession, source_dir: str,
                               target: str | None = None) -> DataFrame:
    """People lines lacking a required value, with the first such column."""
    out = target or run_dir(spark, "quarantine")
    rows = validate.people_quarantine(read_table(spark, source_dir, "people_feed"))
    write_snapshot({"people": rows}, out)
    return spark.read.parquet(f"{out}/people")


# ------------------------------------------------------------- collisions
def email_case_collisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised emails held by several customer records."""
    customers = read_table(spark, source_dir, "src_customers")
    return (customers.withColumn("normalized_email", normalize_email("email"))
            .groupBy("normalized_email")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.count_distinct("email").alias("n_variants"),
                 F.min("customer_id").alias("min_customer_id"))
            .where(F.col("n_customers") >= 2))


def supplier_name_collisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier names (exact) shared by several supplier records."""
    suppliers = read_table(spark, source_dir, "src_suppliers")
    return (suppliers.groupBy("supplier_name")
            .agg(F.count(F.lit(1)).alias("n_suppliers"),
                 F.count_distinct("country").alias("n_countries"),
                 F.min("supplier_id").alias("min_supplier_id"))
            .where(F.col("n_suppliers") >= 2))


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customer records linked by normalised email or phone tail.

    Returns customer_id, cluster_id (lowest id in the cluster), cluster_size.
    """
    email_links = customers.select("customer_id",
                                   F.concat(F.lit("e:"), normalize_email("email")).alias("token"))
    phone_links = (customers.select("customer_id",
                                    F.concat(F.lit("p:"), phone_tail("phone")).alias("token"))
                   .where(F.col("token").isNotNull()))
    own = customers.select("customer_id",
                           F.concat(F.lit("c:"), F.col("customer_id").cast("string")).alias("token"))
    labels = connected_components(email_links.unionByName(phone_links).unionByName(own)
                                  .where(F.col("customer_id").isNotNull()),
                                  "customer_id", "token")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size")


def customer_identity_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer records grouped into persons or households."""
    return customer_identity_clusters(read_table(spark, source_dir, "src_customers"))


# ---------------------------------------------------------- lookups and picks
def resolve_product_by_name_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each price-change product name resolved to its lowest product id."""
    names = read_table(spark, source_dir, "price_changes").select("product_name").distinct()
    products = read_table(spark, source_dir, "src_products")
    lowest = lowest_id_by(products, "product_name", "product_id", count_col="n_matches")
    return names.join(lowest, "product_name").select("product_name", "product_id", "n_matches")


def pick_random_supplier_job(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """One supplier row drawn uniformly for ``seed``."""
    suppliers = read_table(spark, source_dir, "src_suppliers")
    return random_pick(suppliers, seed).select("supplier_id", "supplier_name")


def read_source_table_parallel_job(spark: SparkSession, source_dir: str,
                                   partitions: int = 16) -> DataFrame:
    """Read the orders extract as ``partitions`` concurrent order-id range scans."""
    return read_id_ranges(lambda: read_table(spark, source_dir, "src_orders"), "order_id",
                          partitions).select("order_id", "customer_id", "product_id",
                                             "order_date", "total_amount")



# ------------------------------------------------------- reference SQL
# DuckDB statements over the source folder's tables (views named as the
# files) that state what the audits above return; tests compare the two.
def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


LIST_SOURCE_TABLES_SQL = _union(
    f"SELECT '{n}' AS table_name, COUNT(*) AS row_count FROM src_{n}" for n in SOURCE_TABLES)

CHECK_SOURCE_PRIMARY_KEYS_SQL = _union(
    f"SELECT '{n}' AS table_name, 'primary_key' AS rule, '{k}' AS column_name, "
    f"CAST(COALESCE(SUM(c) FILTER (WHERE k IS NULL OR c > 1), 0) AS BIGINT) AS n_rows "
    f"FROM (SELECT {k} AS k, COUNT(*) AS c FROM src_{n} GROUP BY 1)"
    for n, k in [("categories", "category_id"), ("suppliers", "supplier_id"),
                 ("products", "product_id"), ("customers", "customer_id"),
                 ("employees", "employee_id"), ("inventory", "inventory_id"),
                 ("orders", "order_id"), ("shipments", "shipment_id")])

CHECK_SOURCE_FOREIGN_KEYS_SQL = _union(
    f"SELECT '{child}' AS table_name, '{col}' AS column_name, '{parent}' AS parent_table, "
    f"COUNT(*) AS n_rows FROM src_{child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM src_{parent} p WHERE p.{key} = c.{col})"
    for child, col, parent, key in [
        ("products", "category_id", "categories", "category_id"),
        ("products", "supplier_id", "suppliers", "supplier_id"),
        ("inventory", "product_id", "products", "product_id"),
        ("orders", "customer_id", "customers", "customer_id"),
        ("orders", "product_id", "products", "product_id"),
        ("shipments", "order_id", "orders", "order_id")])

# One SELECT per declared rule of the operational schemas.
CHECK_SOURCE_COLUMNS_SQL = _union(
    f"SELECT '{n}' AS table_name, '{c.name}' AS column_name, '{rule}' AS rule, "
    f"COUNT(*) FILTER (WHERE {cond}) AS n_rows FROM src_{n}"
    for n in SOURCE_TABLES for c in schema.SPECS[n].columns
    for rule, cond in ([("not_null", f"{c.name} IS NULL")] if not c.nullable else [])
    + ([("width", f"length({c.name}) > {c.width}")] if c.width else []))

DEDUPE_REPEATED_DELIVERIES_SQL = _union(
    f"SELECT '{n}' AS table_name, (SELECT COUNT(*) FROM {n}) AS rows_in, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {n})) AS rows_out, "
    f"(SELECT COUNT(*) FROM {n}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {n})) AS removed"
    for n, _ in REPEATABLE)

_WS = r"regexp_replace(v, '^\s+|\s+$', '', 'g')"
CATALOG_FEED_PROFILE_SQL = _union(
    f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE v IS NULL) AS nulls, "
    f"COUNT(*) FILTER (WHERE v IS NOT NULL AND {_WS} = '') AS blanks, "
    f"COUNT(*) FILTER (WHERE starts_with(v, ' ')) AS leading_space, "
    f"COUNT(DISTINCT v) AS distinct_values, CAST(MAX(length(v)) AS INT) AS max_length "
    f"FROM (SELECT {c} AS v FROM catalog_feed)"
    for c in [*CATALOG_COLUMNS, "source_file"])


def _texts_sql(*columns: str) -> str:
    parts = " UNION ALL ".join(f"SELECT {c} AS raw_text FROM catalog_feed WHERE {c} IS NOT NULL"
                               for c in columns)
    return f"SELECT DISTINCT raw_text FROM ({parts})"


PARSE_FEED_QUANTITIES_SQL = f"""
SELECT raw_text, {validate.sql_int('raw_text')} AS quantity
FROM ({_texts_sql('product_stock_quantity', 'inventory_quantity')})
"""

PARSE_FEED_MONEY_SQL = f"""
SELECT raw_text, {validate.sql_money('raw_text')} AS amount
FROM ({_texts_sql('product_price', 'order_total_amount')})
"""

PARSE_FEED_DATES_SQL = f"""
SELECT raw_text, {validate.sql_date('raw_text')} AS parsed
FROM ({_texts_sql('order_date', 'shipment_date')})
"""

TRUNCATE_TO_WIDTH_SQL = f"""
SELECT raw_text, substring(raw_text, 1, 64) AS cut, substring(raw_text, 1, 64) <> raw_text AS truncated
FROM ({_texts_sql('product_name')})
"""

EMAIL_CASE_COLLISIONS_SQL = r"""
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS normalized_email,
       COUNT(*) AS n_customers, COUNT(DISTINCT email) AS n_variants,
       MIN(customer_id) AS min_customer_id
FROM src_customers GROUP BY 1 HAVING COUNT(*) >= 2
"""

SUPPLIER_NAME_COLLISIONS_SQL = """
SELECT supplier_name, COUNT(*) AS n_suppliers, COUNT(DISTINCT country) AS n_countries,
       MIN(supplier_id) AS min_supplier_id
FROM src_suppliers GROUP BY 1 HAVING COUNT(*) >= 2
"""

RESOLVE_PRODUCT_BY_NAME_SQL = """
SELECT n.product_name, MIN(p.product_id) AS product_id, COUNT(*) AS n_matches
FROM (SELECT DISTINCT product_name FROM price_changes) n
JOIN src_products p ON p.product_name = n.product_name GROUP BY 1
"""

READ_SOURCE_TABLE_PARALLEL_SQL = """
SELECT order_id, customer_id, product_id, order_date, total_amount FROM src_orders
"""


# ------------------------------------------------------- late-keyed orders
def late_keyed_orders(orders: DataFrame, block: int = 1000, days: int = 60) -> DataFrame:
    """Orders dated well before the orders keyed around them, per month of keying.

    Ids are issued in keying order, so a block of ``block`` consecutive ids
    was keyed at about the same time; its median order date stands for the
    keying date. An order more than ``days`` days older than its block's
    median was keyed late. Blocks are aggregated with a bounded-error
    quantile and joined back, so no global ordering of orders is needed.
    Output: keyed_month (month of the block median), orders, late_orders,
    late_share and max_days_late.
    """
    distinct = orders.select("order_id", "order_date").distinct().withColumn(
        "__block", F.floor(F.col("order_id") / block))
    medians = distinct.groupBy("__block").agg(
        F.percentile_approx(F.col("order_date").cast("timestamp").cast("long"), 0.5, 1000)
        .alias("__median_s"))
    dated = (distinct.join(medians, "__block")
             .withColumn("__keyed", F.to_date(F.timestamp_seconds("__median_s")))
             .withColumn("__late_by", F.datediff("__keyed", "order_date")))
    return (dated.groupBy(F.trunc("__keyed", "month").alias("keyed_month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("__late_by") > days).alias("late_orders"),
                 F.max(F.when(F.col("__late_by") > days, F.col("__late_by"))).alias("max_days_late"))
            .withColumn("late_share", F.col("late_orders") / F.col("orders"))
            .select("keyed_month", "orders", "late_orders", "late_share", "max_days_late"))


def late_keyed_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-keyed orders of the orders extract, per month of keying."""
    return late_keyed_orders(read_table(spark, source_dir, "src_orders"))
