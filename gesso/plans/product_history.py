"""Product price history: type 2 versions of the product dimension.

The history starts with one open version per source product and applies the
price and description changes set-based (``operators.history``). Reports read
the versions back: the dimension as of an instant, the list price an order
was placed at, how often prices moved, and an audit of the intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gesso.functions.change import tracked_change
from gesso.operators import history
from gesso.session import run_dir
from gesso.sources.tables import read_table, write_snapshot

HISTORY_START = "2022-12-31 00:00:00"
TRACKED = ("price", "product_description")
VERSION_COLUMNS = ["product_scd_id", "product_id", "product_name", "product_description", "price",
                   "start_date", "end_date", "current_flag"]


def open_product_versions(products: DataFrame, as_of: str = HISTORY_START) -> DataFrame:
    """One open, current version per product (stock is not carried)."""
    plain = products.select("product_id", "category_id", "supplier_id", "product_name",
                            "product_description", "price")
    return history.open_versions(plain, "product_id", "product_scd_id", as_of).select(
        "product_scd_id", "product_id", "category_id", "supplier_id", "product_name",
        "product_description", "price", "start_date", "end_date", "current_flag")


def apply_price_changes(versions: DataFrame, changes: DataFrame, null_safe: bool = False,
                        key_start: int | None = None) -> DataFrame:
    """Apply price/description changes as type 2 history; return every version.

    Identical repeated changes count once, and of several changes to one name
    at one instant only the highest change id counts.
    """
    latest = history.latest_change_per_instant(changes, "product_name", "changed_at", "change_id")
    return history.apply_changes(versions, latest.select("product_name", *TRACKED, "changed_at"),
                                 key="product_id", version_key="product_scd_id",
                                 match_on="product_name", tracked=TRACKED, effective="changed_at",
                                 null_safe=null_safe, key_start=key_start)


def product_history(products: DataFrame, changes: DataFrame,
                    as_of: str = HISTORY_START) -> DataFrame:
    """All versions from the source products and the whole change log."""
    return apply_price_changes(open_product_versions(products, as_of), changes)


def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_history(read_table(spark, source_dir, "src_products"),
                           read_table(spark, source_dir, "price_changes"))


def apply_product_price_changes_job(spark: SparkSession, source_dir: str,
                                    target: str | None = None) -> DataFrame:
    """Write the versioned product dimension as a new snapshot and return it."""
    out = target or run_dir(spark, "dim_product_history")
    write_snapshot({"dim_product": _history(spark, source_dir)}, out)
    return spark.read.parquet(f"{out}/dim_product").select(*VERSION_COLUMNS)


def open_product_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The source products as a versioned dimension opened at the history start."""
    return open_product_versions(read_table(spark, source_dir, "src_products"))


# -------------------------------------------------------------- reports
def dim_product_as_of(versions: DataFrame, at: str) -> DataFrame:
    """The product dimension as it stood at instant ``at``."""
    return history.as_of(versions, at).select("product_id", "product_name",
                                              "product_description", "price", "start_date")


def dim_product_as_of_job(spark: SparkSession, source_dir: str,
                          at: str = "2024-06-30 00:00:00") -> DataFrame:
    """The product dimension as it stood at ``at``, from the full price history."""
    return dim_product_as_of(_history(spark, source_dir), at)


def orders_at_historical_price(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Each order with the list price its product had on the order date.

    The version holding the order date at midnight applies; an order dated
    before the first version takes the first. Orders are placed at midnight,
    so the price that applies is the one in force when the order's day
    begins. That price is found once per (product, day) with orders: the days
    and the version starts of a product are put in time order and each day takes
    the last price before it. The orders then equi-join on (product, day), so a
    product holding many orders spreads over its days.
    """
    placed = orders.distinct().withColumn("__day", F.col("order_date").cast("timestamp_ntz"))
    days = placed.select("product_id", "__day").distinct()
    firsts = versions.groupBy("product_id").agg(
        F.min_by("price", "start_date").alias("__first_price"))
    steps = (versions.select("product_id", F.col("start_date").alias("__day"), "price")
             .withColumn("__asked", F.lit(False))
             .unionByName(days.withColumns({"price": F.lit(None).cast("decimal(10,2)"),
                                            "__asked": F.lit(True)})))
    in_order = Window.partitionBy("product_id").orderBy("__day", "__asked")
    opening = (steps.withColumn("__price", F.last("price", ignorenulls=True).over(in_order))
               .where("__asked").select("product_id", "__day", "__price"))
    return (placed.join(firsts, "product_id")
            .join(opening, ["product_id", "__day"], "left")
            .select("order_id", "product_id", "order_date",
                    F.coalesce("__price", "__first_price").alias("list_price"), "total_amount"))


def orders_at_historical_price_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its product's list price on the order date."""
    return orders_at_historical_price(read_table(spark, source_dir, "src_orders"),
                                      apply_product_price_changes_job(spark, source_dir))


def price_change_frequency(versions: DataFrame) -> DataFrame:
    """Per product: versions, price range, first and last change instants.

    Two aggregations keyed by product replace a per-product sort: the first
    finds the earliest start, the second the earliest start after it.
    """
    per_product = versions.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.min("start_date").alias("__first"),
        F.max(F.when(F.col("current_flag"), F.col("start_date"))).alias("__current"))
    second = (versions.join(per_product.select("product_id", "__first"), "product_id")
              .where(F.col("start_date") > F.col("__first"))
              .groupBy("product_id").agg(F.min("start_date").alias("first_change")))
    return (per_product.join(second, "product_id", "left")
            .select("product_id", "versions", "min_price", "max_price", "first_change",
                    F.when(F.col("versions") > 1, F.col("__current")).alias("last_change")))


def price_change_frequency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often and how far each product's price moved over its history."""
    return price_change_frequency(_history(spark, source_dir))


def scd2_interval_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current versions, gaps, overlaps and inverted intervals per product."""
    return history.interval_audit(_history(spark, source_dir), "product_id")


# -------------------------------------------------------- change detection
def detect_tracked_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Whether each change alters each same-named product, plainly and null-safely."""
    pairs = changes.distinct().alias("c").join(products.alias("p"), "product_name")
    tracked = [(F.col(f"p.{c}"), F.col(f"c.{c}")) for c in TRACKED]
    return pairs.select(F.col("c.change_id").alias("change_id"),
                        F.col("p.product_id").alias("product_id"),
                        tracked_change(tracked).alias("is_change"),
                        tracked_change(tracked, null_safe=True).alias("is_change_null_safe"))


def detect_tracked_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each price change and same-named product, whether a tracked column changes."""
    return detect_tracked_changes(read_table(spark, source_dir, "src_products"),
                                  read_table(spark, source_dir, "price_changes"))


def update_product_by_name(versions: DataFrame, name: str, price: str, at: str) -> DataFrame:
    """Set ``price`` on the current versions named ``name`` as type 2 history at ``at``."""
    return history.update_versions(
        versions, F.col("product_name") == F.lit(name),
        {"price": F.lit(price).cast("decimal(10,2)")}, at,
        key="product_id", version_key="product_scd_id", tracked=TRACKED)


def update_product_by_name_job(spark: SparkSession, source_dir: str, new_price: str = "29.99",
                               at: str = "2024-06-01 00:00:00") -> DataFrame:
    """Reprice the product named like the lowest product id; every version of that name."""
    products = read_table(spark, source_dir, "src_products")
    first = products.orderBy("product_id").select("product_name").first()
    name = first["product_name"] if first else None
    updated = update_product_by_name(open_product_versions(products), name, new_price, at)
    return (updated.where(F.col("product_name") == F.lit(name))
            .select("product_id", "product_name", "price", "start_date", "end_date",
                    "current_flag"))


# --------------------------------------------------- prices against demand
def stale_open_versions(versions: DataFrame, orders: DataFrame, review: str, age: int = 90,
                        window: int = 90) -> DataFrame:
    """Products still selling at a price older than ``age`` days at the instant ``review``.

    Counts the orders of the last ``window`` days, the review's own included.
    """
    day = F.lit(review).cast("timestamp_ntz").cast("date")
    recent = (orders.where((F.col("order_date") > F.date_sub(day, window))
                           & (F.col("order_date") <= day))
              .distinct().groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("recent_orders"),
                   F.sum("total_amount").cast("decimal(20,2)").alias("recent_revenue")))
    return (history.as_of(versions, review)
            .withColumn("age_days", F.datediff(day, F.col("start_date").cast("date")))
            .where(F.col("age_days") > age).join(recent, "product_id")
            .select("product_id", "product_name", "price", "start_date", "age_days",
                    "recent_orders", "recent_revenue"))


def stale_open_versions_job(spark: SparkSession, source_dir: str,
                            review: str = "2024-12-31 00:00:00") -> DataFrame:
    """Products due for a price review: an old price and recent orders."""
    return stale_open_versions(_history(spark, source_dir),
                               read_table(spark, source_dir, "src_orders"), review)


def price_change_effect(versions: DataFrame, orders: DataFrame, days: int = 28) -> DataFrame:
    """Orders and revenue of each product in the days before and after every price change.

    Orders are summed per (product, day) first. The days on which a price changed
    then take their place among a product's order days, where two sliding ranges
    sum the ``days`` days on either side: a product has one row for each such day,
    however many orders it holds. The changes of one day share the result.
    """
    in_order = Window.partitionBy("product_id").orderBy("start_date")
    changes = (versions.select("product_id", "start_date", F.col("price").alias("new_price"),
                               F.lag("price").over(in_order).alias("old_price"),
                               F.row_number().over(in_order).alias("__n"))
               .where((F.col("__n") > 1) & ~F.col("old_price").eqNullSafe(F.col("new_price")))
               .withColumn("__day", F.col("start_date").cast("date")))
    daily = (orders.distinct().groupBy("product_id", F.col("order_date").alias("__day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue")))
    asked = changes.select("product_id", "__day", F.lit(True).alias("__asked")).distinct()
    by_day = Window.partitionBy("product_id").orderBy(F.unix_date("__day"))
    before, after = by_day.rangeBetween(-days, -1), by_day.rangeBetween(1, days)
    sums = (daily.unionByName(asked, allowMissingColumns=True)
            .select("product_id", "__day", "__asked",
                    F.sum("n").over(before).alias("orders_before"),
                    F.sum("revenue").over(before).alias("revenue_before"),
                    F.sum("n").over(after).alias("orders_after"),
                    F.sum("revenue").over(after).alias("revenue_after"))
            .where("__asked").drop("__asked"))
    filled = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    return (changes.join(sums, ["product_id", "__day"], "left")
            .select("product_id", "start_date", "old_price", "new_price",
                    filled("orders_before", "bigint"), filled("revenue_before", "decimal(20,2)"),
                    filled("orders_after", "bigint"), filled("revenue_after", "decimal(20,2)")))


def price_change_effect_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand four weeks before and after every price change of the history."""
    return price_change_effect(apply_product_price_changes_job(spark, source_dir),
                               read_table(spark, source_dir, "src_orders"))


# ------------------------------------------------------- reference SQL
# The history in DuckDB, written with window functions over one event list
# per product (start state, then changes in time order); tests compare every
# report above with the statement built on it.
PRODUCT_VERSIONS_SQL = """
WITH ch AS (SELECT DISTINCT * FROM price_changes),
best AS (SELECT product_name, changed_at, MAX(change_id) AS change_id FROM ch GROUP BY 1, 2),
c AS (SELECT ch.* FROM ch JOIN best USING (product_name, changed_at, change_id)),
ev AS (
  SELECT product_id, product_name, price, product_description,
         TIMESTAMP '2022-12-31 00:00:00' AS t, 0 AS kind FROM src_products
  UNION ALL
  SELECT p.product_id, p.product_name, c.price, c.product_description, c.changed_at, 1
  FROM c JOIN src_products p ON p.product_name = c.product_name
  WHERE c.changed_at >= TIMESTAMP '2022-12-31 00:00:00'),
flagged AS (
  SELECT *, CASE WHEN kind = 0 THEN 1
                 WHEN price <> lag(price) OVER w
                   OR product_description <> lag(product_description) OVER w THEN 1
                 ELSE 0 END AS opens
  FROM ev WINDOW w AS (PARTITION BY product_id ORDER BY t, kind)),
numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY product_id ORDER BY t, kind
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
  FROM flagged),
grouped AS (
  SELECT product_id, v, any_value(product_name) AS product_name, MIN(t) AS start_date,
         (array_agg(price ORDER BY t DESC))[1] AS price,
         (array_agg(product_description ORDER BY t DESC))[1] AS product_description
  FROM numbered GROUP BY 1, 2),
ends AS (
  SELECT *, lead(start_date) OVER (PARTITION BY product_id ORDER BY start_date) AS nxt
  FROM grouped),
keyed AS (
  SELECT *, CASE WHEN v = 1
                 THEN row_number() OVER (PARTITION BY v = 1 ORDER BY product_id)
                 ELSE (SELECT COUNT(*) FROM src_products)
                      + row_number() OVER (PARTITION BY v = 1 ORDER BY product_id, start_date)
            END AS product_scd_id
  FROM ends)
SELECT product_scd_id, product_id, product_name, product_description, price, start_date,
       COALESCE(nxt, TIMESTAMP '9999-12-31 00:00:00') AS end_date, nxt IS NULL AS current_flag
FROM keyed
"""

APPLY_PRODUCT_PRICE_CHANGES_SQL = PRODUCT_VERSIONS_SQL

DIM_PRODUCT_AS_OF_SQL = f"""
SELECT product_id, product_name, product_description, price, start_date
FROM ({PRODUCT_VERSIONS_SQL})
WHERE start_date <= TIMESTAMP '2024-06-30 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00' < end_date
"""

ORDERS_AT_HISTORICAL_PRICE_SQL = f"""
WITH v AS ({PRODUCT_VERSIONS_SQL}),
f AS (SELECT product_id, MIN(start_date) AS first_start FROM v GROUP BY 1),
o AS (SELECT DISTINCT * FROM src_orders)
SELECT o.order_id, o.product_id, o.order_date, v.price AS list_price, o.total_amount
FROM o JOIN v ON o.product_id = v.product_id JOIN f ON f.product_id = v.product_id
WHERE (CAST(o.order_date AS TIMESTAMP) >= v.start_date OR v.start_date = f.first_start)
  AND CAST(o.order_date AS TIMESTAMP) < v.end_date
"""

PRICE_CHANGE_FREQUENCY_SQL = f"""
WITH v AS ({PRODUCT_VERSIONS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY start_date) AS rn FROM v)
SELECT product_id, COUNT(*) AS versions, MIN(price) AS min_price, MAX(price) AS max_price,
       MAX(start_date) FILTER (WHERE rn = 2) AS first_change,
       CASE WHEN COUNT(*) > 1 THEN MAX(start_date) FILTER (WHERE current_flag) END AS last_change
FROM r GROUP BY 1
"""

SCD2_INTERVAL_AUDIT_SQL = f"""
WITH v AS ({PRODUCT_VERSIONS_SQL}),
l AS (SELECT *, lag(end_date) OVER (PARTITION BY product_id ORDER BY start_date, end_date)
                AS prev_end FROM v)
SELECT product_id, COUNT(*) AS versions, COUNT(*) FILTER (WHERE current_flag) AS current_versions,
       COUNT(*) FILTER (WHERE start_date > prev_end) AS gaps,
       COUNT(*) FILTER (WHERE start_date < prev_end) AS overlaps,
       COUNT(*) FILTER (WHERE end_date <= start_date) AS inverted
FROM l GROUP BY 1
"""

OPEN_PRODUCT_VERSIONS_SQL = """
SELECT row_number() OVER (ORDER BY product_id) AS product_scd_id, product_id, category_id,
       supplier_id, product_name, product_description, price,
       TIMESTAMP '2022-12-31 00:00:00' AS start_date, TIMESTAMP '9999-12-31 00:00:00' AS end_date,
       TRUE AS current_flag
FROM src_products
"""

DETECT_TRACKED_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM price_changes)
SELECT c.change_id, p.product_id,
       COALESCE(p.price <> c.price OR p.product_description <> c.product_description, FALSE)
         AS is_change,
       (p.price IS DISTINCT FROM c.price
        OR p.product_description IS DISTINCT FROM c.product_description) AS is_change_null_safe
FROM c JOIN src_products p ON p.product_name = c.product_name
"""

UPDATE_PRODUCT_BY_NAME_SQL = """
WITH target AS (SELECT product_name FROM src_products ORDER BY product_id LIMIT 1),
cur AS (SELECT p.* FROM src_products p JOIN target t ON p.product_name = t.product_name)
SELECT product_id, product_name, price, TIMESTAMP '2022-12-31 00:00:00' AS start_date,
       CASE WHEN price <> 29.99 THEN TIMESTAMP '2024-06-01 00:00:00'
            ELSE TIMESTAMP '9999-12-31 00:00:00' END AS end_date,
       price = 29.99 AS current_flag
FROM cur
UNION ALL
SELECT product_id, product_name, CAST(29.99 AS DECIMAL(10,2)), TIMESTAMP '2024-06-01 00:00:00',
       TIMESTAMP '9999-12-31 00:00:00', TRUE
FROM cur WHERE price <> 29.99
"""

STALE_OPEN_VERSIONS_SQL = f"""
WITH v AS ({PRODUCT_VERSIONS_SQL}),
o AS (SELECT DISTINCT * FROM src_orders
      WHERE order_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31')
SELECT v.product_id, v.product_name, v.price, v.start_date,
       CAST(date_diff('day', CAST(v.start_date AS DATE), DATE '2024-12-31') AS INTEGER) AS age_days,
       COUNT(*) AS recent_orders, CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS recent_revenue
FROM v JOIN o ON o.product_id = v.product_id
WHERE v.start_date <= TIMESTAMP '2024-12-31 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00' < v.end_date
  AND date_diff('day', CAST(v.start_date AS DATE), DATE '2024-12-31') > 90
GROUP BY 1, 2, 3, 4, 5
"""

PRICE_CHANGE_EFFECT_SQL = f"""
WITH v AS ({PRODUCT_VERSIONS_SQL}),
l AS (SELECT product_id, start_date, price AS new_price, lag(price) OVER w AS old_price,
             row_number() OVER w AS n
      FROM v WINDOW w AS (PARTITION BY product_id ORDER BY start_date)),
c AS (SELECT *, CAST(start_date AS DATE) AS day FROM l
      WHERE n > 1 AND old_price IS DISTINCT FROM new_price),
o AS (SELECT DISTINCT * FROM src_orders)
SELECT c.product_id, c.start_date, c.old_price, c.new_price,
       COUNT(o.order_id) FILTER (WHERE o.order_date < c.day) AS orders_before,
       CAST(COALESCE(SUM(o.total_amount) FILTER (WHERE o.order_date < c.day), 0)
            AS DECIMAL(20,2)) AS revenue_before,
       COUNT(o.order_id) FILTER (WHERE o.order_date > c.day) AS orders_after,
       CAST(COALESCE(SUM(o.total_amount) FILTER (WHERE o.order_date > c.day), 0)
            AS DECIMAL(20,2)) AS revenue_after
FROM c LEFT JOIN o ON o.product_id = c.product_id
                  AND o.order_date BETWEEN c.day - 28 AND c.day + 28
GROUP BY 1, 2, 3, 4
"""
