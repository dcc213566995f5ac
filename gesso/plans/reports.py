"""Reports over the operational extracts: revenue, customers, shipping, stock.

Orders delivered twice by the extract count once (identical rows are dropped
first); ids are unique otherwise. Categories come through the product; an
order whose product or category is unknown still counts, under a null
category. Money sums are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gesso.functions.calendar import month_start
from gesso.functions.hashing import seeded_unit
from gesso.functions.text import trim_ws
from gesso.sources.tables import read_table

REVENUE = "decimal(20,2)"


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Orders without identical repeated deliveries."""
    return orders.distinct()


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """product_id, product_name, category_id and category_name (null when unknown)."""
    return (products.select("product_id", "product_name", "category_id")
            .join(categories.select("category_id", "category_name"), "category_id", "left"))


def orders_with_category(orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct orders with their product's category_name (null when unresolved)."""
    lookup = product_categories(products, categories).select("product_id", "category_name")
    return distinct_orders(orders).join(lookup, "product_id", "left")


def _src(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, n) for n in names]


# ------------------------------------------------------------------ revenue
def revenue_by_quarter_category(orders: DataFrame, products: DataFrame,
                                categories: DataFrame) -> DataFrame:
    """Order count and revenue per calendar year, quarter and category name."""
    rows = orders_with_category(orders, products, categories)
    return (rows.groupBy(F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"),
                         "category_name")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").cast(REVENUE).alias("revenue")))


def revenue_by_quarter_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and revenue by year, quarter and category of a source folder."""
    return revenue_by_quarter_category(*_src(spark, source_dir, "src_orders", "src_products",
                                             "src_categories"))


def monthly_category_revenue(orders: DataFrame, products: DataFrame,
                             categories: DataFrame) -> DataFrame:
    """Revenue and order count per (category_name, month)."""
    rows = orders_with_category(orders, products, categories)
    return (rows.groupBy("category_name", month_start("order_date").alias("month"))
            .agg(F.sum("total_amount").cast(REVENUE).alias("revenue"),
                 F.count(F.lit(1)).alias("orders")))


def month_over_month_category_revenue(orders: DataFrame, products: DataFrame,
                                      categories: DataFrame) -> DataFrame:
    """Each category's monthly revenue beside that of the previous calendar month.

    The previous month is looked up by date, not by the previous row, so a
    month without orders leaves the next month's comparison empty.
    """
    monthly = monthly_category_revenue(orders, products, categories).drop("orders")
    prev = monthly.select(F.col("category_name").alias("p_category"),
                          F.add_months("month", 1).alias("p_month"),
                          F.col("revenue").alias("prev_revenue"))
    joined = monthly.join(prev, monthly["category_name"].eqNullSafe(prev["p_category"])
                          & (monthly["month"] == prev["p_month"]), "left")
    ratio = F.when(F.col("prev_revenue") != 0,
                   F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1.0)
    return joined.select("category_name", "month", "revenue", "prev_revenue",
                         ratio.alias("change_ratio"))


def month_over_month_category_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly category revenue beside the previous calendar month's."""
    return month_over_month_category_revenue(*_src(spark, source_dir, "src_orders",
                                                   "src_products", "src_categories"))


def product_sales_top3_per_category(orders: DataFrame, products: DataFrame,
                                    categories: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` products by revenue in each category (ties: lower product id)."""
    known = product_categories(products, categories).where(F.col("category_name").isNotNull())
    revenue = (distinct_orders(orders).groupBy("product_id")
               .agg(F.sum("total_amount").cast(REVENUE).alias("revenue")))
    ranked = revenue.join(known, "product_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("category_id")
                                    .orderBy(F.col("revenue").desc(), "product_id")))
    return ranked.where(F.col("rank") <= top).select(
        "category_name", F.col("rank").cast("int").alias("rank"), "product_id", "product_name",
        "revenue")


def product_sales_top3_per_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best-selling products by revenue in each category."""
    return product_sales_top3_per_category(*_src(spark, source_dir, "src_orders",
                                                 "src_products", "src_categories"))


# ---------------------------------------------------------------- customers
def customer_revenue(orders: DataFrame) -> DataFrame:
    """Per customer_id: order count, revenue, first and last order date."""
    return (distinct_orders(orders).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").cast(REVENUE).alias("revenue"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def top_customers_by_revenue(orders: DataFrame, customers: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` customers by revenue (ties: lower id), with their email if known."""
    leaders = (customer_revenue(orders)
               .orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(top))
    # At most ``top`` rows reach the numbering window.
    ranked = leaders.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())).cast("int"))
    return (ranked.join(customers.select("customer_id", "email"), "customer_id", "left")
            .select("rank", "customer_id", "email", "order_count", "revenue"))


def top_customers_by_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred customers with the most revenue."""
    return top_customers_by_revenue(*_src(spark, source_dir, "src_orders", "src_customers"))


def customer_order_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer's first and last order date, order count and revenue."""
    per_customer = customer_revenue(orders)
    return (customers.select("customer_id", "email").join(per_customer, "customer_id", "left")
            .select("customer_id", "email", "first_order_date", "last_order_date",
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                    F.coalesce("revenue", F.lit(0).cast(REVENUE)).alias("revenue")))


def customer_order_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's first and last order, order count and revenue."""
    return customer_order_summary(*_src(spark, source_dir, "src_orders", "src_customers"))


# ----------------------------------------------------------------- shipping
def shipment_delay_by_month(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Days from order to shipment per order month, early shipments included."""
    dated = shipments.distinct().where(F.col("shipment_date").isNotNull())
    pairs = dated.join(distinct_orders(orders).select("order_id", "order_date"), "order_id")
    delay = F.datediff("shipment_date", "order_date")
    return (pairs.withColumn("delay", delay)
            .groupBy(month_start("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.avg("delay").cast("double").alias("avg_delay_days"),
                 F.max("delay").cast("int").alias("max_delay_days"),
                 F.count_if(F.col("delay") < 0).alias("early_shipments")))


def shipment_delay_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to shipment per order month."""
    return shipment_delay_by_month(*_src(spark, source_dir, "src_orders", "src_shipments"))


def open_shipment_backlog(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Orders per order month that no dated shipment covers yet."""
    shipped = shipments.where(F.col("shipment_date").isNotNull()).select("order_id").distinct()
    flagged = (distinct_orders(orders).select("order_id", "order_date")
               .join(shipped.withColumn("shipped", F.lit(True)), "order_id", "left"))
    return (flagged.groupBy(month_start("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("shipped").isNull()).alias("unshipped"))
            .withColumn("unshipped_share", F.col("unshipped") / F.col("orders")))


def open_shipment_backlog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders not shipped yet per order month."""
    return open_shipment_backlog(*_src(spark, source_dir, "src_orders", "src_shipments"))


def revenue_by_supplier(orders: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Order count and revenue per supplier name, through each order's product.

    Supplier names are not unique, so each row also counts the supplier
    records and products behind the name: what a load that links suppliers
    by name would merge. Orders whose product or supplier is unknown are
    left out; revenue_share is the name's share of the linked revenue.
    """
    linked = (distinct_orders(orders).select("order_id", "product_id", "total_amount")
              .join(products.select("product_id", "supplier_id"), "product_id")
              .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id"))
    per_name = (linked.groupBy("supplier_name")
                .agg(F.count(F.lit(1)).alias("order_count"),
                     F.sum("total_amount").cast(REVENUE).alias("revenue"),
                     F.count_distinct("product_id").alias("products")))
    records = suppliers.groupBy("supplier_name").agg(F.count(F.lit(1)).alias("supplier_records"))
    # One row: the linked revenue of all names.
    total = linked.agg(F.sum("total_amount").cast(REVENUE).alias("__total"))
    return (per_name.join(records, "supplier_name").crossJoin(F.broadcast(total))
            .select("supplier_name", "supplier_records", "products", "order_count", "revenue",
                    (F.col("revenue").cast("double") / F.col("__total").cast("double"))
                    .alias("revenue_share")))


def revenue_by_supplier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and revenue per supplier name of a source folder."""
    return revenue_by_supplier(*_src(spark, source_dir, "src_orders", "src_products",
                                     "src_suppliers"))


# -------------------------------------------------------------------- stock
def inventory_by_location_category(inventory: DataFrame, products: DataFrame,
                                   categories: DataFrame) -> DataFrame:
    """Stock on hand and inventory rows per (location, category_name)."""
    lookup = product_categories(products, categories).select("product_id", "category_name")
    return (inventory.join(lookup, "product_id", "left")
            .groupBy("location", "category_name")
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.count(F.lit(1)).alias("inventory_rows")))


def inventory_by_location_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock on hand by storage location and category."""
    return inventory_by_location_category(*_src(spark, source_dir, "src_inventory",
                                                "src_products", "src_categories"))


# ------------------------------------------------- approximate and sampled
def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per order month."""
    return (orders.groupBy(month_start("order_date").alias("order_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers")))


def approx_distinct_customers_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return approx_distinct_customers_by_month(*_src(spark, source_dir, "src_orders"))


def approx_order_amount_quantiles(orders: DataFrame, products: DataFrame, categories: DataFrame,
                                  accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile order amount per category (rank error 1/accuracy)."""
    rows = orders_with_category(orders, products, categories)
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("category_name", "orders",
                    *[F.col("q")[i].cast("decimal(10,2)").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_order_amount_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile order amount per category."""
    return approx_order_amount_quantiles(*_src(spark, source_dir, "src_orders", "src_products",
                                               "src_categories"))


def top_products_by_orders(orders: DataFrame, top: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``top`` products by order rows (repeats counted), estimated in bounded memory.

    Every task keeps a frequent-items sketch of at most ``tracked`` products, and
    only sketches are sent and merged. With 10,000 tracked products a count is off
    by less than a thousandth of all rows; with fewer products than that it is exact.
    """
    found = orders.agg(F.expr(f"approx_top_k(product_id, {int(top)}, {int(tracked)})").alias("top"))
    return (found.select(F.explode("top").alias("x"))
            .select(F.col("x.item").alias("product_id"), F.col("x.count").alias("est_orders")))


def approx_top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty products with the most orders."""
    return top_products_by_orders(*_src(spark, source_dir, "src_orders"))


def stratified_order_sample(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each distinct order with probability ``fraction``, decided by seed and order_id.

    The decision depends on the order id alone, so each order year gets a
    binomial share and the sample is the same however the data is split.
    """
    return distinct_orders(orders).where(seeded_unit(seed, "order_id") < F.lit(fraction))


def stratified_order_sample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A repeatable one-percent sample of orders, independent in each order year."""
    return stratified_order_sample(*_src(spark, source_dir, "src_orders"))


# ------------------------------------------------- retention and delivery
def customer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Customers by the month of their first order: who returns in each later month.

    Orders are summed per customer and month first, so what follows sees one
    row per month a customer was active in, however many orders it placed.
    """
    monthly = (distinct_orders(orders).groupBy("customer_id", month_start("order_date").alias("month"))
               .agg(F.sum("total_amount").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = (monthly.withColumn("cohort_month", first)
               .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int")
                        .alias("months_since"))
               .agg(F.count(F.lit(1)).alias("active_customers"),
                    F.sum("revenue").cast(REVENUE).alias("revenue")))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (cohorts.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue"))


def customer_retention_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention and revenue of every monthly customer cohort of a source folder."""
    return customer_retention_cohorts(read_table(spark, source_dir, "src_orders"))


def shipment_status_transitions(updates: DataFrame, shipments: DataFrame) -> DataFrame:
    """Each order's shipment statuses in time order, and the share of orders ever delivered.

    Statuses are compared without case and surrounding white space; updates of
    unknown shipments are left out.
    """
    steps = (updates.distinct()
             .join(shipments.select("shipment_id", "order_id").distinct(), "shipment_id")
             .select("order_id", F.struct("status_date", "update_id", F.lower(trim_ws("status"))
                                          .alias("status")).alias("step")))
    per_order = (steps.groupBy("order_id")
                 .agg(F.array_sort(F.collect_list("step")).alias("steps"))
                 .select("order_id", F.col("steps.status").alias("statuses"))
                 .withColumn("delivered", F.coalesce(F.array_contains("statuses", "delivered"),
                                                     F.lit(False))))
    share = per_order.agg(F.avg(F.col("delivered").cast("int"))).scalar()
    return per_order.withColumn("delivered_share", share)


def shipment_status_transitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The status path of every order with shipment updates in a source folder."""
    return shipment_status_transitions(*_src(spark, source_dir, "src_shipment_updates",
                                             "src_shipments"))


# ------------------------------------------------------- reference SQL
# DuckDB statements over the extracts (registered as views under their table
# names) that state what the reports above return; tests compare the two.
ORDERS_WITH_CATEGORY_SQL = """
WITH o AS (SELECT DISTINCT * FROM src_orders),
pc AS (SELECT p.product_id, c.category_name
       FROM src_products p LEFT JOIN src_categories c ON p.category_id = c.category_id)
SELECT o.*, pc.category_name FROM o LEFT JOIN pc ON o.product_id = pc.product_id
"""

REVENUE_BY_QUARTER_CATEGORY_SQL = f"""
WITH oc AS ({ORDERS_WITH_CATEGORY_SQL})
SELECT CAST(year(order_date) AS INT) AS year, CAST(quarter(order_date) AS INT) AS quarter,
       category_name, COUNT(*) AS order_count, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
FROM oc GROUP BY 1, 2, 3
"""

MONTH_OVER_MONTH_CATEGORY_REVENUE_SQL = f"""
WITH oc AS ({ORDERS_WITH_CATEGORY_SQL}),
m AS (SELECT category_name, CAST(date_trunc('month', order_date) AS DATE) AS month,
             CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
      FROM oc GROUP BY 1, 2)
SELECT a.category_name, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS change_ratio
FROM m a LEFT JOIN m b
  ON a.category_name IS NOT DISTINCT FROM b.category_name
 AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

PRODUCT_SALES_TOP3_PER_CATEGORY_SQL = """
WITH o AS (SELECT DISTINCT * FROM src_orders),
r AS (SELECT product_id, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue FROM o GROUP BY 1),
k AS (SELECT r.product_id, p.product_name, c.category_id, c.category_name, r.revenue
      FROM r JOIN src_products p ON r.product_id = p.product_id
             JOIN src_categories c ON p.category_id = c.category_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category_id
                                        ORDER BY revenue DESC, product_id) AS rank FROM k)
SELECT category_name, CAST(rank AS INT) AS rank, product_id, product_name, revenue
FROM ranked WHERE rank <= 3
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM src_orders),
r AS (SELECT customer_id, COUNT(*) AS order_count,
             CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue FROM o GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id) AS rank FROM r)
SELECT CAST(ranked.rank AS INT) AS rank, ranked.customer_id, c.email, ranked.order_count,
       ranked.revenue
FROM ranked LEFT JOIN src_customers c ON ranked.customer_id = c.customer_id
WHERE ranked.rank <= 100
"""

CUSTOMER_ORDER_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM src_orders),
r AS (SELECT customer_id, MIN(order_date) AS f, MAX(order_date) AS l, COUNT(*) AS n,
             CAST(SUM(total_amount) AS DECIMAL(20,2)) AS rev FROM o GROUP BY 1)
SELECT c.customer_id, c.email, r.f AS first_order_date, r.l AS last_order_date,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS order_count,
       CAST(COALESCE(r.rev, 0) AS DECIMAL(20,2)) AS revenue
FROM src_customers c LEFT JOIN r ON c.customer_id = r.customer_id
"""

SHIPMENT_DELAY_BY_MONTH_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM src_orders),
s AS (SELECT DISTINCT * FROM src_shipments WHERE shipment_date IS NOT NULL),
p AS (SELECT o.order_date, s.shipment_date - o.order_date AS delay
      FROM s JOIN o ON s.order_id = o.order_id)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, COUNT(*) AS shipments,
       CAST(AVG(delay) AS DOUBLE) AS avg_delay_days, CAST(MAX(delay) AS INT) AS max_delay_days,
       COUNT(*) FILTER (WHERE delay < 0) AS early_shipments
FROM p GROUP BY 1
"""

OPEN_SHIPMENT_BACKLOG_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM src_orders),
sh AS (SELECT DISTINCT order_id FROM src_shipments WHERE shipment_date IS NOT NULL)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE sh.order_id IS NULL) AS unshipped,
       CAST(COUNT(*) FILTER (WHERE sh.order_id IS NULL) AS DOUBLE) / COUNT(*) AS unshipped_share
FROM o LEFT JOIN sh ON o.order_id = sh.order_id GROUP BY 1
"""

INVENTORY_BY_LOCATION_CATEGORY_SQL = """
SELECT i.location, c.category_name, CAST(SUM(i.quantity) AS BIGINT) AS total_quantity,
       COUNT(*) AS inventory_rows
FROM src_inventory i LEFT JOIN src_products p ON i.product_id = p.product_id
     LEFT JOIN src_categories c ON p.category_id = c.category_id
GROUP BY 1, 2
"""

REVENUE_BY_SUPPLIER_SQL = """
WITH l AS (SELECT o.order_id, o.product_id, o.total_amount, s.supplier_name
           FROM (SELECT DISTINCT * FROM src_orders) o
           JOIN src_products p ON o.product_id = p.product_id
           JOIN src_suppliers s ON p.supplier_id = s.supplier_id),
n AS (SELECT supplier_name, COUNT(*) AS supplier_records FROM src_suppliers GROUP BY 1),
t AS (SELECT SUM(total_amount) AS total FROM l)
SELECT l.supplier_name, n.supplier_records, COUNT(DISTINCT l.product_id) AS products,
       COUNT(*) AS order_count, CAST(SUM(l.total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(l.total_amount) AS DOUBLE) / CAST(ANY_VALUE(t.total) AS DOUBLE) AS revenue_share
FROM l JOIN n ON l.supplier_name = n.supplier_name CROSS JOIN t
GROUP BY l.supplier_name, n.supplier_records
"""

CUSTOMER_RETENTION_COHORTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM src_orders),
f AS (SELECT customer_id, date_trunc('month', MIN(order_date)) AS cohort_month FROM o GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(f.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', f.cohort_month, o.order_date) AS INTEGER) AS months_since,
       ANY_VALUE(s.cohort_size) AS cohort_size, COUNT(DISTINCT o.customer_id) AS active_customers,
       COUNT(DISTINCT o.customer_id) / CAST(ANY_VALUE(s.cohort_size) AS DOUBLE) AS retention,
       CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS revenue
FROM o JOIN f ON o.customer_id = f.customer_id JOIN s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2
"""

SHIPMENT_STATUS_TRANSITIONS_SQL = """
WITH u AS (SELECT DISTINCT * FROM src_shipment_updates),
s AS (SELECT DISTINCT shipment_id, order_id FROM src_shipments),
p AS (SELECT s.order_id, list(lower(trim(u.status, E' \t\n\v\f\r'))
                              ORDER BY u.status_date, u.update_id) AS statuses
      FROM u JOIN s ON u.shipment_id = s.shipment_id GROUP BY 1)
SELECT order_id, statuses, list_contains(statuses, 'delivered') AS delivered,
       AVG(CAST(list_contains(statuses, 'delivered') AS INTEGER)) OVER () AS delivered_share
FROM p
"""
