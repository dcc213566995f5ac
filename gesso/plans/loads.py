"""Table builders shared by the operational load and the warehouse build.

Both pipelines turn the same validated feeds into categories, suppliers,
products, customers, employees, inventory, orders and shipments; the warehouse
adds versions, a date dimension and date keys. Distinct rows are compared
after the width cuts, nulls equal to nulls, and each table gets dense keys
ordered by its own columns, so a rerun over the same feeds and seed yields the
same ids.

The feeds share no key, so two links are invented as the source system did:
every product gets the suppliers bearing one randomly picked supplier name,
and orders pair order lines with customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gesso.functions.calendar import date_parts
from gesso.functions.text import cut
from gesso.operators.history import open_end
from gesso.operators.joins import attach_picked, lowest_id_by
from gesso.operators.keys import dense_keys
from gesso.plans.validate import TYPED_CATALOG_SQL, VALID_PEOPLE_SQL

ORDERS_LIMIT = 100


# ------------------------------------------------------------- dimensions
def build_categories(typed: DataFrame) -> DataFrame:
    """category_id, category_name, category_description: distinct pairs."""
    rows = typed.select("category_name", "category_description").distinct()
    return dense_keys(rows, "category_id")


def build_suppliers(people: DataFrame) -> DataFrame:
    """supplier_id, supplier_name, contact_info, country: distinct, cut to 64."""
    rows = people.select(cut("supplier_name", 64).alias("supplier_name"),
                         cut("supplier_contact_info", 64).alias("contact_info"),
                         cut("country", 64).alias("country")).distinct()
    return dense_keys(rows, "supplier_id")


def build_customers(people: DataFrame) -> DataFrame:
    """customer_id and distinct (first, last, email, phone, address), cut to width."""
    rows = people.select(cut("first_name", 32).alias("first_name"),
                         cut("last_name", 32).alias("last_name"),
                         cut("email", 64).alias("email"),
                         cut("phone", 32).alias("phone"),
                         cut("address", 64).alias("address")).distinct()
    return dense_keys(rows, "customer_id")


def build_employees(people: DataFrame) -> DataFrame:
    """employee_id and distinct (first, last, role, contact), cut to width."""
    rows = people.select(cut("employee_name", 32).alias("first_name"),
                         cut("employee_surname", 32).alias("last_name"),
                         cut("role", 32).alias("role"),
                         cut("employee_contact_info", 64).alias("contact_info")).distinct()
    return dense_keys(rows, "employee_id")


def build_products(typed: DataFrame, categories: DataFrame, suppliers: DataFrame, seed: int,
                   with_stock: bool = True) -> DataFrame:
    """Distinct products linked to their category rows and the picked supplier rows.

    Each catalog row joins every category row of its category name. One
    supplier row is drawn with ``seed`` for the whole load and every supplier
    row bearing its name joins every product. Columns: product_id,
    category_id, category_name, category_description, supplier_id,
    supplier_name, supplier_contact_info, supplier_country, product_name,
    product_description, price[, stock_quantity].
    """
    product_cols = ["product_name", "product_description", "price"]
    if with_stock:
        product_cols.append("stock_quantity")
    rows = typed.select("category_name", *product_cols).distinct()
    with_category = rows.join(categories, "category_name").select(
        "category_id", "category_name", "category_description", *product_cols).distinct()
    supplier_rows = suppliers.select(
        "supplier_id", "supplier_name", F.col("contact_info").alias("supplier_contact_info"),
        F.col("country").alias("supplier_country"))
    linked = attach_picked(with_category, supplier_rows, "supplier_name", seed)
    ordered = linked.select("category_id", "category_name", "category_description",
                            "supplier_id", "supplier_name", "supplier_contact_info",
                            "supplier_country", *product_cols)
    return dense_keys(ordered, "product_id")


def build_dim_date(typed: DataFrame) -> DataFrame:
    """date_id and calendar parts of every order or ship date seen (not a calendar)."""
    dates = (typed.select(F.col("order_date").alias("date"))
             .unionByName(typed.select(F.col("shipment_date").alias("date")))
             .where(F.col("date").isNotNull()).distinct())
    return with_date_parts(dense_keys(dates, "date_id"))


def with_date_parts(dates: DataFrame) -> DataFrame:
    """Add day, month, year, quarter and ISO week to (date_id, date) rows."""
    return dates.select("date_id", "date", *[c.alias(k) for k, c in date_parts("date").items()])


def version_products(products: DataFrame, as_of: str) -> DataFrame:
    """Open every product as a current version from ``as_of``.

    A fresh build has one version per product, so the version key equals
    the product id.
    """
    return products.withColumns({
        "product_scd_id": F.col("product_id"),
        "start_date": F.lit(as_of).cast("timestamp_ntz"),
        "end_date": open_end(),
        "current_flag": F.lit(True),
    })


# ------------------------------------------------------------------ facts
def build_inventory(typed: DataFrame, products: DataFrame) -> DataFrame:
    """inventory_id, product_id, product_name, quantity, location.

    Each catalog row joins every product row with exactly its (cut) name;
    rows without a match vanish. One row per distinct (product, quantity,
    location).
    """
    rows = typed.select("product_name", F.col("inventory_quantity").alias("quantity"),
                        "location").distinct()
    joined = (rows.join(products.select("product_id", "product_name"), "product_name")
              .select("product_id", "product_name", "quantity", "location").distinct())
    return dense_keys(joined, "inventory_id")


def build_orders(typed: DataFrame, products: DataFrame, customers: DataFrame,
                 limit: int = ORDERS_LIMIT) -> DataFrame:
    """The first ``limit`` distinct (customer, product, date, total) pairings.

    Candidates pair every catalog line (joined to every product row of its
    name) with every customer; they are ordered by product_name, order_date,
    total_amount, email, customer_id, product_id. Only the first ``limit``
    lines by (product_name, order_date, total_amount, product_id) and the
    first ``limit`` customers by (email, customer_id) can appear among the
    first ``limit`` pairs, so those two bounded sides are paired instead of
    forming every pair.
    """
    lines = (typed.select("product_name", "order_date", "total_amount").distinct()
             .join(products.select("product_id", "product_name"), "product_name")
             .select("product_id", "product_name", "order_date", "total_amount").distinct())
    first_lines = lines.orderBy(F.col("product_name").asc_nulls_first(),
                                F.col("order_date").asc_nulls_first(),
                                F.col("total_amount").asc_nulls_first(),
                                "product_id").limit(limit)
    first_customers = (customers.select("customer_id", "email")
                       .orderBy(F.col("email").asc_nulls_first(), "customer_id").limit(limit))
    # Both sides hold at most ``limit`` rows.
    order = [F.col("product_name").asc_nulls_first(), F.col("order_date").asc_nulls_first(),
             F.col("total_amount").asc_nulls_first(), F.col("email").asc_nulls_first(),
             F.col("customer_id"), F.col("product_id")]
    pairs = first_lines.crossJoin(F.broadcast(first_customers)).orderBy(*order).limit(limit)
    keyed = dense_keys(pairs.select("customer_id", "email", "product_id", "product_name",
                                    "order_date", "total_amount"),
                       "order_id", order)
    return keyed.select("order_id", "customer_id", "email", "product_id", "product_name",
                        "order_date", "total_amount")


def build_shipments(typed: DataFrame, products: DataFrame, orders: DataFrame,
                    dated_only: bool = False) -> DataFrame:
    """shipment_id, order_id, product_name, shipment_date, status.

    A catalog row's product is the lowest product id with its cut name; the
    row's ship date and status attach to every order of that product. One
    row per distinct (order, ship date, status).
    """
    rows = typed.select("product_name", "shipment_date", "status")
    if dated_only:
        rows = rows.where(F.col("shipment_date").isNotNull())
    lowest = lowest_id_by(products, "product_name", "product_id")
    per_product = rows.distinct().join(lowest, "product_name")
    joined = (per_product.join(orders.select("order_id", "product_id"), "product_id")
              .select("order_id", "product_name", "shipment_date", "status").distinct())
    return dense_keys(joined, "shipment_id")


def build_fact_orders(typed: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
                      dim_date: DataFrame, seed: int) -> DataFrame:
    """Orders of every current product version of the line's name and the picked customer email.

    One customer row is drawn with ``seed`` for the whole load; every customer
    row bearing its email joins every line. Columns: order_id, customer_id,
    email, product_id, product_name, order_date, order_date_id, total_amount.
    """
    current = dim_product.where(F.col("current_flag")).select("product_id", "product_name")
    lines = (typed.select("product_name", "order_date", "total_amount").distinct()
             .join(current, "product_name"))
    with_customer = attach_picked(lines, dim_customer.select("customer_id", "email"), "email", seed)
    dated = with_customer.join(dim_date.select(F.col("date_id").alias("order_date_id"),
                                               F.col("date").alias("order_date")), "order_date")
    rows = dated.select("customer_id", "email", "product_id", "product_name", "order_date",
                        "order_date_id", "total_amount").distinct()
    return dense_keys(rows, "order_id").select(
        "order_id", "customer_id", "email", "product_id", "product_name", "order_date",
        "order_date_id", "total_amount")


def build_fact_shipments(typed: DataFrame, dim_product: DataFrame, fact_orders: DataFrame,
                         dim_date: DataFrame) -> DataFrame:
    """Dated shipments attached to every fact order of the line's lowest current product.

    Columns: shipment_id, order_id, product_name, shipment_date,
    shipment_date_id, status.
    """
    current = dim_product.where(F.col("current_flag"))
    shipments = build_shipments(typed, current, fact_orders, dated_only=True)
    return shipments.join(dim_date.select(F.col("date_id").alias("shipment_date_id"),
                                          F.col("date").alias("shipment_date")),
                          "shipment_date")


def build_fact_inventory(typed: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Inventory rows of every current product version of the line's name."""
    return build_inventory(typed, dim_product.where(F.col("current_flag")))


# ------------------------------------------------------- reference SQL
# DuckDB forms of the dimension builds whose rows involve no random pick;
# keys are numbered in the same column order as ``dense_keys``.
BUILD_CATEGORIES_SQL = f"""
WITH d AS (SELECT DISTINCT category_name, category_description FROM ({TYPED_CATALOG_SQL}))
SELECT row_number() OVER (ORDER BY category_name NULLS FIRST, category_description NULLS FIRST)
       AS category_id, category_name, category_description FROM d
"""

BUILD_SUPPLIERS_SQL = f"""
WITH d AS (SELECT DISTINCT substring(supplier_name, 1, 64) AS supplier_name,
                  substring(supplier_contact_info, 1, 64) AS contact_info,
                  substring(country, 1, 64) AS country FROM ({VALID_PEOPLE_SQL}))
SELECT row_number() OVER (ORDER BY supplier_name NULLS FIRST, contact_info NULLS FIRST,
                                   country NULLS FIRST) AS supplier_id, * FROM d
"""

BUILD_CUSTOMERS_SQL = f"""
WITH d AS (SELECT DISTINCT substring(first_name, 1, 32) AS first_name,
                  substring(last_name, 1, 32) AS last_name, substring(email, 1, 64) AS email,
                  substring(phone, 1, 32) AS phone, substring(address, 1, 64) AS address
           FROM ({VALID_PEOPLE_SQL}))
SELECT row_number() OVER (ORDER BY first_name NULLS FIRST, last_name NULLS FIRST,
                                   email NULLS FIRST, phone NULLS FIRST, address NULLS FIRST)
       AS customer_id, * FROM d
"""

BUILD_EMPLOYEES_SQL = f"""
WITH d AS (SELECT DISTINCT substring(employee_name, 1, 32) AS first_name,
                  substring(employee_surname, 1, 32) AS last_name,
                  substring(role, 1, 32) AS role,
                  substring(employee_contact_info, 1, 64) AS contact_info
           FROM ({VALID_PEOPLE_SQL}))
SELECT row_number() OVER (ORDER BY first_name NULLS FIRST, last_name NULLS FIRST,
                                   role NULLS FIRST, contact_info NULLS FIRST)
       AS employee_id, * FROM d
"""

BUILD_DIM_DATE_SQL = f"""
WITH t AS ({TYPED_CATALOG_SQL}),
d AS (SELECT order_date AS date FROM t UNION SELECT shipment_date FROM t
      WHERE shipment_date IS NOT NULL)
SELECT row_number() OVER (ORDER BY date) AS date_id, date, CAST(day(date) AS INT) AS day,
       CAST(month(date) AS INT) AS month, CAST(year(date) AS INT) AS year,
       CAST(quarter(date) AS INT) AS quarter, CAST(weekofyear(date) AS INT) AS week_of_year
FROM d WHERE date IS NOT NULL
"""
