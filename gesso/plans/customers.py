"""Customers over time and customers registered twice.

The warehouse's facts refer to one row for each customer. Two jobs work beside
it: type 2 history over the full customer extracts that the shop takes twice a
year, and merging the records that one person registered under one email.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gesso import schema
from gesso.functions.text import normalize_email
from gesso.operators.checks import primary_key_violations, require_clean
from gesso.operators.history import apply_extracts
from gesso.session import releasing, run_dir, stored
from gesso.sources.tables import CommittedStore, read_table, write_snapshot

TRACKED = ("first_name", "last_name", "email", "phone", "address")


# --------------------------------------------------------------- history
class CustomerHistory:
    """The customer dimension as type 2 history, committed below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = CommittedStore(spark, root)

    def versions(self) -> DataFrame:
        """Every version of every customer."""
        return self.store.read(schema.CUSTOMER_HISTORY)

    def apply(self, extracts: DataFrame) -> DataFrame:
        """Apply extracts and commit the result as a new snapshot; returns all versions.

        Extracts may come one by one, oldest first, or together. One that was
        applied before adds nothing. One that was taken before the latest applied
        extract and was never applied fails, because customers that did not
        change since leave no trace of when they were last seen.
        """
        with releasing(self.spark):
            self._apply(extracts)
        return self.versions()

    def _apply(self, extracts: DataFrame) -> None:
        spec = schema.CUSTOMER_HISTORY
        applied = self.store.read(schema.APPLIED_EXTRACTS)
        fresh = stored(extracts.select("extracted_at").distinct()
                       .join(applied, "extracted_at", "left_anti"))
        if fresh.isEmpty():
            return
        latest = applied.agg(F.max("extracted_at")).first()[0]
        oldest = fresh.agg(F.min("extracted_at")).first()[0]
        if latest is not None and oldest <= latest:
            raise ValueError(f"the extract of {oldest} is older than one applied before ({latest})")
        versions = stored(apply_extracts(
            self.versions(), extracts.join(fresh, "extracted_at", "left_semi"), "customer_id",
            "customer_scd_id", "extracted_at", TRACKED))
        require_clean(primary_key_violations(versions, spec.name, list(spec.primary_key)))
        run_id = f"r{uuid.uuid4().hex[:16]}"
        self.store.replace(spec, versions, run_id)
        # A stop before this line only means that the extracts are applied again, to no effect.
        self.store.append(schema.APPLIED_EXTRACTS, fresh, run_id)


def dim_customer_history_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Apply all customer extracts of a source folder to the history at ``root`` (new if omitted)."""
    history = CustomerHistory(spark, root or run_dir(spark, "customer_history"))
    return history.apply(read_table(spark, source_dir, "src_customer_extracts"))


# --------------------------------------------------------------- merging
def surviving_customers(customers: DataFrame) -> DataFrame:
    """One row for each email, compared without case and surrounding white space.

    The record with the lowest id survives; a missing phone or address comes from
    the lowest id that has one. Adds ``merged_records``.
    """
    def lowest(column: str):
        pair = F.struct("customer_id", column)
        return F.min(F.when(F.col(column).isNotNull(), pair))[column].alias(column)

    kept = F.min(F.struct("customer_id", "first_name", "last_name", "email")).alias("kept")
    return (customers.groupBy(normalize_email("email").alias("identity"))
            .agg(kept, lowest("phone"), lowest("address"), F.count(F.lit(1)).alias("merged_records"))
            .select("identity", "kept.*", "phone", "address", "merged_records"))


def merge_duplicate_customers(spark: SparkSession, customers: DataFrame, orders: DataFrame,
                              target: str) -> DataFrame:
    """Merge customers registered repeatedly under one email and re-point their orders.

    Writes to ``target``: ``customers`` (the survivors), ``customer_map`` (every
    customer_id with its surviving_id) and ``orders`` (repeated deliveries once,
    under surviving ids; orders of unknown customers are left out). Returns the
    survivors with their order_count and revenue.
    """
    with releasing(spark):
        survivors = stored(surviving_customers(customers))
        ids = survivors.select("identity", F.col("customer_id").alias("surviving_id"))
        customer_map = stored(
            customers.select("customer_id", normalize_email("email").alias("identity"))
            .join(ids, "identity").select("customer_id", "surviving_id"))
        moved = (orders.distinct().join(customer_map, "customer_id")
                 .withColumn("customer_id", F.col("surviving_id")).select(*orders.columns))
        write_snapshot({"customers": survivors.drop("identity"), "customer_map": customer_map,
                        "orders": moved}, target)
    totals = (spark.read.schema(orders.schema).parquet(f"{target}/orders").groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("revenue")))
    return (spark.read.schema(survivors.drop("identity").schema).parquet(f"{target}/customers")
            .join(totals, "customer_id", "left")
            .select("customer_id", "first_name", "last_name", "email", "phone", "address", "merged_records",
                    F.coalesce("order_count", F.lit(0)).alias("order_count"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue")))


def merge_duplicate_customers_job(spark: SparkSession, source_dir: str,
                                  target: str | None = None) -> DataFrame:
    """Merge the customers of a source folder."""
    return merge_duplicate_customers(spark, read_table(spark, source_dir, "src_customers"),
                                     read_table(spark, source_dir, "src_orders"),
                                     target or run_dir(spark, "merged_customers"))


# ------------------------------------------------------- reference SQL
# DuckDB statements over the extracts registered as views. Version keys follow
# customer and time, as the job numbers the versions of a first run.
DIM_CUSTOMER_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT * FROM src_customer_extracts),
c AS (SELECT *, row_number() OVER w = 1 OR lag(first_name) OVER w IS DISTINCT FROM first_name
             OR lag(last_name) OVER w IS DISTINCT FROM last_name
             OR lag(email) OVER w IS DISTINCT FROM email OR lag(phone) OVER w IS DISTINCT FROM phone
             OR lag(address) OVER w IS DISTINCT FROM address AS opens
      FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)),
v AS (SELECT *, lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS next
      FROM c WHERE opens)
SELECT row_number() OVER (ORDER BY customer_id, extracted_at) AS customer_scd_id, customer_id,
       first_name, last_name, email, phone, address, extracted_at AS start_date,
       coalesce(next, TIMESTAMP '9999-12-31 00:00:00') AS end_date, next IS NULL AS current_flag
FROM v
"""

MERGE_DUPLICATE_CUSTOMERS_SQL = r"""
WITH c AS (SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS identity FROM src_customers),
m AS (SELECT *, MIN(customer_id) OVER (PARTITION BY identity) AS surviving_id FROM c),
o AS (SELECT surviving_id, COUNT(*) AS order_count, SUM(total_amount) AS revenue
      FROM (SELECT DISTINCT * FROM src_orders) JOIN m USING (customer_id) GROUP BY 1),
g AS (SELECT surviving_id, arg_min(phone, customer_id) FILTER (phone IS NOT NULL) AS phone,
             arg_min(address, customer_id) FILTER (address IS NOT NULL) AS address,
             COUNT(*) AS merged_records
      FROM m GROUP BY 1)
SELECT c.customer_id, c.first_name, c.last_name, c.email, g.phone, g.address, g.merged_records,
       coalesce(o.order_count, 0) AS order_count,
       CAST(coalesce(o.revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM g JOIN c ON c.customer_id = g.surviving_id LEFT JOIN o ON o.surviving_id = g.surviving_id
"""
