"""Feeds to the eight normalised operational tables.

Invalid lines are set aside with their reason; the rest build categories,
suppliers, products, inventory, customers, orders, shipments and employees.
Every table is checked (keys unique and not null, references resolve,
not-null and width rules) before any is written, and each run writes a fresh
snapshot, so a rerun with the same feeds and seed yields the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gesso import schema
from gesso.operators.checks import require_clean, table_report
from gesso.plans import loads, validate
from gesso.session import releasing, run_concurrently, run_dir, stored
from gesso.sources.feeds import (CATALOG_COLUMNS, PEOPLE_COLUMNS, file_names, stage_catalog,
                                 stage_people, staged_schema)
from gesso.sources.tables import count_tables, read_snapshot, read_table, write_snapshot

DEFAULT_SEED = 42


class FeedInputs:
    """Validated feeds, each written once on first use."""

    def __init__(self, catalog: DataFrame, people: DataFrame):
        self.catalog = catalog
        self.raw_people = people

    @cached_property
    def typed(self) -> DataFrame:
        """Valid, typed catalog lines."""
        return stored(validate.typed_catalog(self.catalog))

    @cached_property
    def people(self) -> DataFrame:
        """Valid people rows, text as staged."""
        return stored(validate.valid_people(self.raw_people))


class OperationalLoad:
    """The eight operational tables of one load, each computed on first use."""

    def __init__(self, catalog: DataFrame, people: DataFrame, seed: int = DEFAULT_SEED):
        self.feeds = FeedInputs(catalog, people)
        self.seed = seed

    @cached_property
    def categories(self) -> DataFrame:
        return loads.build_categories(self.feeds.typed)

    @cached_property
    def suppliers(self) -> DataFrame:
        return loads.build_suppliers(self.feeds.people)

    @cached_property
    def products(self) -> DataFrame:
        return loads.build_products(self.feeds.typed, self.categories, self.suppliers, self.seed)

    @cached_property
    def inventory(self) -> DataFrame:
        return loads.build_inventory(self.feeds.typed, self.products)

    @cached_property
    def customers(self) -> DataFrame:
        return loads.build_customers(self.feeds.people)

    @cached_property
    def orders(self) -> DataFrame:
        return loads.build_orders(self.feeds.typed, self.products, self.customers)

    @cached_property
    def shipments(self) -> DataFrame:
        return loads.build_shipments(self.feeds.typed, self.products, self.orders)

    @cached_property
    def employees(self) -> DataFrame:
        return loads.build_employees(self.feeds.people)

    def table(self, name: str) -> DataFrame:
        """One table, built on first use."""
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        """All eight tables; independent ones are keyed concurrently, parents first."""
        for wave in (("typed", "people"),
                     ("categories", "suppliers", "customers", "employees"),
                     ("products",), ("inventory", "orders"), ("shipments",)):
            run_concurrently([lambda n=n: self._touch(n) for n in wave])
        return {s.name: self.table(s.name) for s in schema.OPERATIONAL}

    def _touch(self, name: str) -> None:
        getattr(self.feeds, name) if name in ("typed", "people") else self.table(name)


def normalize(catalog: DataFrame, people: DataFrame, seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    """Build the eight operational tables (with their descriptive load columns).

    Returns the tables keyed by name; ``operational(...)`` narrows them to the
    declared schemas.
    """
    return OperationalLoad(catalog, people, seed).tables()


def operational(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables narrowed to their declared operational schemas."""
    return {s.name: tables[s.name].select(*s.names) for s in schema.OPERATIONAL}


def read_feeds(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The staged catalog and people feeds of a source folder, all text as declared."""
    return (read_table(spark, source_dir, "catalog_feed", staged_schema(CATALOG_COLUMNS)),
            read_table(spark, source_dir, "people_feed", staged_schema(PEOPLE_COLUMNS)))


def normalize_feeds(spark: SparkSession, catalog: DataFrame, people: DataFrame, target: str,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Quarantine, build, check and write the operational snapshot to ``target``.

    Writes ``<target>/<table>`` for the eight tables and the quarantined lines
    to ``<target>/_quarantine/{catalog,people}``; what was staged on the way is
    deleted. Returns (table_name, row_count) of the rows written.
    """
    with releasing(spark):
        tables = operational(normalize(catalog, people, seed))
        require_clean(table_report(tables, schema.SPECS))
        write_snapshot(tables, target)
        write_snapshot({"_quarantine/catalog": validate.catalog_quarantine(catalog),
                        "_quarantine/people": validate.people_quarantine(people)}, target)
    return count_tables(read_snapshot(spark, target, schema.OPERATIONAL))


def normalize_feeds_job(spark: SparkSession, source_dir: str, target: str | None = None,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Run ``normalize_feeds`` over the staged feeds of a source folder."""
    return normalize_feeds(spark, *read_feeds(spark, source_dir),
                           target or run_dir(spark, "operational"), seed)


def load_shop_from_csv(spark: SparkSession, catalog_paths: str | Sequence[str],
                       people_paths: str | Sequence[str], target: str | None = None,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Load the eight operational tables from the CSV files of both feeds.

    Each argument is a file, a folder or a list of either. Writes what
    ``normalize_feeds`` writes to ``target``, which must be new, and to
    ``<target>/_files`` the account that it returns, a row for every file:
    feed, source_file, records, rejected_records and loaded_records. A record
    with a wrong field count fails the load before anything is written.
    """
    target = target or run_dir(spark, "shop")
    with releasing(spark):
        catalog, people = stage_catalog(spark, catalog_paths), stage_people(spark, people_paths)
        normalize_feeds(spark, catalog, people, target, seed)
        account = _files_account(spark, "catalog", catalog_paths, catalog, validate.catalog_reason())
        account = account.unionByName(
            _files_account(spark, "people", people_paths, people, validate.people_missing_column()))
        write_snapshot({"_files": account}, target)
    return spark.read.schema(account.schema).parquet(f"{target}/_files")


def _files_account(spark: SparkSession, feed: str, paths: str | Sequence[str], staged: DataFrame,
                   reason: Column) -> DataFrame:
    """Records read, rejected and loaded for every file of a feed, also one with a header only."""
    counts = staged.groupBy("source_file").agg(F.count(F.lit(1)).alias("records"),
                                               F.count(reason).alias("rejected_records"))
    return (file_names(spark, paths).join(counts, "source_file", "left")
            .fillna(0, ["records", "rejected_records"])
            .select(F.lit(feed).alias("feed"), "source_file", "records", "rejected_records",
                    (F.col("records") - F.col("rejected_records")).alias("loaded_records")))


def load_table_job(name: str):
    """A job returning one load's table (with its descriptive columns)."""
    columns = {
        "categories": ["category_id", "category_name", "category_description"],
        "suppliers": ["supplier_id", "supplier_name", "contact_info", "country"],
        "products": ["product_id", "category_name", "category_description", "supplier_name",
                     "supplier_contact_info", "product_name", "product_description", "price",
                     "stock_quantity"],
        "inventory": ["inventory_id", "product_id", "product_name", "quantity", "location"],
        "customers": ["customer_id", "first_name", "last_name", "email", "phone", "address"],
        "orders": ["order_id", "customer_id", "email", "product_id", "product_name",
                   "order_date", "total_amount"],
        "shipments": ["shipment_id", "order_id", "product_name", "shipment_date", "status"],
        "employees": ["employee_id", "first_name", "last_name", "role", "contact_info"],
    }[name]

    def job(spark: SparkSession, source_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
        return OperationalLoad(*read_feeds(spark, source_dir), seed).table(name).select(*columns)

    job.__name__ = f"load_{name}_job"
    job.__doc__ = f"Build the operational {name} table from the feeds of a source folder."
    return job


load_categories_job = load_table_job("categories")
load_suppliers_job = load_table_job("suppliers")
load_products_job = load_table_job("products")
load_inventory_job = load_table_job("inventory")
load_customers_job = load_table_job("customers")
load_orders_job = load_table_job("orders")
load_shipments_job = load_table_job("shipments")
load_employees_job = load_table_job("employees")
