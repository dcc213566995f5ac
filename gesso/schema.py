"""Declared table schemas: columns, types, widths, defaults and keys.

Parquet files do not enforce keys, widths or defaults, so each table carries
its rules here; ``operators.checks`` turns them into violation counts and
``operators.conform`` applies types and defaults. Text columns are unbounded
strings in Spark; a declared ``width`` is the character limit the loads cut to
and the checks enforce.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = "decimal(10,2)"
# The open end of a validity interval.
OPEN_END = "9999-12-31 00:00:00"

_NO_DEFAULT = object()


@dataclass(frozen=True)
class Col:
    """One declared column."""

    name: str
    dtype: str
    nullable: bool = True
    width: int | None = None
    default: object = field(default=_NO_DEFAULT, compare=False)

    @property
    def has_default(self) -> bool:
        """Whether the column declares a default."""
        return self.default is not _NO_DEFAULT


@dataclass(frozen=True)
class ForeignKey:
    """``column`` must hold a value of ``parent.parent_column`` when not null."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A table's declared shape and rules."""

    name: str
    columns: tuple[Col, ...]
    primary_key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def names(self) -> list[str]:
        """Column names in declared order."""
        return [c.name for c in self.columns]

    def column(self, name: str) -> Col:
        """The declared column called ``name``."""
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    def struct(self) -> T.StructType:
        """The Spark schema (every field nullable; rules are checked, not enforced)."""
        return T.StructType.fromDDL(self.ddl())

    def ddl(self) -> str:
        """The columns as a Spark DDL string."""
        return ", ".join(f"{c.name} {c.dtype}" for c in self.columns)


def _id(name: str) -> Col:
    return Col(name, "bigint", nullable=False)


def _text(name: str, width: int | None = None, nullable: bool = True) -> Col:
    return Col(name, "string", nullable=nullable, width=width)


# ---------------------------------------------------------------- operational
CATEGORIES = TableSpec(
    "categories",
    (_id("category_id"), _text("category_name", 64, False), _text("category_description")),
    ("category_id",),
)
SUPPLIERS = TableSpec(
    "suppliers",
    (_id("supplier_id"), _text("supplier_name", 64, False), _text("contact_info", 64),
     _text("country", 64)),
    ("supplier_id",),
)
PRODUCTS = TableSpec(
    "products",
    (_id("product_id"), _id("category_id"), _id("supplier_id"),
     _text("product_name", 64, False), _text("product_description"),
     Col("price", MONEY, nullable=False), Col("stock_quantity", "int", nullable=False)),
    ("product_id",),
    (ForeignKey("category_id", "categories", "category_id"),
     ForeignKey("supplier_id", "suppliers", "supplier_id")),
)
INVENTORY = TableSpec(
    "inventory",
    (_id("inventory_id"), _id("product_id"), Col("quantity", "int", nullable=False),
     _text("location", 64, False)),
    ("inventory_id",),
    (ForeignKey("product_id", "products", "product_id"),),
)
CUSTOMERS = TableSpec(
    "customers",
    (_id("customer_id"), _text("first_name", 32, False), _text("last_name", 32, False),
     _text("email", 64, False), _text("phone", 32), _text("address", 64)),
    ("customer_id",),
)
ORDERS = TableSpec(
    "orders",
    (_id("order_id"), _id("customer_id"), _id("product_id"),
     Col("order_date", "date", nullable=False), Col("total_amount", MONEY, nullable=False)),
    ("order_id",),
    (ForeignKey("customer_id", "customers", "customer_id"),
     ForeignKey("product_id", "products", "product_id")),
)
SHIPMENTS = TableSpec(
    "shipments",
    (_id("shipment_id"), _id("order_id"), Col("shipment_date", "date"),
     _text("status", 32, False)),
    ("shipment_id",),
    (ForeignKey("order_id", "orders", "order_id"),),
)
EMPLOYEES = TableSpec(
    "employees",
    (_id("employee_id"), _text("first_name", 32, False), _text("last_name", 32, False),
     _text("role", 32, False), _text("contact_info", 64)),
    ("employee_id",),
)

# Load order: parents before children.
OPERATIONAL = (CATEGORIES, SUPPLIERS, PRODUCTS, INVENTORY, CUSTOMERS, ORDERS, SHIPMENTS,
               EMPLOYEES)

# ------------------------------------------------------------------ warehouse
DIM_CATEGORY = TableSpec("dim_category", CATEGORIES.columns, ("category_id",))
DIM_SUPPLIER = TableSpec("dim_supplier", SUPPLIERS.columns, ("supplier_id",))
DIM_PRODUCT = TableSpec(
    "dim_product",
    (_id("product_scd_id"), _id("product_id"), _id("category_id"), _id("supplier_id"),
     _text("product_name", 64, False), _text("product_description"),
     Col("price", MONEY, nullable=False), Col("start_date", "timestamp_ntz"),
     Col("end_date", "timestamp_ntz"), Col("current_flag", "boolean", default=True)),
    ("product_scd_id",),
    (ForeignKey("category_id", "dim_category", "category_id"),
     ForeignKey("supplier_id", "dim_supplier", "supplier_id")),
)
DIM_CUSTOMER = TableSpec("dim_customer", CUSTOMERS.columns, ("customer_id",))
DIM_EMPLOYEE = TableSpec("dim_employee", EMPLOYEES.columns, ("employee_id",))
DIM_DATE = TableSpec(
    "dim_date",
    (_id("date_id"), Col("date", "date"), Col("day", "int"), Col("month", "int"),
     Col("year", "int"), Col("quarter", "int"), Col("week_of_year", "int")),
    ("date_id",),
)
FACT_ORDERS = TableSpec(
    "fact_orders",
    (_id("order_id"), _id("customer_id"), _id("product_id"), _id("order_date_id"),
     Col("total_amount", MONEY, nullable=False)),
    ("order_id",),
    (ForeignKey("customer_id", "dim_customer", "customer_id"),
     ForeignKey("product_id", "dim_product", "product_id"),
     ForeignKey("order_date_id", "dim_date", "date_id")),
)
FACT_SHIPMENTS = TableSpec(
    "fact_shipments",
    (_id("shipment_id"), _id("order_id"), _id("shipment_date_id"), _text("status", 32, False)),
    ("shipment_id",),
    (ForeignKey("order_id", "fact_orders", "order_id"),
     ForeignKey("shipment_date_id", "dim_date", "date_id")),
)
FACT_INVENTORY = TableSpec(
    "fact_inventory",
    (_id("inventory_id"), _id("product_id"), Col("quantity", "int", nullable=False),
     _text("location", 64, False)),
    ("inventory_id",),
    (ForeignKey("product_id", "dim_product", "product_id"),),
)

# Load order: dimensions before facts, orders before shipments.
WAREHOUSE = (DIM_CATEGORY, DIM_SUPPLIER, DIM_PRODUCT, DIM_CUSTOMER, DIM_EMPLOYEE, DIM_DATE,
             FACT_ORDERS, FACT_SHIPMENTS, FACT_INVENTORY)

SPECS = {s.name: s for s in OPERATIONAL + WAREHOUSE}

# Customers as type 2 history, kept by itself: the warehouse's facts refer to DIM_CUSTOMER.
CUSTOMER_HISTORY = TableSpec(
    "dim_customer_history",
    (_id("customer_scd_id"), *CUSTOMERS.columns, Col("start_date", "timestamp_ntz"),
     Col("end_date", "timestamp_ntz"), Col("current_flag", "boolean", default=True)),
    ("customer_scd_id",),
)
APPLIED_EXTRACTS = TableSpec(
    "applied_extracts", (Col("extracted_at", "timestamp_ntz", nullable=False),), ("extracted_at",))

# ------------------------------------------------------ source extracts (typed)
# The operational database's extracts carry the operational tables' shapes;
# the file names add a ``src_`` prefix.
SOURCE_PREFIX = "src_"

# ----------------------------------------------------------- price changes
PRICE_CHANGES = TableSpec(
    "price_changes",
    (_id("change_id"), _text("product_name", nullable=False), Col("price", MONEY, nullable=False),
     _text("product_description"), Col("changed_at", "timestamp_ntz", nullable=False)),
    ("change_id",),
)
