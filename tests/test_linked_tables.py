"""Tables that hang on a random supplier pick equal what the feeds give for the supplier picked."""

from __future__ import annotations

from collections import Counter

from gesso.plans import loads, normalize, validate
from tests.oracle import duckdb_rows, normalised

PRODUCTS_SQL = f"""
WITH t AS ({validate.TYPED_CATALOG_SQL}), c AS ({loads.BUILD_CATEGORIES_SQL}),
s AS ({loads.BUILD_SUPPLIERS_SQL}),
p AS (SELECT DISTINCT category_name, product_name, product_description, price, stock_quantity FROM t)
SELECT p.category_name, c.category_description, s.supplier_name, s.contact_info, p.product_name,
       p.product_description, p.price, p.stock_quantity
FROM p JOIN c ON p.category_name = c.category_name JOIN s ON s.supplier_name = '<picked>'
"""

STOCK_SQL = f"""
SELECT DISTINCT product_name, inventory_quantity, location FROM ({validate.TYPED_CATALOG_SQL})
"""


def test_products_and_inventory_follow_the_feeds(spark, sf_small):
    products = normalize.load_products_job(spark, sf_small).collect()
    suppliers = {r.supplier_name for r in products}
    assert len(suppliers) == 1
    _, expected = duckdb_rows(sf_small, PRODUCTS_SQL.replace(
        "<picked>", suppliers.pop().replace("'", "''")))
    columns = ["category_name", "category_description", "supplier_name", "supplier_contact_info",
               "product_name", "product_description", "price", "stock_quantity"]
    assert normalised([tuple(r[c] for c in columns) for r in products]) == normalised(expected)
    assert len({r.product_id for r in products}) == len(products)

    assert_stock_of_products(normalize.load_inventory_job(spark, sf_small).collect(), products,
                             sf_small)


def assert_stock_of_products(inventory, products, sf_small):
    """Every stock line appears once for each product row that bears its name."""
    bearers = Counter(r.product_name for r in products)
    _, stock = duckdb_rows(sf_small, STOCK_SQL)
    found = Counter((r.product_name, r.quantity, r.location) for r in inventory)
    assert found == +Counter({tuple(line): bearers[line[0]] for line in stock})
    assert len({r.inventory_id for r in inventory}) == len(inventory)
