"""Catalog and sales summaries over ``products`` and ``product_sales``.

Names, regions and categories compare exactly as stored ('eu' and 'EU' are
different regions). Sales are pre-aggregated per product before meeting the
catalog, so the join sees one row per (product, region) instead of one per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import exact_avg, exact_sum
from tessera.operators.relational import group_collect
from tessera.operators.windows import one_per_key, ranked_with_sum


def category_product_names(products: DataFrame) -> DataFrame:
    """Product names per category, ordered by product id."""
    return group_collect(products, "category", "name", "_id", "names")


def category_price_stats(products: DataFrame) -> DataFrame:
    """Sum, average, maximum, minimum and count of prices per category."""
    return products.groupBy("category").agg(
        exact_sum("price").alias("total"),
        exact_avg("price").alias("average"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.count(F.lit(1)).alias("count"),
    )


def inventory_value(products: DataFrame) -> DataFrame:
    """Stock value and average price per category for products in stock."""
    return (
        products.where(F.col("stock") > 0)
        .groupBy("category")
        .agg(exact_sum("price", times="stock").alias("total_value"), exact_avg("price").alias("avg_price"))
        .orderBy(F.col("total_value").desc_nulls_last(), "category")
    )


def sales_by_region(sales: DataFrame) -> DataFrame:
    """Total sales amount per region."""
    return sales.groupBy("region").agg(F.sum("amount").cast("long").alias("total_sales"))


def sales_by_product(sales: DataFrame) -> DataFrame:
    """Total, average and number of sales per product name."""
    return sales.groupBy("product").agg(
        F.sum("amount").cast("long").alias("total"),
        F.avg("amount").alias("avg_price"),
        F.count(F.lit(1)).alias("units"),
    )


def best_sellers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most sales, ties by name."""
    per_product = sales.groupBy("product").agg(F.count(F.lit(1)).alias("units"), F.sum("amount").cast("long").alias("total"))
    return per_product.orderBy(F.col("units").desc(), F.col("product").asc()).limit(k)


def sales_by_category_region(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales totals and counts per product category and region."""
    per_product = sales.groupBy("product_id", "region").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n")
    )
    catalog = products.select(F.col("_id").alias("product_id"), "category")
    return (
        per_product.join(catalog, "product_id", "inner")
        .groupBy("category", "region")
        .agg(F.sum("total").cast("long").alias("total"), F.sum("n").alias("n"))
    )


def product_abc_classes(sales: DataFrame) -> DataFrame:
    """Products by revenue, with their share of all revenue up to and including them, and
    their class: A while the products before have less than 80 % of it, B below 95 %, else C.
    Repeated deliveries of a sale count once; sales without a positive amount don't count."""
    once = one_per_key(sales.where("amount > 0").select("sale_id", "product_id", "amount"), "sale_id")
    totals = once.groupBy("product_id").agg(F.sum("amount").alias("revenue"))
    ranked = ranked_with_sum(totals, [F.col("revenue").desc(), F.col("product_id").asc()], "revenue")
    # Whole numbers, so that a product exactly at a limit is on the right side of it.
    kind = F.when(F.expr("before * 5 < total * 4"), "A").when(F.expr("before * 20 < total * 19"), "B").otherwise("C")
    share = (F.col("before") + F.col("revenue")) / F.col("total")
    return ranked.select("product_id", "revenue", F.col("rank").cast("bigint"), share.alias("cumulative_share"), kind.alias("class"))


CATEGORY_PRODUCT_NAMES_SQL = """
SELECT category, list(name ORDER BY _id) AS names FROM products GROUP BY category
"""

CATEGORY_PRICE_STATS_SQL = """
SELECT category, CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS total,
       CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) / count(price) AS average,
       max(price) AS max_price, min(price) AS min_price,
       count(*) AS count
FROM products GROUP BY category
"""

INVENTORY_VALUE_SQL = """
SELECT category, CAST(sum(CAST(price AS DECIMAL(38,6)) * stock) AS DOUBLE) AS total_value,
       CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) / count(price) AS avg_price
FROM products WHERE stock > 0 GROUP BY category
"""

SALES_BY_REGION_SQL = "SELECT region, CAST(sum(amount) AS BIGINT) AS total_sales FROM product_sales GROUP BY region"

SALES_BY_PRODUCT_SQL = """
SELECT product, CAST(sum(amount) AS BIGINT) AS total, avg(amount) AS avg_price, count(*) AS units
FROM product_sales GROUP BY product
"""

BEST_SELLERS_SQL = """
SELECT product, count(*) AS units, CAST(sum(amount) AS BIGINT) AS total FROM product_sales
GROUP BY product ORDER BY units DESC, product LIMIT 10
"""

SALES_BY_CATEGORY_REGION_SQL = """
SELECT p.category, s.region, CAST(sum(s.amount) AS BIGINT) AS total, count(*) AS n
FROM product_sales s JOIN products p ON s.product_id = p._id
GROUP BY p.category, s.region
"""

PRODUCT_ABC_CLASSES_SQL = """
WITH s AS (SELECT DISTINCT sale_id, product_id, amount FROM product_sales WHERE amount > 0),
p AS (SELECT product_id, CAST(sum(amount) AS BIGINT) revenue FROM s GROUP BY product_id),
r AS (
  SELECT *, row_number() OVER w AS rank, sum(revenue) OVER w AS upto, sum(revenue) OVER () AS total
  FROM p WINDOW w AS (ORDER BY revenue DESC, product_id))
SELECT product_id, revenue, rank, CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN (upto - revenue) * 5 < total * 4 THEN 'A' WHEN (upto - revenue) * 20 < total * 19 THEN 'B' ELSE 'C' END AS class
FROM r
"""
