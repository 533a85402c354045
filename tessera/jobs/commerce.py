"""Catalog and sales jobs over ``products`` and ``product_sales``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import commerce as plan
from tessera.session import run_folder
from tessera.sources.sinks import sink_parquet
from tessera.sources.tables import read_table


def _p(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


def _s(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_sales")


def category_product_names(spark: SparkSession, root: str) -> DataFrame:
    return plan.category_product_names(_p(spark, root))


def category_price_stats(spark: SparkSession, root: str) -> DataFrame:
    return plan.category_price_stats(_p(spark, root))


def inventory_value(spark: SparkSession, root: str) -> DataFrame:
    return plan.inventory_value(_p(spark, root))


def sales_by_region(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Total sales per region, written as a Parquet table (replacing earlier output)."""
    target = out or run_folder(spark, "sales_by_region") + "/sales_by_region"
    sink_parquet(plan.sales_by_region(_s(spark, root)), target)
    return spark.read.parquet(target)


def sales_by_product(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Total, average and number of sales per product, written as a Parquet table."""
    target = out or run_folder(spark, "sales_by_product") + "/sales_by_product"
    sink_parquet(plan.sales_by_product(_s(spark, root)), target)
    return spark.read.parquet(target)


def best_sellers(spark: SparkSession, root: str) -> DataFrame:
    return plan.best_sellers(_s(spark, root))


def sales_by_category_region(spark: SparkSession, root: str) -> DataFrame:
    return plan.sales_by_category_region(_s(spark, root), _p(spark, root))


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    return plan.product_abc_classes(_s(spark, root))
