"""Product analyses over order lines of both sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions import line_revenue, month_period
from orderstar.functions.numbers import TOTAL
from orderstar.operators.aggregates import top_k
from orderstar.operators.ranking import global_competition_rank
from orderstar.plans.warehouse import ERP, Warehouse


def _products(wh: Warehouse) -> DataFrame:
    return wh.tables.table(ERP["products"]).select("product_id", "product_name", "category_name")


def product_ranking(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and order count per product, ranked by revenue.

    The aggregate pre-combines per partition, so the product on a tenth of all
    lines shuffles one row per map task; the distinct order count is planned as
    a (product, order) pre-aggregation that spreads that product's orders.
    """
    rows = lines.where(F.col("product_id").isNotNull())
    per = rows.groupBy("product_id").agg(
        F.sum("quantity").cast(TOTAL).alias("units"),
        F.sum(line_revenue("price", "quantity")).cast(TOTAL).alias("total_revenue"),
        F.countDistinct("source", "orderid").alias("orders"))
    named = per.join(products, "product_id", "left")
    ranked = global_competition_rank(named, "total_revenue", True, ["product_id"], "revenue_rank")
    return ranked.select("product_id", "product_name", "category_name", "units", "total_revenue", "orders",
                         "revenue_rank")


def product_revenue_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products ranked by gross revenue across both sources, with catalog names."""
    wh = Warehouse.open(spark, source_dir)
    return product_ranking(wh.lines, _products(wh))


def category_by_month(lines: DataFrame, fact: DataFrame, products: DataFrame) -> DataFrame:
    """Gross revenue and line count per product category and order month, fact orders only."""
    orders = fact.where(F.col("date").isNotNull()).select("source", "orderid", month_period("date").alias("month"))
    rows = (lines.where(F.col("product_id").isNotNull()).join(orders, ["source", "orderid"])
            .join(products.where(F.col("category_name").isNotNull()), "product_id"))
    return rows.groupBy("category_name", "month").agg(
        F.sum(line_revenue("price", "quantity")).cast(TOTAL).alias("total_revenue"),
        F.count(F.lit(1)).alias("lines"))


def category_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross revenue per product category and order month."""
    wh = Warehouse.open(spark, source_dir)
    return category_by_month(wh.lines, wh.fact_orders, _products(wh))


def product_pairs(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` product pairs that share the most orders.

    Pairs come from joining each order's distinct products with each other on
    the order key, so the work per order is bounded by that order's own
    product count (an order lists a handful of lines), never by a product's
    popularity. Pair counts are pre-combined before the shuffle.
    """
    items = lines.where(F.col("product_id").isNotNull()).select("source", "orderid", "product_id").distinct()
    a = items.select("source", "orderid", F.col("product_id").alias("product_a"))
    b = items.select("source", "orderid", F.col("product_id").alias("product_b"))
    pairs = a.join(b, ["source", "orderid"]).where(F.col("product_a") < F.col("product_b"))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    top = top_k(counts, k, [F.col("orders").desc(), F.col("product_a").asc(), F.col("product_b").asc()])
    return top.select("rank", "product_a", "product_b", "orders").orderBy("rank")


def product_pairs_in_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred product pairs bought together in the most orders."""
    return product_pairs(Warehouse.open(spark, source_dir).lines)


def frequent_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    The per-product counts are a pre-combined aggregate whose size is the
    number of products, so they are exact at no extra cost; a sketch would
    only add error here.
    """
    rows = lines.where(F.col("product_id").isNotNull())
    counts = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = rows.count()
    return counts.where(F.col("approx_lines") >= F.lit(share * total))


def approx_top_products_by_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least one percent of all order lines."""
    return frequent_products(Warehouse.open(spark, source_dir).lines)


def discontinued_revenue(lines: DataFrame, fact: DataFrame, products: DataFrame) -> DataFrame:
    """Gross revenue per source and order month of products flagged as discontinued."""
    gone = products.where("discontinued").select(F.col("product_id").cast("bigint").alias("product_id")).distinct()
    orders = fact.where(F.col("date").isNotNull()).select("source", "orderid", month_period("date").alias("month"))
    return (lines.join(gone, "product_id", "left_semi").join(orders, ["source", "orderid"])
            .groupBy("source", "month").agg(F.sum(line_revenue("price", "quantity")).cast(TOTAL).alias("total_revenue")))


def discontinued_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per month from discontinued products, per source."""
    wh = Warehouse.open(spark, source_dir)
    return discontinued_revenue(wh.lines, wh.kept_orders, wh.tables.table(ERP["products"]))
