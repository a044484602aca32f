"""Customer lifetime value: what each customer will spend in the coming year, from its own orders and everyone's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderstar.functions.numbers import TOTAL
from orderstar.plans.warehouse import Warehouse
from orderstar.session import ensure_checkpoint_dir

#: Orders whose weight the average of all customers has beside a customer's own, and beside a class's own.
PRIOR_ORDERS, PRIOR_CLASS_ORDERS = 20, 200


def order_history(orders: DataFrame, start: str) -> DataFrame:
    """One row per customer with an order before ``start``: order counts, revenue and the class of its order count."""
    day = F.to_date(F.lit(start))
    date = F.to_date("date")
    last = (date >= F.add_months(day, -12)).cast("int")
    before = ((date >= F.add_months(day, -24)) & (date < F.add_months(day, -12))).cast("int")
    per = orders.where(date < day).groupBy("customer_key").agg(
        F.count("*").alias("orders"), F.sum(last).alias("last_year"), F.sum(before).alias("year_before"),
        F.sum(F.col("revenue").cast("double")).alias("spent"))
    return per.withColumn("earlier", F.col("orders") - F.col("last_year"))


def _size_class(orders: str) -> F.Column:
    """Customers whose order counts lie between two powers of two share a class."""
    return F.floor(F.log2(orders)).cast("int")


def expected_revenue(orders: DataFrame, start: str = "2026-01-01") -> DataFrame:
    """``customer_key, predicted_revenue`` for the twelve months from ``start``, from orders before it alone.

    How often customers come back is learned from the last known year: for customers of each size, orders in that year
    over all orders before it. Sizes with little history lean on the rate of all. The orders so expected are scaled to the
    trend of the total, less the share that new customers bring. An order is worth the customer's mean, shrunk towards the
    mean of all. Only one row per size and one of totals leave the customers, so the fit costs one pass at any scale.
    """
    history = order_history(orders, start)
    known = history.where("earlier > 0")
    totals = history.agg(*(F.sum(c).cast("double").alias(c) for c in ("orders", "last_year", "year_before", "spent", "earlier")),
                         F.sum(F.when(F.col("earlier") > 0, F.col("last_year")).otherwise(0)).cast("double").alias("returned")).first()
    if not totals["orders"]:
        return history.select("customer_key", F.lit(0.0).alias("predicted_revenue"))
    growth = min(2.0, max(0.5, totals["last_year"] / totals["year_before"])) if totals["year_before"] else 1.0
    rate = totals["returned"] / totals["earlier"] if totals["earlier"] else 1.0
    coming = (totals["returned"] if totals["earlier"] else totals["last_year"]) * growth
    mean = totals["spent"] / totals["orders"]

    rates = known.groupBy(_size_class("earlier").alias("size")).agg(
        ((F.sum("last_year") + PRIOR_CLASS_ORDERS * rate) / (F.sum("earlier") + PRIOR_CLASS_ORDERS)).alias("rate"))
    sized = history.withColumn("size", _size_class("orders")).join(F.broadcast(rates), "size", "left").withColumn(
        "expected", F.col("orders") * F.coalesce("rate", F.lit(rate)))
    all_expected = sized.agg(F.sum("expected")).first()[0]
    worth = (F.col("spent") + PRIOR_ORDERS * mean) / (F.col("orders") + PRIOR_ORDERS)
    scale = coming / all_expected if all_expected else 0.0
    return sized.select("customer_key", F.greatest(F.col("expected") * scale * worth, F.lit(0.0)).alias("predicted_revenue"))


def value_against_outcome(orders: DataFrame, start: str = "2026-01-01") -> DataFrame:
    """The prediction for every known customer beside the revenue of the twelve months that followed."""
    date = F.to_date("date")
    day = F.to_date(F.lit(start))
    actual = orders.where((date >= day) & (date < F.add_months(day, 12))).groupBy("customer_key").agg(F.sum("revenue").alias("actual"))
    return expected_revenue(orders, start).join(actual, "customer_key", "left").select(
        "customer_key", "predicted_revenue", F.coalesce("actual", F.lit(0)).cast(TOTAL).alias("actual_revenue"))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted and actual 2026 revenue of every customer that ordered before."""
    ensure_checkpoint_dir(spark)
    orders = Warehouse.open(spark, source_dir).keyed_orders().where(F.col("date").isNotNull())
    return value_against_outcome(orders.select("customer_key", "date", "revenue").checkpoint())
