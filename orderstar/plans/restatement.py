"""Month figures as they were known at each later month end, from the versions of every order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions import delivered_flag, id_text
from orderstar.functions.numbers import TOTAL
from orderstar.plans.warehouse import ERP, Warehouse, warehouse_path, write_table

FIGURES = {"total_orders": "bigint", "delivered": "bigint", "total_revenue": TOTAL}


def order_history(erp_orders: DataFrame) -> DataFrame:
    """Every distinct version of an order with the period ``[valid_from, valid_to)`` in which it was current.

    The newest version has no end. Copies of a version count once.
    """
    versions = erp_orders.dropDuplicates(["order_id", "last_modified"])
    following = F.lead("last_modified").over(Window.partitionBy("order_id").orderBy("last_modified"))
    return versions.withColumns({"valid_from": F.col("last_modified"), "valid_to": following})


def _month(col: str) -> F.Column:
    return F.trunc(F.col(col).cast("date"), "month")


def restated_figures(history: DataFrame, wh: Warehouse) -> DataFrame:
    """Orders, delivered orders and revenue per order month and close month.

    A version counts from the close of the month in which it arrived until a newer one arrives. These spans are
    summed per month first; only their starts and ends, at most one row for each pair of months, are then added up
    along the closes. Orders whose customer or employee doesn't resolve are left out, as in the fact.
    """
    latest = history.agg(F.max(_month("valid_from"))).first()[0]
    spans = history.where("order_date is not null").select(
        F.lit("sql").alias("source"), id_text("order_id").alias("orderid"), F.col("customer_id").cast("string").alias("c_ref"),
        id_text("employee_id").alias("e_ref"), delivered_flag("shipped_date").alias("delivered"), _month("order_date").alias("month"),
        F.greatest(_month("valid_from"), _month("order_date")).alias("since"), _month("valid_to").alias("until"))
    spans = spans.where((F.col("since") <= F.lit(latest)) & (F.col("until").isNull() | (F.col("until") > F.col("since"))))
    customers = wh.customers.select("source", F.col("customerid").alias("c_ref"))
    employees = wh.employees.select("source", F.col("employeeid").alias("e_ref"))
    resolved = (spans.join(customers, ["source", "c_ref"], "left_semi").join(employees, ["source", "e_ref"], "left_semi")
                .join(wh.revenue, ["source", "orderid"], "left"))
    summed = resolved.groupBy("month", "since", "until").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("delivered").alias("delivered"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("total_revenue"))

    starts = summed.select("month", F.col("since").alias("close"), *FIGURES)
    ends = summed.where("until is not null").select("month", F.col("until").alias("close"), *[(-F.col(c)).alias(c) for c in FIGURES])
    changes = starts.unionByName(ends).groupBy("month", "close").agg(*[F.sum(c).alias(c) for c in FIGURES])
    closes = changes.groupBy("month").agg(F.explode(F.sequence("month", F.lit(latest), F.expr("interval 1 month"))).alias("close"))
    so_far = Window.partitionBy("month").orderBy("close").rowsBetween(Window.unboundedPreceding, 0)
    return closes.join(changes, ["month", "close"], "left").select(
        F.date_format("month", "yyyy-MM").alias("month"), F.date_format("close", "yyyy-MM").alias("close_month"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(t).alias(c) for c, t in FIGURES.items()])


def restated_month_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history of all ERP orders, then each month's figures as known at every later month end."""
    wh = Warehouse.open(spark, source_dir)
    history = write_table(order_history(wh.tables.table(ERP["orders"])), warehouse_path(spark, source_dir, "order_history"))
    return restated_figures(history, wh)
