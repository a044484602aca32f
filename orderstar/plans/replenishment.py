"""Stock planning: the demand of the coming quarter for every product still sold, set against what is in stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orderstar.functions.numbers import TOTAL
from orderstar.plans.warehouse import ERP, Warehouse
from orderstar.session import ensure_checkpoint_dir

#: Weight of a quarter beside the one after it.
FADE = 0.95


def quarter_number(date: str | F.Column) -> F.Column:
    """Quarters counted through all years, so that neighbours differ by one."""
    return F.year(date) * 4 + F.quarter(date) - 1


def units_by_quarter(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``product_id, quarter, units`` sold; a row per product and quarter, whatever the number of lines."""
    dated = orders.where(F.col("date").isNotNull()).select("source", "orderid", quarter_number("date").alias("quarter"))
    return (lines.where(F.col("product_id").isNotNull()).join(dated, ["source", "orderid"])
            .groupBy("product_id", "quarter").agg(F.sum("quantity").cast(TOTAL).alias("units")))


def expected_total(units: DataFrame, quarter: int) -> float:
    """Units of all products together in ``quarter``: those of the last quarter times the usual step between the two.

    Single products sell too rarely to show a season of their own, so all share this one. The step is the mean over past
    years of the same quarter over the one before it.
    """
    totals = units.where(F.col("quarter") < quarter).groupBy("quarter").agg(F.sum("units").cast("double").alias("units"))
    before = F.lag("units").over(Window.orderBy("quarter"))  # one row per quarter of the calendar
    known = totals.withColumn("step", F.when(before > 0, F.col("units") / before))
    found = known.agg(F.sum(F.when(F.col("quarter") == quarter - 1, F.col("units"))).alias("last"),
                      F.avg(F.when((quarter - F.col("quarter")) % 4 == 0, F.col("step"))).alias("step")).first()
    return (found["last"] or 0.0) * (1.0 if found["step"] is None else found["step"])


def replenishment_plan(units: DataFrame, products: DataFrame, start: str) -> DataFrame:
    """Forecast, outcome, stock and shortfall per product for the quarter that begins at ``start``.

    ``products`` has ``product_id`` and ``units_in_stock``. Demand that comes and goes is smoothed over all quarters,
    those without a sale included; a product's part of the smoothed demand is its part of the expected total. Only quarters
    before ``start`` count. Products never sold have a forecast of 0.
    """
    quarter = int(start[:4]) * 4 + (int(start[5:7]) - 1) // 3
    units = units.join(products.select("product_id"), "product_id", "left_semi")
    past = F.col("quarter") < quarter
    per = units.groupBy("product_id").agg(
        F.greatest(F.sum(F.when(past, F.col("units").cast("double") * F.pow(F.lit(FADE), quarter - F.col("quarter")))), F.lit(0.0)).alias("demand"),
        F.sum(F.when(F.col("quarter") == quarter, F.col("units"))).alias("actual"))
    demand = per.agg(F.sum("demand")).first()[0]
    share = max(expected_total(units, quarter), 0.0) / demand if demand else 0.0
    planned = products.join(per, "product_id", "left").withColumn("forecast_units", F.coalesce(F.col("demand") * share, F.lit(0.0)))
    return planned.select("product_id", "forecast_units", F.coalesce("actual", F.lit(0)).cast(TOTAL).alias("actual_units"), "units_in_stock",
                          F.greatest(F.col("forecast_units") - F.coalesce("units_in_stock", F.lit(0)), F.lit(0.0)).alias("shortfall"))


def stock_replenishment_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan for the last quarter of 2026 over all products that aren't discontinued."""
    ensure_checkpoint_dir(spark)
    wh = Warehouse.open(spark, source_dir)
    products = wh.tables.table(ERP["products"]).where("not discontinued").select("product_id", "units_in_stock")
    units = units_by_quarter(wh.lines, wh.kept_orders).checkpoint()
    return replenishment_plan(units, products, "2026-10-01")
