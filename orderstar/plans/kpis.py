"""Delivery and revenue KPIs over the order fact.

Every report groups fact orders (joined to their customer and employee
members) and computes ``total_orders``, ``delivered``, ``total_revenue`` and
``not_delivered``. Null and empty group keys are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions import month_period, order_year
from orderstar.functions.numbers import TOTAL
from orderstar.operators.aggregates import kpis_by, present
from orderstar.plans.warehouse import Warehouse


def global_kpis(fact: DataFrame) -> DataFrame:
    """One row over every fact order; all measures are 0, never null, without orders."""
    agg = fact.agg(F.count(F.lit(1)).alias("total_orders"),
                   F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("total_revenue"),
                   F.coalesce(F.sum("delivered"), F.lit(0)).cast("bigint").alias("delivered"))
    return agg.select(
        "total_orders", "total_revenue", "delivered",
        (F.col("total_orders") - F.col("delivered")).cast("bigint").alias("not_delivered"),
        F.coalesce(F.try_divide(F.col("delivered") * 100.0, F.col("total_orders")), F.lit(0.0))
        .cast("double").alias("delivery_rate"))


def country_kpis(star: DataFrame) -> DataFrame:
    """KPIs per customer country, largest order count first."""
    out = kpis_by(star.where(present("country")), ["country"])
    return out.orderBy(F.col("total_orders").desc(), F.col("country").asc())


def employee_kpis(star: DataFrame) -> DataFrame:
    """KPIs per merged employee (match key), largest order count first."""
    out = kpis_by(star.where(F.col("emp_norm") != ""), ["emp_norm"])
    return out.orderBy(F.col("total_orders").desc(), F.col("emp_norm").asc())


def month_kpis(fact: DataFrame) -> DataFrame:
    """KPIs per order month ``yyyy-MM``, in month order; empty months are absent."""
    out = kpis_by(fact.where(F.col("date").isNotNull()), [month_period("date").alias("month")])
    return out.orderBy("month")


def country_month_kpis(star: DataFrame) -> DataFrame:
    """KPIs per customer country and order month."""
    rows = star.where(present("country") & F.col("date").isNotNull())
    return kpis_by(rows, ["country", month_period("date").alias("month")])


def country_year_delivery(star: DataFrame) -> DataFrame:
    """Delivery rate per customer country and order year."""
    rows = star.where(present("country") & F.col("date").isNotNull())
    out = rows.groupBy("country", order_year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("delivered").cast("bigint").alias("delivered"))
    return out.withColumn("delivery_rate", (F.col("delivered") * 100.0 / F.col("total_orders")).cast("double"))


def country_year_rollup(star: DataFrame) -> DataFrame:
    """KPIs per (country, year) with country subtotals and one grand total, which is 0 when there is no order."""
    rows = star.where(present("country") & F.col("date").isNotNull())
    cells = rows.groupBy("country", order_year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("delivered").cast("bigint").alias("delivered"),
        F.sum("revenue").cast(TOTAL).alias("total_revenue"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c)
            for c, t in (("total_orders", "bigint"), ("delivered", "bigint"), ("total_revenue", TOTAL))]
    no_year = F.lit(None).cast("int").alias("year")
    countries = cells.groupBy("country").agg(*sums)
    total = cells.agg(*sums)
    measures = ["total_orders", "delivered", "total_revenue"]
    return (cells.select(F.lit("country_year").alias("level"), "country", "year", *measures)
            .unionByName(countries.select(F.lit("country").alias("level"), "country", no_year, *measures))
            .unionByName(total.select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("country"), no_year,
                                      *measures)))


def country_year_pivot(star: DataFrame, first_year: int = 2019, last_year: int = 2026) -> DataFrame:
    """One row per customer country, one revenue column per year; 0 where a year has none."""
    years = list(range(first_year, last_year + 1))
    rows = star.where(present("country")).select("country", order_year("date").alias("year"), "revenue")
    cols = [F.coalesce(F.sum(F.when(F.col("year") == y, F.col("revenue"))), F.lit(0)).cast(TOTAL).alias(f"y{y}")
            for y in years]
    return rows.groupBy("country").agg(*cols, F.sum("revenue").cast(TOTAL).alias("total_revenue"))


def running_month_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue with year-to-date and all-time running totals.

    The running sums are windows over the monthly rows, whose number is
    bounded by the calendar span, not by the orders.
    """
    monthly = month_kpis(fact).select("month", "total_revenue")
    ytd = Window.partitionBy(F.substring("month", 1, 4)).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    allt = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("month", "total_revenue",
                          F.sum("total_revenue").over(ytd).cast(TOTAL).alias("ytd_revenue"),
                          F.sum("total_revenue").over(allt).cast(TOTAL).alias("cumulative_revenue"))


# --- registered queries ---------------------------------------------------------

def kpi_global(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-warehouse KPIs: orders, revenue, delivered, pending, delivery rate."""
    return global_kpis(Warehouse.open(spark, source_dir).kept_orders)


def kpi_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs per customer country (the customer's country, not the ship country)."""
    return country_kpis(Warehouse.open(spark, source_dir).star())


def kpi_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs per merged employee; employees without orders are absent."""
    return employee_kpis(Warehouse.open(spark, source_dir).star())


def kpi_by_employee_bare_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs per employee when orders resolve employees by bare id, ignoring the source."""
    return employee_kpis(Warehouse.open(spark, source_dir).star("bare_id"))


def kpi_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs per order month."""
    return month_kpis(Warehouse.open(spark, source_dir).kept_orders)


def kpi_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs per customer country and order month, for trend dashboards."""
    return country_month_kpis(Warehouse.open(spark, source_dir).star())


def delivery_rate_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery rate per customer country and year."""
    return country_year_delivery(Warehouse.open(spark, source_dir).star())


def kpi_rollup_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-year KPIs with country subtotals and a grand total."""
    return country_year_rollup(Warehouse.open(spark, source_dir).star())


def revenue_pivot_country_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer country, one column per year 2019–2026."""
    return country_year_pivot(Warehouse.open(spark, source_dir).star())


def monthly_revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with year-to-date and cumulative totals."""
    return running_month_revenue(Warehouse.open(spark, source_dir).kept_orders)
