"""Jobs that write layers: staged desktop tables, the warehouse and KPI reports.

Each job overwrites its own tables under the output root (see
``orderstar.session.layer_path``) and returns what it wrote, read back.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.numbers import TOTAL
from orderstar.operators.aggregates import watch_load
from orderstar.plans import conform
from orderstar.plans.kpis import country_kpis, employee_kpis, global_kpis, month_kpis
from orderstar.plans.warehouse import (
    ACC, ERP, REQUIRED_TABLES, Warehouse, calendar, read_star, star_join, warehouse_path, write_table,
)
from orderstar.session import layer_path
from orderstar.sources.csv import sink_csv
from orderstar.sources.tables import SourceTables

log = logging.getLogger(__name__)


# --- staging --------------------------------------------------------------------

def _stage(spark: SparkSession, source_dir: str, table: str, fn, out_name: str) -> DataFrame:
    raw = SourceTables(spark, source_dir).table(table)
    return write_table(fn(raw), layer_path(spark, source_dir, "staged", out_name))


def stage_access_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage desktop customers: cleaned ids, contact names, company match key."""
    return _stage(spark, source_dir, ACC["customers"], conform.stage_access_customers, "customers_norm")


def stage_access_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage desktop employees: cleaned ids and full-name match key."""
    return _stage(spark, source_dir, ACC["employees"], conform.stage_access_employees, "employees_norm")


def stage_access_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage desktop orders: cleaned ids, lenient dates, freight and delivery flag."""
    return _stage(spark, source_dir, ACC["orders"], conform.stage_access_orders, "orders_norm")


# --- warehouse ------------------------------------------------------------------

def build_order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross revenue per source order, summed over both sources' order lines."""
    return Warehouse.open(spark, source_dir).revenue


def build_dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the merged customer dimension."""
    wh = Warehouse.open(spark, source_dir)
    return write_table(wh.dim_customers, warehouse_path(spark, source_dir, "dim_customers"))


def build_dim_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the merged employee dimension."""
    wh = Warehouse.open(spark, source_dir)
    return write_table(wh.dim_employees, warehouse_path(spark, source_dir, "dim_employees"))


def _write_fact(wh: Warehouse, spark: SparkSession, source_dir: str, mode: str, name: str) -> DataFrame:
    fact = write_table(wh.fact(mode), warehouse_path(spark, source_dir, name))
    kept = fact.count()
    log.info("%s: kept %d orders, dropped %d", name, kept, wh.orders.count() - kept)
    return fact


def build_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order fact; orders whose references don't resolve are dropped."""
    return _write_fact(Warehouse.open(spark, source_dir), spark, source_dir, "crosswalk", "fact_orders")


def build_fact_orders_bare_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact with references resolved by bare id among surviving members."""
    return _write_fact(Warehouse.open(spark, source_dir), spark, source_dir, "bare_id", "fact_orders_bare_id")


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the calendar dimension spanning the fact's order days."""
    wh = Warehouse.open(spark, source_dir)
    return write_table(wh.dim_date, warehouse_path(spark, source_dir, "dim_temps"))


def write_warehouse(wh: Warehouse, root: str) -> DataFrame:
    """Write the four star tables under ``root`` and report rows and year span."""
    spark = wh.spark
    wh.tables.require(REQUIRED_TABLES)
    report = []

    def load(name: str, df: DataFrame, dated: str | None = None) -> DataFrame:
        watched, seen = watch_load(df, dated)
        written = write_table(watched, f"{root}/{name}")
        report.append((name, *(seen.get[figure] for figure in ("rows", "first_year", "last_year"))))
        return written

    load("dim_customers", wh.dim_customers)
    load("dim_employees", wh.dim_employees)
    load("dim_temps", calendar(load("fact_orders", wh.fact_orders, "date")), "date")
    return spark.createDataFrame(report, "table_name string, rows bigint, first_year int, last_year int")


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole warehouse build: write both dimensions, the fact and the calendar.

    Source tables are found by name with case ignored; a missing order-lines
    table means zero revenue, any other missing table fails before writing.
    """
    wh = Warehouse.open(spark, source_dir)
    return write_warehouse(wh, layer_path(spark, source_dir, "warehouse", "").rstrip("/"))


def ensure_warehouse(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the star, then return the written fact and dimensions."""
    build_warehouse(spark, source_dir)
    return read_star(spark, source_dir)


# --- KPI report -----------------------------------------------------------------

def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the written star, write the three KPI summaries as CSV, return global KPIs.

    Fails when the fact table has not been written.
    """
    fact, dim_c, dim_e = read_star(spark, source_dir)
    star = star_join(fact, dim_c, dim_e, how="left")
    out = layer_path(spark, source_dir, "kpi_summaries", "").rstrip("/")
    sink_csv(country_kpis(star), f"{out}/orders_by_country.csv")
    sink_csv(employee_kpis(star), f"{out}/orders_by_employee.csv")
    sink_csv(month_kpis(fact), f"{out}/orders_by_month.csv")
    return global_kpis(fact)


def build_and_report_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then run the KPI report over it."""
    build_warehouse(spark, source_dir)
    return kpi_report(spark, source_dir)


# --- reconciliation -------------------------------------------------------------

def reconcile_load(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Per source, where all order rows and line revenue went; each figure is counted by itself.

    ``balanced`` is true when the order rows are those replaced, dropped or in the fact, and the same holds for revenue.
    """
    money = F.lit(0).cast(TOTAL)
    raw = [wh.tables.table(table).select(F.lit(source).alias("source"))
           for source, table in (("sql", ERP["orders"]), ("access", ACC["orders"])) if wh.tables.has(table)]
    rows = reduce(DataFrame.unionByName, raw).groupBy("source").agg(F.count(F.lit(1)).alias("order_rows"))
    orders = wh.orders.groupBy("source").agg(F.count(F.lit(1)).alias("orders"))
    lost = F.col("customer_key").isNull() | F.col("employee_key").isNull()
    dropped = wh.resolved_orders().where(lost).groupBy("source").agg(
        F.count(F.lit(1)).alias("dropped_orders"), F.sum("revenue").alias("dropped_revenue"))
    loaded = fact.groupBy("source").agg(F.count(F.lit(1)).alias("fact_orders"), F.sum("revenue").alias("fact_revenue"))
    lines = wh.revenue.groupBy("source").agg(F.sum("revenue").alias("line_revenue"))
    unmatched = wh.revenue.join(wh.orders, ["source", "orderid"], "left_anti").groupBy("source").agg(
        F.sum("revenue").alias("unmatched_revenue"))
    out = wh.spark.createDataFrame([("sql",), ("access",)], "source string")
    for part in (rows, orders, dropped, loaded, lines, unmatched):
        out = out.join(part, "source", "left")
    counts = ["order_rows", "orders", "dropped_orders", "fact_orders"]
    sums = ["line_revenue", "unmatched_revenue", "dropped_revenue", "fact_revenue"]
    out = out.select("source", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                     *[F.coalesce(c, money).cast(TOTAL).alias(c) for c in sums])
    out = out.withColumn("replaced_rows", F.col("order_rows") - F.col("orders"))
    return out.select(
        "source", "order_rows", "replaced_rows", "dropped_orders", "fact_orders", *sums,
        F.expr("order_rows = replaced_rows + dropped_orders + fact_orders and "
               "line_revenue = unmatched_revenue + dropped_revenue + fact_revenue").alias("balanced"))


def warehouse_load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact, then account for every source order row and all line revenue against the written table."""
    fact = build_fact_orders(spark, source_dir)
    return reconcile_load(Warehouse.open(spark, source_dir), fact)
