"""Employee analyses: management chains, team revenue, ranks and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions import order_year
from orderstar.functions.numbers import TOTAL
from orderstar.operators.aggregates import competition_rank, present
from orderstar.operators.graph import ancestor_paths
from orderstar.plans.warehouse import ERP, Warehouse
from orderstar.sources.tables import SourceTables


def hierarchy(employees: DataFrame) -> DataFrame:
    """(employee, manager, depth) for every manager above each ERP employee.

    A ``reports_to`` naming no employee ends the chain there.
    """
    ids = employees.select(F.col("employee_id").alias("_id"))
    edges = employees.select("employee_id", "reports_to").join(
        ids, F.col("reports_to") == F.col("_id"), "left_semi")
    paths = ancestor_paths(edges, "employee_id", "reports_to")
    return paths.select(F.col("node").alias("employee_id"), F.col("ancestor").alias("manager_id"),
                        F.col("depth").cast("int").alias("depth"))


def employee_hierarchy_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ERP employee's full management chain with distances."""
    return hierarchy(SourceTables(spark, source_dir).table(ERP["employees"]))


def manager_rollup(employees: DataFrame, paths: DataFrame, fact: DataFrame) -> DataFrame:
    """Own and whole-team revenue of each ERP employee."""
    own = fact.where(F.col("source") == "sql").groupBy(F.col("e_ref")).agg(
        F.count(F.lit(1)).alias("own_orders"), F.sum("revenue").cast(TOTAL).alias("own_revenue"))
    base = employees.select("employee_id").join(
        own, F.col("employee_id").cast("string") == F.col("e_ref"), "left").select(
        "employee_id", F.coalesce("own_orders", F.lit(0)).cast("bigint").alias("own_orders"),
        F.coalesce("own_revenue", F.lit(0)).cast(TOTAL).alias("own_revenue"))
    team = paths.join(base.select(F.col("employee_id").alias("_r"), F.col("own_revenue").alias("_rev")),
                      F.col("employee_id") == F.col("_r")).groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("team_size"), F.sum("_rev").alias("reports_revenue"))
    out = base.join(team, base["employee_id"] == team["manager_id"], "left")
    return out.select("employee_id", "own_orders", "own_revenue",
                      F.coalesce("team_size", F.lit(0)).cast("bigint").alias("team_size"),
                      (F.col("own_revenue") + F.coalesce("reports_revenue", F.lit(0))).cast(TOTAL)
                      .alias("team_revenue"))


def revenue_rollup_by_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ERP employee's own revenue and that of everyone reporting to them."""
    wh = Warehouse.open(spark, source_dir)
    emps = wh.tables.table(ERP["employees"])
    return manager_rollup(emps, hierarchy(emps), wh.kept_orders)


def yearly_employee_rank(star: DataFrame) -> DataFrame:
    """Revenue rank of each merged employee within each year; ties share a rank.

    The window is partitioned by year, so each partition holds one year's
    employees, bounded by the staff size, not by the orders.
    """
    rows = star.where(F.col("date").isNotNull() & (F.col("emp_norm") != ""))
    per = rows.groupBy(order_year("date").alias("year"), "emp_norm").agg(
        F.sum("revenue").cast(TOTAL).alias("total_revenue"), F.count(F.lit(1)).alias("total_orders"))
    return per.withColumn("revenue_rank", competition_rank(["year"], "total_revenue"))


def employee_revenue_rank_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank merged employees by revenue within each year."""
    return yearly_employee_rank(Warehouse.open(spark, source_dir).star())


def country_share(star: DataFrame) -> DataFrame:
    """Each employee's share of revenue within each customer country."""
    rows = star.where(present("country") & (F.col("emp_norm") != ""))
    per = rows.groupBy("country", "emp_norm").agg(F.sum("revenue").cast(TOTAL).alias("total_revenue"))
    total = F.sum("total_revenue").over(Window.partitionBy("country"))
    share = F.when(total != 0, F.col("total_revenue").cast("double") * 100.0 / total.cast("double"))
    return per.withColumn("share_pct", share.cast("double"))


def employee_revenue_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee revenue shares within each customer country."""
    return country_share(Warehouse.open(spark, source_dir).star())


def open_orders_by_month(fact: DataFrame, dim_employees: DataFrame) -> DataFrame:
    """Orders of each named employee that are still unshipped at each month end.

    An order counts in every month from its own to the last one before it ships. Only the months in which an employee's
    number changes are added up, so an order open for years makes two rows, not one for each month.
    """
    dated = fact.where(F.col("date").isNotNull())
    month = F.trunc("date", "month")
    span = dated.agg(F.min(month).alias("lo"), F.max(month).alias("hi")).where("lo is not null")
    months = span.select(F.explode(F.expr("sequence(lo, hi, interval 1 month)")).alias("m"))
    rows = dated.join(dim_employees.where("emp_norm != ''").select("employee_key", "emp_norm"), "employee_key")
    shipped = F.trunc("shipped", "month")
    stays = F.col("shipped").isNull() | (shipped > month)
    changes = rows.select("emp_norm", F.explode(F.array(
        F.struct(month.alias("m"), stays.cast("bigint").alias("n")),
        F.struct(shipped.alias("m"), F.when(F.col("shipped").isNotNull() & stays, -1).otherwise(0).cast("bigint").alias("n")))).alias("c"))
    changed = changes.where("c.m is not null").groupBy("emp_norm", F.col("c.m").alias("m")).agg(F.sum("c.n").alias("n"))
    grid = changed.select("emp_norm").distinct().join(F.broadcast(months))  # bounded by the calendar
    so_far = Window.partitionBy("emp_norm").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(changed, ["emp_norm", "m"], "left").select(
        "emp_norm", F.date_format("m", "yyyy-MM").alias("month"),
        F.sum(F.coalesce("n", F.lit(0))).over(so_far).cast("bigint").alias("open_orders"))


def employee_open_orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unshipped orders per merged employee at each month end."""
    wh = Warehouse.open(spark, source_dir)
    return open_orders_by_month(wh.fact_orders, wh.dim_employees)
