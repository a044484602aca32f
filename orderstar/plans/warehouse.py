"""The star schema: customer, employee and calendar dimensions and the order fact.

``Warehouse`` derives every table lazily from one input's raw tables and
memoizes it, so a job that needs the fact and both dimensions builds each once.
Dense keys are fixed by a reliable checkpoint (see ``assign_dense_keys``).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.ids import id_order
from orderstar.functions.numbers import TOTAL, line_revenue
from orderstar.operators.dedup import SOURCE_PRIORITY, keep_first, source_rank
from orderstar.operators.keys import assign_dense_keys
from orderstar.plans.conform import (
    conform_customers, conform_employees, conform_lines, conform_orders,
)
from orderstar.session import layer_path
from orderstar.sources.tables import SourceTables

ERP = {"customers": "erp_customers", "employees": "erp_employees", "orders": "erp_orders",
       "lines": "erp_order_details", "products": "erp_products"}
ACC = {"customers": "acc_customers", "employees": "acc_employees", "orders": "acc_orders",
       "lines": "acc_order_details"}
REQUIRED_TABLES = [ERP["customers"], ERP["employees"], ERP["orders"],
                   ACC["customers"], ACC["employees"], ACC["orders"]]

FACT_COLUMNS = ["fact_key", "orderid", "date", "shipped", "delivered", "source", "c_ref", "e_ref",
                "revenue", "customer_key", "employee_key"]
DIM_CUSTOMER_COLUMNS = ["customer_key", "customerid", "companyname", "country", "city", "region",
                        "source", "company_norm"]
DIM_EMPLOYEE_COLUMNS = ["employee_key", "employeeid", "name", "title", "country", "source", "emp_norm"]


def order_revenue(lines: DataFrame) -> DataFrame:
    """Gross revenue per (source, orderid): the exact sum of price × quantity."""
    return lines.groupBy("source", "orderid").agg(
        F.sum(line_revenue("price", "quantity")).cast(TOTAL).alias("revenue"))


def merge_members(conformed: DataFrame, norm: str, id_col: str, key: str, columns: list[str],
                  priority: Sequence[str] = SOURCE_PRIORITY) -> DataFrame:
    """One member per match key, whole survivor row, dense keys in match-key order.

    Survivor: the first source by ``priority``, then the smallest id in binary order;
    the remaining columns only break ties between otherwise equal rows.
    """
    rest = [c for c in conformed.columns if c not in (norm, id_col, "source")]
    order = [source_rank("source", priority), F.col(id_col).asc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]
    survivors = keep_first(conformed, [norm], order)
    keyed = assign_dense_keys(survivors, [F.col(norm).asc()], key)
    return keyed.select(*columns)


def crosswalk(conformed: DataFrame, dim: DataFrame, id_col: str, norm: str, key: str) -> DataFrame:
    """Every (source, id) → key of the member its match key merged into.

    An id whose rows carry different match keys maps to the largest key.
    """
    pairs = conformed.select("source", id_col, norm).distinct()
    joined = pairs.join(dim.select(norm, key), norm)
    return joined.groupBy("source", id_col).agg(
        F.max_by(norm, key).alias(norm), F.max(key).alias(key))


def fact_order(priority: Sequence[str] = SOURCE_PRIORITY) -> list:
    """Fact key order: sources by ``priority``, then the order id as a number, then as text."""
    return [source_rank("source", priority), *id_order("orderid")]


_OPEN: dict[tuple, "Warehouse"] = {}


class Warehouse:
    """Star schema of one input, built on demand from its raw tables."""

    #: Sources in the order in which their rows survive a merge.
    priority: Sequence[str] = SOURCE_PRIORITY

    def __init__(self, tables: SourceTables):
        self.tables = tables
        self.spark = tables.spark

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        """The star of an input folder, built once per session and reused.

        The memo is keyed by the session's application and a fingerprint of the
        folder's files (names, sizes, modification times), so changed input is
        rebuilt rather than served stale.
        """
        from orderstar.sources.tables import folder_fingerprint

        key = (spark.sparkContext.applicationId, source_dir.rstrip("/"),
               folder_fingerprint(spark, source_dir))
        found = _OPEN.get(key)
        if found is None:
            for stale in [k for k in _OPEN if k[:2] == key[:2]]:
                del _OPEN[stale]
            found = _OPEN[key] = cls(SourceTables(spark, source_dir))
        return found

    # conformed inputs
    @cached_property
    def customers(self) -> DataFrame:
        return conform_customers(self.tables.optional(ERP["customers"]), self.tables.optional(ACC["customers"]))

    @cached_property
    def employees(self) -> DataFrame:
        return conform_employees(self.tables.optional(ERP["employees"]), self.tables.optional(ACC["employees"]))

    @cached_property
    def orders(self) -> DataFrame:
        return conform_orders(self.tables.optional(ERP["orders"]), self.tables.optional(ACC["orders"]))

    @cached_property
    def lines(self) -> DataFrame:
        erp = self.tables.optional(ERP["lines"])
        acc = self.tables.optional(ACC["lines"])
        if erp is None and acc is None:
            schema = ("source string, orderid string, productid string, product_id bigint, "
                      "price decimal(19,4), quantity decimal(19,4), discount double, "
                      "raw_price decimal(19,4), raw_quantity decimal(19,4)")
            return self.spark.createDataFrame([], schema)
        return conform_lines(erp, acc)

    @cached_property
    def revenue(self) -> DataFrame:
        return order_revenue(self.lines)

    # dimensions
    @cached_property
    def dim_customers(self) -> DataFrame:
        return merge_members(self.customers, "company_norm", "customerid", "customer_key", DIM_CUSTOMER_COLUMNS, self.priority)

    @cached_property
    def dim_employees(self) -> DataFrame:
        return merge_members(self.employees, "emp_norm", "employeeid", "employee_key", DIM_EMPLOYEE_COLUMNS, self.priority)

    @cached_property
    def customer_crosswalk(self) -> DataFrame:
        return crosswalk(self.customers, self.dim_customers, "customerid", "company_norm", "customer_key")

    @cached_property
    def employee_crosswalk(self) -> DataFrame:
        return crosswalk(self.employees, self.dim_employees, "employeeid", "emp_norm", "employee_key")

    # fact
    @cached_property
    def orders_with_revenue(self) -> DataFrame:
        """Conformed orders with revenue (0 without lines), before key resolution."""
        return self.orders.join(self.revenue, ["source", "orderid"], "left").withColumn(
            "revenue", F.coalesce(F.col("revenue"), F.lit(0).cast(TOTAL)))

    def resolved_orders(self, mode: str = "crosswalk") -> DataFrame:
        """Orders with customer_key and employee_key, null where unresolved.

        ``crosswalk`` resolves (source, id) through the match key, so merged
        duplicates keep their orders. ``bare_id`` looks the id up among surviving
        dimension rows of any source, the largest key winning.
        """
        o = self.orders_with_revenue
        if mode == "crosswalk":
            ck = self.customer_crosswalk.select(
                "source", F.col("customerid").alias("c_ref"), "customer_key")
            ek = self.employee_crosswalk.select(
                "source", F.col("employeeid").alias("e_ref"), "employee_key")
            return o.join(ck, ["source", "c_ref"], "left").join(ek, ["source", "e_ref"], "left")
        if mode == "bare_id":
            ck = self.dim_customers.groupBy(F.col("customerid").alias("c_ref")).agg(
                F.max("customer_key").alias("customer_key"))
            ek = self.dim_employees.groupBy(F.col("employeeid").alias("e_ref")).agg(
                F.max("employee_key").alias("employee_key"))
            return o.join(ck, "c_ref", "left").join(ek, "e_ref", "left")
        raise ValueError(f"unknown key mode {mode!r}")

    def fact(self, mode: str = "crosswalk") -> DataFrame:
        """Order fact: resolved orders only, fact keys 1..N in fact order."""
        cache = self.__dict__.setdefault("_facts", {})
        if mode not in cache:
            keyed = assign_dense_keys(self.keyed_orders(mode), fact_order(self.priority), "fact_key")
            cache[mode] = keyed.select(*FACT_COLUMNS)
        return cache[mode]

    def keyed_orders(self, mode: str = "crosswalk") -> DataFrame:
        """The order fact with its member keys, without sorting it for fact keys; a fact numbered before is reused."""
        if mode in self.__dict__.get("_facts", {}):
            return self.fact(mode)
        return self.resolved_orders(mode).where(F.col("customer_key").isNotNull() & F.col("employee_key").isNotNull()).select(*FACT_COLUMNS[1:])

    @property
    def kept_orders(self) -> DataFrame:
        """The order fact as reports need it, without sorting it for fact keys.

        Once this session has numbered the fact, that one is reused. Before, the
        references are only looked up among the conformed customers and employees.
        """
        if "crosswalk" in self.__dict__.get("_facts", {}):
            return self.fact_orders
        customers = self.customers.select("source", F.col("customerid").alias("c_ref"))
        employees = self.employees.select("source", F.col("employeeid").alias("e_ref"))
        return (self.orders_with_revenue.join(customers, ["source", "c_ref"], "left_semi")
                .join(employees, ["source", "e_ref"], "left_semi"))

    @property
    def fact_orders(self) -> DataFrame:
        return self.fact("crosswalk")

    def star(self, mode: str = "crosswalk") -> DataFrame:
        """Fact rows with their customer and employee members' attributes."""
        return star_join(self.keyed_orders(mode), self.dim_customers, self.dim_employees)

    @cached_property
    def dim_date(self) -> DataFrame:
        return calendar(self.fact_orders)


def star_join(fact: DataFrame, dim_customers: DataFrame, dim_employees: DataFrame,
              how: str = "inner") -> DataFrame:
    """Fact rows joined to both members.

    ``inner`` (dashboards) drops facts without both members; ``left`` (KPI
    reports) keeps every fact. On a consistent warehouse the two agree.

    Columns are qualified by role: ``country`` is the customer's country and
    ``employee_country`` the employee's. Spark broadcasts a dimension when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    c = dim_customers.select(
        "customer_key", F.col("country"), F.col("companyname"), F.col("company_norm"),
        F.col("source").alias("customer_source"))
    e = dim_employees.select(
        "employee_key", F.col("country").alias("employee_country"), F.col("emp_norm"),
        F.col("name").alias("employee_name"))
    return fact.join(c, "customer_key", how).join(e, "employee_key", how)


def read_star(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The written fact and dimensions of an input; raises if the fact is missing."""
    builds = [newest_build(spark, warehouse_path(spark, source_dir, name))
              for name in ("fact_orders", "dim_customers", "dim_employees")]
    if None in builds:
        raise FileNotFoundError(f"star tables missing under {warehouse_path(spark, source_dir, '')}; build the warehouse first")
    fact, customers, employees = map(spark.read.parquet, builds)
    return fact, customers, employees


def calendar(fact: DataFrame) -> DataFrame:
    """Every day from the first to the last order day, inclusive, with its year.

    Only the two bounds leave the fact; the days are generated from them, so
    the work is bounded by the calendar span, not by the number of orders.
    """
    bounds = fact.agg(F.min(F.to_date("date")).alias("lo"), F.max(F.to_date("date")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date"))
    return days.select("date", F.year("date").cast("int").alias("year"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new build of a Parquet table and return it read back.

    Every build gets its own folder under ``path``, so a job that still reads an
    earlier one keeps its files while this one is written.
    """
    build = f"{path}/build-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(build)
    return df.sparkSession.read.parquet(build)


def newest_build(spark: SparkSession, path: str) -> str | None:
    """Folder of the latest finished build of a table; None before the first."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/build-*/_SUCCESS")
    files = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return max((f.getPath().getParent().toString() for f in files or ()), default=None)


def warehouse_path(spark: SparkSession, source_dir: str, table: str) -> str:
    return layer_path(spark, source_dir, "warehouse", table)
