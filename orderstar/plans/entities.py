"""Customer and employee identity: match keys, crosswalks, merges and near-duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions import clean_id, money_text, number_or_zero, parse_date_lenient, squeeze_alnum
from orderstar.operators.aggregates import present
from orderstar.plans.warehouse import ACC, Warehouse
from orderstar.sources.tables import SourceTables

ACCESS_ID_COLUMNS = [(ACC["customers"], "id"), (ACC["employees"], "id"), (ACC["orders"], "order_id"),
                     (ACC["orders"], "customer_id"), (ACC["orders"], "employee_id"),
                     (ACC["lines"], "order_id"), (ACC["lines"], "product_id")]
ACCESS_DATE_COLUMNS = ["order_date", "shipped_date", "paid_date"]
ACCESS_MONEY_COLUMNS = [(ACC["orders"], "shipping_fee"), (ACC["lines"], "unit_price"),
                        (ACC["lines"], "quantity"), (ACC["lines"], "discount")]


def distinct_values(tables: SourceTables, columns: list[tuple[str, str]]) -> DataFrame:
    """Distinct (table_name, column_name, raw) over several text columns, null included."""
    parts = [tables.table(t).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                    F.col(c).cast("string").alias("raw"))
             for t, c in columns if tables.has(t) and c in tables.table(t).columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def normalize_company_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company match key for every customer row of both sources."""
    return Warehouse.open(spark, source_dir).customers.select("source", "customerid", "companyname", "company_norm")


def normalize_employee_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full name and its match key for every employee row of both sources."""
    return Warehouse.open(spark, source_dir).employees.select("source", "employeeid", "name", "emp_norm")


def clean_access_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct id text of the desktop export beside its cleaned id."""
    vals = distinct_values(SourceTables(spark, source_dir), ACCESS_ID_COLUMNS)
    return vals.select("table_name", "column_name", "raw", clean_id("raw").alias("clean"))


def parse_access_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct date text of the desktop orders, parsed ISO first, then day first."""
    tables = SourceTables(spark, source_dir)
    vals = distinct_values(tables, [(ACC["orders"], c) for c in ACCESS_DATE_COLUMNS])
    return vals.where(F.col("raw").isNotNull()).select(
        "column_name", "raw", parse_date_lenient("raw").alias("parsed"))


def parse_money_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct money or quantity text of the desktop export, parsed, 0 if unusable."""
    vals = distinct_values(SourceTables(spark, source_dir), ACCESS_MONEY_COLUMNS)
    return vals.select("table_name", "column_name", "raw", number_or_zero("raw").alias("value"),
                       money_text("raw").isNotNull().alias("usable"))


def customer_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source customer id → the key of its merged member."""
    return Warehouse.open(spark, source_dir).customer_crosswalk.select(
        "source", "customerid", "company_norm", "customer_key")


def employee_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source employee id → the key of its merged member."""
    return Warehouse.open(spark, source_dir).employee_crosswalk.select(
        "source", "employeeid", "emp_norm", "employee_key")


def merged_groups(customers: DataFrame, dim: DataFrame) -> DataFrame:
    """Members formed from two or more distinct source rows, with their survivor."""
    ids = customers.select("source", "customerid", "company_norm").distinct()
    groups = ids.groupBy("company_norm").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count(F.when(F.col("source") == "sql", 1)).alias("sql_rows"),
        F.count(F.when(F.col("source") == "access", 1)).alias("access_rows")).where(F.col("source_rows") >= 2)
    members = dim.select("company_norm", "customer_key", F.col("source").alias("survivor_source"),
                         F.col("customerid").alias("survivor_id"))
    return groups.join(members, "company_norm").select(
        "company_norm", "customer_key", "source_rows", "sql_rows", "access_rows", "survivor_source", "survivor_id")


def merged_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which source customer rows merged into each member, and which one survived."""
    wh = Warehouse.open(spark, source_dir)
    return merged_groups(wh.customers, wh.dim_customers)


def source_overlap(xwalk: DataFrame, dim: DataFrame) -> DataFrame:
    """Per member country: members known to both sources or to one only."""
    member = xwalk.groupBy("customer_key").agg(
        F.max((F.col("source") == "sql").cast("int")).alias("in_sql"),
        F.max((F.col("source") == "access").cast("int")).alias("in_access"))
    rows = member.join(dim.select("customer_key", "country"), "customer_key").where(present("country"))
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when((F.col("in_sql") == 1) & (F.col("in_access") == 1), 1)).alias("both_sources"),
        F.count(F.when((F.col("in_sql") == 1) & (F.col("in_access") == 0), 1)).alias("sql_only"),
        F.count(F.when((F.col("in_sql") == 0) & (F.col("in_access") == 1), 1)).alias("access_only"))


def customer_source_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer country, merged customers known to both sources or to one only."""
    wh = Warehouse.open(spark, source_dir)
    return source_overlap(wh.customer_crosswalk, wh.dim_customers)


def orphans(resolved: DataFrame) -> DataFrame:
    """Orders whose customer or employee reference resolves to no member."""
    c_miss = F.col("customer_key").isNull()
    e_miss = F.col("employee_key").isNull()
    missing = F.when(c_miss & e_miss, "both").when(c_miss, "customer").when(e_miss, "employee")
    return resolved.where(c_miss | e_miss).select("source", "orderid", "c_ref", "e_ref", missing.alias("missing"))


def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders the fact drops, and which reference failed."""
    return orphans(Warehouse.open(spark, source_dir).resolved_orders())


# --- near-duplicate members -------------------------------------------------------

def fuzzy_matches(dim: DataFrame) -> DataFrame:
    """Member pairs that differ only in punctuation, or where an export turned letters into '?'.

    Both rules are joins on equal text. Names of the first kind are equal once squeezed. For the second, each name is
    blanked where a name of its length has lost letters: two names match when each, blanked at the other's gaps, reads
    the same. A name meets each pattern of gaps once, not each name that has it.
    """
    m = dim.where(F.col("company_norm") != "").select(
        F.col("customer_key").alias("k"), F.col("company_norm").alias("n"), squeeze_alnum("company_norm").alias("sq"),
        F.regexp_replace("company_norm", r"[^?]", ".").alias("gaps"))
    a, b = m.alias("a"), m.alias("b")
    squeezed = a.join(b, (F.col("a.sq") == F.col("b.sq")) & (F.col("a.k") < F.col("b.k")) & (F.col("a.n") != F.col("b.n"))).select(
        F.col("a.k").alias("key_a"), F.col("b.k").alias("key_b"), F.col("a.n").alias("norm_a"), F.col("b.n").alias("norm_b"),
        F.lit("squeezed").alias("rule"))

    length = F.length("gaps").alias("len")
    lost = m.where(F.col("n").contains("?"))
    patterns = lost.select(length, F.col("gaps").alias("other")).distinct()
    letters, marks = F.split("n", ""), F.split("other", "")
    blanked = F.array_join(F.zip_with(letters, marks, lambda c, g: F.when(g == "?", g).otherwise(c)), "")
    met = m.select("*", length).join(patterns, "len").withColumn("blanked", blanked)
    own = lost.select("*", length).join(m.select(length, F.col("gaps").alias("other")).distinct(), "len").withColumn("blanked", blanked)
    x, y = own.alias("x"), met.alias("y")
    gapped = x.join(y, (F.col("x.gaps") == F.col("y.other")) & (F.col("x.other") == F.col("y.gaps"))
                    & (F.col("x.blanked") == F.col("y.blanked")) & (F.col("x.n") != F.col("y.n")) & (F.col("x.sq") != F.col("y.sq")))
    first = F.col("x.k") < F.col("y.k")
    pairs = gapped.select(
        F.least("x.k", "y.k").alias("key_a"), F.greatest("x.k", "y.k").alias("key_b"),
        F.when(first, F.col("x.n")).otherwise(F.col("y.n")).alias("norm_a"),
        F.when(first, F.col("y.n")).otherwise(F.col("x.n")).alias("norm_b"), F.lit("lost_accent").alias("rule")).distinct()
    return squeezed.unionByName(pairs)


def fuzzy_customer_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate duplicate customers that exact name matching misses."""
    return fuzzy_matches(Warehouse.open(spark, source_dir).dim_customers)
