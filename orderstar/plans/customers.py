"""Customer analyses over the fact: lifetime summaries, RFM, gaps, cohorts, top customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions import day_diff, month_period, order_year
from orderstar.functions.numbers import TOTAL
from orderstar.operators.aggregates import present, top_k_per_group
from orderstar.operators.ranking import global_competition_rank
from orderstar.plans.warehouse import Warehouse

RFM_AS_OF = "2027-01-01"


def order_summary(fact: DataFrame) -> DataFrame:
    """Lifetime totals and first/last order per customer member, both sources together.

    A grouped aggregate: each partition pre-combines its rows, so the hot
    wholesale account costs one row per map task in the shuffle.
    """
    out = fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("delivered").cast("bigint").alias("delivered"),
        F.sum("revenue").cast(TOTAL).alias("total_revenue"),
        F.min("date").alias("first_order"), F.max("date").alias("last_order"))
    return out.withColumn("active_days", day_diff("last_order", "first_order"))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime summary per merged customer."""
    return order_summary(Warehouse.open(spark, source_dir).fact_orders)


def rfm_scores(summary: DataFrame, as_of: str = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1–5 (5 best); ties share a score.

    A score is ``1 + floor(5 (r − 1) / n)`` with ``r`` one more than the
    number of customers strictly worse. Ranks are global, computed by range
    partitioning rather than a one-partition window.
    """
    base = summary.where(F.col("last_order").isNotNull()).select(
        "customer_key", F.datediff(F.lit(as_of).cast("date"), F.to_date("last_order")).cast("int")
        .alias("recency_days"), F.col("total_orders").alias("frequency"), F.col("total_revenue").alias("monetary"))
    n = base.count()
    ranked = global_competition_rank(base, "recency_days", True, ["customer_key"], "_r")
    ranked = global_competition_rank(ranked, "frequency", False, ["customer_key"], "_f")
    ranked = global_competition_rank(ranked, "monetary", False, ["customer_key"], "_m")

    def score(c):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(c) - 1) / F.lit(max(n, 1)))).cast("int")

    out = ranked.select("customer_key", "recency_days", "frequency", "monetary",
                        score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score"))
    return out.withColumn("rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                          F.col("m_score").cast("string")))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM scores of every customer with a dated order."""
    return rfm_scores(order_summary(Warehouse.open(spark, source_dir).fact_orders))


def top_customers(star: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customers with the most revenue in each customer country."""
    per = star.where(present("country")).groupBy("country", "customer_key").agg(
        F.first("companyname").alias("companyname"), F.sum("revenue").cast(TOTAL).alias("total_revenue"))
    top = top_k_per_group(per, ["country"], k, [F.col("total_revenue").desc(), F.col("customer_key").asc()])
    return top.select("country", "rank", "customer_key", "companyname", "total_revenue")


def top_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five customers with the highest revenue in each customer country."""
    return top_customers(Warehouse.open(spark, source_dir).star())


def order_gaps(fact: DataFrame) -> DataFrame:
    """Mean and longest gap in days between a customer's consecutive order days.

    Order days are first reduced to distinct (customer, day) rows with counts,
    so the ordering window per customer is bounded by the calendar span even
    for a customer holding a large share of all orders.
    """
    days = fact.where(F.col("date").isNotNull()).groupBy("customer_key", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("customer_key").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    out = gaps.groupBy("customer_key").agg(
        F.sum("n").alias("orders"), F.min("day").alias("first"), F.max("day").alias("last"),
        F.max("gap").alias("max_gap"))
    out = out.where(F.col("orders") >= 2)
    return out.select("customer_key", (F.col("orders") - 1).cast("bigint").alias("gaps"),
                      (F.datediff("last", "first") / (F.col("orders") - 1)).cast("double").alias("mean_gap_days"),
                      F.coalesce(F.col("max_gap"), F.lit(0)).cast("int").alias("max_gap_days"))


def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps between consecutive orders of customers with repeat orders."""
    return order_gaps(Warehouse.open(spark, source_dir).fact_orders)


def repeat_rate(fact: DataFrame) -> DataFrame:
    """Per year, the ordering customers and the share who ordered twice or more."""
    per = fact.where(F.col("date").isNotNull()).groupBy(order_year("date").alias("year"), "customer_key").agg(
        F.count(F.lit(1)).alias("n"))
    out = per.groupBy("year").agg(F.count(F.lit(1)).alias("active_customers"),
                                  F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_customers"))
    return out.withColumn("repeat_rate", (F.col("repeat_customers") / F.col("active_customers")).cast("double"))


def repeat_customer_rate_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each year's customers who ordered more than once that year."""
    return repeat_rate(Warehouse.open(spark, source_dir).fact_orders)


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers of each first-order month who order again in each later month."""
    months = fact.where(F.col("date").isNotNull()).select(
        "customer_key", F.trunc(F.to_date("date"), "month").alias("m")).distinct()
    first = months.groupBy("customer_key").agg(F.min("m").alias("cm"))
    rows = months.join(first, "customer_key")
    since = (F.year("m") * 12 + F.month("m") - F.year("cm") * 12 - F.month("cm")).cast("int")
    active = rows.groupBy(month_period("cm").alias("cohort"), since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy(month_period("cm").alias("cohort")).agg(F.count(F.lit(1)).alias("cohort_size"))
    out = active.join(sizes, "cohort")
    return out.withColumn("retention", (F.col("active_customers") / F.col("cohort_size")).cast("double"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly acquisition cohorts and their retention."""
    return cohort_retention(Warehouse.open(spark, source_dir).fact_orders)


def approx_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month, never above the order count."""
    rows = fact.where(F.col("date").isNotNull())
    out = rows.groupBy(month_period("date").alias("month")).agg(
        F.approx_count_distinct("customer_key", rsd).alias("_est"), F.count(F.lit(1)).alias("orders"))
    return out.select("month", F.least("_est", "orders").cast("bigint").alias("approx_customers"), "orders")


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return approx_customers_by_month(Warehouse.open(spark, source_dir).fact_orders)


def approx_revenue_quantiles(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate order-revenue quantiles per customer country (rank error 1/accuracy)."""
    rows = star.where(present("country"))
    out = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return out.select("country", "orders", F.col("_q")[0].cast(TOTAL).alias("q50"),
                      F.col("_q")[1].cast(TOTAL).alias("q90"), F.col("_q")[2].cast(TOTAL).alias("q99"))


def approx_order_revenue_quantiles_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of order revenue per customer country."""
    return approx_revenue_quantiles(Warehouse.open(spark, source_dir).star())
