"""Merge customers that are one company under several spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.numbers import TOTAL
from orderstar.functions.text import squeeze_alnum
from orderstar.plans.entities import fuzzy_matches
from orderstar.plans.warehouse import Warehouse, warehouse_path, write_table


def lost_letter_matches(dim: DataFrame) -> DataFrame:
    """For every name with '?': the complete names it may stand for, as ``customer_key, company_norm, match_key, match_norm, matches``."""
    pairs = fuzzy_matches(dim).where("rule = 'lost_accent' and contains(norm_a, '?') != contains(norm_b, '?')")
    damaged = F.col("norm_a").contains("?")
    sides = pairs.select(*[F.when(damaged, F.col(a)).otherwise(F.col(b)).alias(name) for a, b, name in (
        ("key_a", "key_b", "customer_key"), ("norm_a", "norm_b", "company_norm"),
        ("key_b", "key_a", "match_key"), ("norm_b", "norm_a", "match_norm"))])
    counts = sides.groupBy("customer_key").agg(F.count(F.lit(1)).alias("matches"))
    return sides.join(counts, "customer_key")


def company_keys(dim: DataFrame, matches: DataFrame) -> DataFrame:
    """``customer_key, company_key``: every member with the key of the company it belongs to.

    Complete names that differ only in punctuation are one company, named by its smallest key. A name with '?' joins
    the company of the one complete name it may stand for; with several it is ambiguous and stays alone. So a company
    is found by one grouping and one join, in whatever order customers come.
    """
    names = dim.select("customer_key", "company_norm", squeeze_alnum("company_norm").alias("letters"))
    complete = names.where(~F.col("company_norm").contains("?") & (F.col("letters") != ""))
    first = complete.groupBy("letters").agg(F.min("customer_key").alias("company_key"))
    spelled = complete.join(first, "letters").select("customer_key", "company_key")
    repaired = (matches.where("matches = 1").select("customer_key", "match_key")
                .join(spelled.withColumnRenamed("customer_key", "match_key"), "match_key", "left")
                .select("customer_key", F.coalesce("company_key", "match_key").alias("company_key")))
    return dim.select("customer_key").join(spelled.unionByName(repaired), "customer_key", "left").withColumn(
        "company_key", F.coalesce("company_key", "customer_key"))


def merge_companies(wh: Warehouse, root: str) -> DataFrame:
    """Write the merged dimension, the fact with its keys and the ambiguous matches under ``root``; return a row per company."""
    dim = wh.dim_customers
    matches = write_table(lost_letter_matches(dim), f"{root}/lost_letter_matches")
    keys = write_table(company_keys(dim, matches), f"{root}/company_keys")
    sizes = keys.groupBy(F.col("company_key").alias("customer_key")).agg(F.count(F.lit(1)).alias("members"))
    companies = write_table(dim.join(sizes, "customer_key"), f"{root}/dim_companies")
    fact = wh.fact_orders.join(keys, "customer_key").withColumn("customer_key", F.col("company_key")).drop("company_key")
    fact = write_table(fact.select(*wh.fact_orders.columns), f"{root}/fact_orders")
    write_table(matches.where("matches > 1"), f"{root}/ambiguous_matches")
    orders = fact.groupBy("customer_key").agg(F.count(F.lit(1)).alias("total_orders"), F.sum("revenue").alias("total_revenue"))
    return companies.join(orders, "customer_key", "left").select(
        "customer_key", "company_norm", "members", F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("total_revenue", F.lit(0)).cast(TOTAL).alias("total_revenue"))


def merge_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the duplicate customers that exact name matching missed, so that each company counts once."""
    return merge_companies(Warehouse.open(spark, source_dir), warehouse_path(spark, source_dir, "merged"))
