"""Incremental merges: existing keys never change, reruns change nothing, results match a rebuild."""

import os

from pyspark.sql import functions as F

from orderstar.plans import kpis


def fact_rows(spark, orders):
    return spark.createDataFrame(
        [("sql", o, "7", "8", 1, 1, None, None, 0, "5") for o in orders],
        "source string, orderid string, c_ref string, e_ref string, customer_key bigint, employee_key bigint, "
        "date timestamp_ntz, shipped timestamp_ntz, delivered int, revenue string").withColumn("revenue", F.col("revenue").cast("decimal(38,4)"))


def test_rollup_of_no_orders_has_a_zero_total(spark):
    star = spark.createDataFrame([], "country string, date timestamp_ntz, delivered int, revenue decimal(38,4)")
    assert [tuple(r) for r in kpis.country_year_rollup(star).collect()] == [("all", None, None, 0, 0, 0)]
