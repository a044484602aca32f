"""Order lines, restated months and merged companies, against direct builds and the laws they keep. All names are made up for the tests."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderstar.plans.duplicates import merge_duplicate_customers, merge_companies
from orderstar.plans.restatement import order_history, restated_figures, restated_month_figures
from orderstar.plans.warehouse import Warehouse, newest_build
from orderstar.sources.tables import SourceTables
from tests.small_warehouse import small_warehouse


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("close", ["2021-03", "2026-12", None])
def test_restated_months_equal_a_build_of_that_day(spark, data_dir, out_dir, close):
    folder = os.path.join(data_dir, "sf0.001")
    found = restated_month_figures(spark, folder)
    erp = spark.read.parquet(f"{folder}/erp_orders.parquet")
    close = close or erp.agg(F.date_format(F.max("last_modified"), "yyyy-MM")).first()[0]
    known = erp.where(F.date_format("last_modified", "yyyy-MM") <= close)
    fact = Warehouse(SourceTables(spark, folder, frames={"erp_orders": known})).fact_orders.where("source = 'sql'")
    want = fact.groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count("*"), F.sum("delivered"), F.sum("revenue").cast("decimal(38,4)")).where(F.col("month") <= close)
    got = found.where((F.col("close_month") == close) & (F.col("total_orders") > 0)).drop("close_month")
    assert rows(got) == rows(want) != []


def test_an_order_that_changes_its_month(spark):
    stamps = [(10, "2020-01-30", "2020-02-01", None), (10, "2020-01-30", "2020-02-01", None), (10, "2020-03-05", "2020-04-02", "2020-04-01"),
              (11, "2020-01-31", "2020-01-31", None), (12, "2020-01-31", "2020-01-31", None)]
    orders = spark.createDataFrame(stamps, "order_id long, d string, m string, s string").selectExpr(
        "order_id", "if(order_id = 12, 'ZZZ', 'AAA') as customer_id", "1L as employee_id", "cast(d as timestamp_ntz) as order_date",
        "cast(s as timestamp_ntz) as shipped_date", "cast(m as timestamp_ntz) as last_modified")
    found = restated_figures(order_history(orders), small_warehouse(spark))
    d = Decimal
    assert rows(found) == [
        ("2020-01", "2020-01", 1, 0, d("3.0000")), ("2020-01", "2020-02", 2, 0, d("13.0000")), ("2020-01", "2020-03", 2, 0, d("13.0000")),
        ("2020-01", "2020-04", 1, 0, d("3.0000")), ("2020-03", "2020-03", 0, 0, d("0.0000")), ("2020-03", "2020-04", 1, 1, d("10.0000"))]
    assert restated_figures(order_history(orders.where("false")), small_warehouse(spark)).isEmpty()


def test_spellings_of_a_company_merge(spark, tmp_path):
    names = ["Müller & Co", "Muller Co.", "M?ller Co", "Miller", "Muller", "M?ller", "...", "--", "B?r", "Bar", "B.a.r", "?", None]
    customers = spark.createDataFrame([(f"C{i:02}", n, None, None, None) for i, n in enumerate(names)],
                                      "customer_id string, company_name string, country string, city string, region string")
    wh = small_warehouse(spark, erp_customers=customers)
    found = {r.company_norm: r.members for r in merge_companies(wh, str(tmp_path)).collect()}
    assert sum(found.values()) == wh.dim_customers.count()
    assert found["m?ller"] == found["miller"] == found["muller"] == found["..."] == found["--"] == 1
    assert found["b.a.r"] == 3  # "b?r" may stand for "bar" alone
    assert "bar" not in found and "b?r" not in found
    ambiguous = spark.read.parquet(newest_build(spark, f"{tmp_path}/ambiguous_matches"))
    assert {(r.company_norm, r.match_norm) for r in ambiguous.collect()} == {("m?ller", "muller"), ("m?ller", "miller")}


def test_merged_companies_keep_all_orders(spark, data_dir, out_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = merge_duplicate_customers(spark, folder).agg(F.sum("members"), F.sum("total_orders"), F.sum("total_revenue"), F.count("*")).first()
    wh = Warehouse.open(spark, folder)
    fact = wh.fact_orders.agg(F.count("*"), F.sum("revenue")).first()
    assert found[:3] == (wh.dim_customers.count(), *fact) and found[3] < found[0]
