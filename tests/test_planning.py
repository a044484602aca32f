"""Customer value and stock plans: small cases worked out by hand, and forecast errors on sf0.1. Small rows are made up."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderstar.plans import lifetime, replenishment
from orderstar.plans.warehouse import Warehouse

T = dt.datetime
ORDERS = "customer_key long, date timestamp_ntz, revenue decimal(38,4)"
UNITS = "product_id long, quarter int, units decimal(38,4)"
PRODUCTS = "product_id long, units_in_stock int"


def orders(spark, rows):
    return spark.createDataFrame([(k, T(*day), Decimal(r)) for k, day, r in rows], ORDERS)


def test_later_orders_change_no_prediction(spark):
    past = [(k, (2019 + i % 7, 1 + i % 12, 3), 10 * k + i) for k in range(1, 9) for i in range(3 * k)]
    later = past + [(1, (2026, 1, 1), 9_000), (2, (2026, 12, 31), 5), (99, (2026, 5, 5), 7), (3, (2027, 1, 1), 70)]
    predicted = [sorted(map(tuple, lifetime.expected_revenue(orders(spark, rows)).collect())) for rows in (past, later)]
    assert predicted[0] == predicted[1] and len(predicted[0]) == 8 and all(p > 0 for _, p in predicted[0])
    actual = {r["customer_key"]: float(r["actual_revenue"]) for r in lifetime.value_against_outcome(orders(spark, later)).collect()}
    assert actual == {1: 9000, 2: 5, **dict.fromkeys(range(3, 9), 0)}


def test_steady_customers_are_expected_to_go_on(spark):
    rows = [(k, (year, month, 5), 100) for k in (1, 2) for year in range(2020, 2026) for month in range(1, 13)]
    found = {r[0]: r[1] for r in lifetime.expected_revenue(orders(spark, rows)).collect()}
    assert found[1] == pytest.approx(1200) and found[2] == pytest.approx(1200)


def test_customer_value_of_short_or_no_history(spark):
    assert lifetime.expected_revenue(orders(spark, [])).collect() == []
    only = lifetime.expected_revenue(orders(spark, [(1, (2025, 6, 1), 50), (1, (2026, 6, 1), 50)])).collect()
    assert [tuple(r) for r in only] == [(1, pytest.approx(50.0))]
    assert lifetime.expected_revenue(orders(spark, [(1, (2020, 6, 1), -50)])).first()["predicted_revenue"] == 0


def test_products_share_one_season(spark):
    last = 2026 * 4 + 3
    # All products together sell twice as much in each last quarter as in the one before.
    rows = [(p, q, Decimal(p * (2 if q % 4 == 3 else 1))) for p in (1, 3) for q in range(last - 16, last)] + [(1, last, Decimal(7)), (5, last - 1, Decimal(99))]
    products = spark.createDataFrame([(1, 1), (3, 100), (4, None)], PRODUCTS)
    plan = {r["product_id"]: r for r in replenishment.replenishment_plan(spark.createDataFrame(rows, UNITS), products, "2026-10-01").collect()}
    assert set(plan) == {1, 3, 4}
    assert plan[1]["forecast_units"] == pytest.approx(2) and plan[3]["forecast_units"] == pytest.approx(6)
    assert (plan[1]["shortfall"], plan[3]["shortfall"], plan[4]["forecast_units"]) == (pytest.approx(1), 0, 0)
    assert plan[1]["actual_units"] == 7 and plan[4]["actual_units"] == 0


def test_plan_without_sales(spark):
    plan = replenishment.replenishment_plan(spark.createDataFrame([], UNITS), spark.createDataFrame([(1, 5)], PRODUCTS), "2026-10-01").collect()
    assert [tuple(r) for r in plan] == [(1, 0.0, Decimal(0), 5, 0.0)]


def test_customer_value_errors(spark, data_dir):
    found = lifetime.customer_lifetime_value(spark, os.path.join(data_dir, "sf0.1"))
    r = found.select(F.col("predicted_revenue").alias("p"), F.col("actual_revenue").cast("double").alias("a")).agg(
        F.count("*").alias("n"), F.min("p").alias("low"), F.sum("a").alias("actual"), F.sum("p").alias("sum"), F.sum(F.abs(F.col("p") - F.col("a"))).alias("error")).first()
    assert r["n"] >= 500 and r["low"] >= 0
    assert r["error"] <= 0.55 * r["actual"] and abs(r["sum"] - r["actual"]) <= 0.15 * r["actual"]


def test_stock_plan_errors(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    plan = replenishment.stock_replenishment_plan(spark, folder)
    r = plan.agg(F.count("*").alias("n"), F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))).alias("error"), F.sum("actual_units").alias("actual")).first()
    assert r["n"] == Warehouse.open(spark, folder).tables.table("erp_products").where("not discontinued").count()
    assert float(r["actual"]) >= 200_000 and float(r["error"]) <= 0.25 * float(r["actual"])
