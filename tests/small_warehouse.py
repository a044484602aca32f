"""A hand-made two-source input: a merged customer, a merged employee, colliding
employee ids, an order id used by both sources, an orphan order, an order with no
lines, a missing price, an ignored discount and a null country. All names are
made up for the tests."""

import datetime as dt
from decimal import Decimal

from orderstar.plans.warehouse import Warehouse
from orderstar.sources.tables import SourceTables

T = dt.datetime


def small_tables(spark):
    erp_customers = spark.createDataFrame(
        [("AAA", "Café  Alpha", "France", "Paris", None), ("BBB", "Beta Ltd", None, "Oslo", None)],
        "customer_id string, company_name string, country string, city string, region string")
    acc_customers = spark.createDataFrame(
        [("1", "CAFE ALPHA", "USA", "Boston", "MA", "x", "y"), ("2", "Gamma Inc", "USA", "Austin", "TX", "a", "b")],
        "id string, company string, country_region string, city string, state_province string, "
        "first_name string, last_name string")
    erp_employees = spark.createDataFrame(
        [(1, "Ann", "Lee", "Rep", "UK", T(2010, 1, 1), None), (2, "Bo", "O'Neil", "Rep", "UK", T(2011, 1, 1), 1)],
        "employee_id bigint, first_name string, last_name string, title string, country string, "
        "hire_date timestamp_ntz, reports_to bigint")
    acc_employees = spark.createDataFrame(
        [("1", "Zoe", "Day-Ray", "Clerk", "USA"), ("3", "Ann", "Lee", "Clerk", "USA")],
        "id string, first_name string, last_name string, job_title string, country_region string")
    erp_orders = spark.createDataFrame(
        [(10, "AAA", 1, T(2020, 1, 30, 17), T(2020, 2, 1), "France", T(2020, 2, 1)),
         (11, "BBB", 2, T(2020, 1, 31), None, "Norway", T(2020, 1, 31)),
         (12, "ZZZ", 1, T(2020, 1, 31), T(2020, 2, 1), "Spain", T(2020, 2, 1))],
        "order_id bigint, customer_id string, employee_id bigint, order_date timestamp_ntz, "
        "shipped_date timestamp_ntz, ship_country string, last_modified timestamp_ntz")
    erp_orders = erp_orders.selectExpr("order_id", "customer_id", "employee_id", "order_date",
                                       "order_date AS required_date", "shipped_date", "1 AS ship_via",
                                       "CAST(1.5 AS DECIMAL(19,4)) AS freight", "'n' AS ship_name",
                                       "'c' AS ship_city", "ship_country", "last_modified")
    acc_orders = spark.createDataFrame(
        [("10", "1", "2", "2020-02-01 00:00:00", "2020-02-02", "USA", "2.0", "1"),
         ("20", "3", "1", "2020-02-02", None, "USA", "free", "0"),
         ("21", "1", "2", "02/02/2020", None, "USA", "", "0")],
        "order_id string, employee_id string, customer_id string, order_date string, shipped_date string, "
        "ship_country_region string, shipping_fee string, status_id string")
    erp_lines = spark.createDataFrame(
        [(10, 1, Decimal("2.50"), 4, 0.5), (10, 2, None, 3, 0.0), (11, 1, Decimal("3"), 1, 0.0),
         (12, 1, Decimal("9"), 1, 0.0)],
        "order_id bigint, product_id bigint, unit_price decimal(19,4), quantity int, discount float")
    acc_lines = spark.createDataFrame(
        [("1", "10.0", "1", "2", "7", "0", "99"), ("2", "20", "2", "1", "5", "0", "99")],
        "id string, order_id string, product_id string, quantity string, unit_price string, discount string, "
        "purchase_order_id string")
    products = spark.createDataFrame([(1, "Tea", "Drinks"), (2, "Jam", None)],
                                     "product_id bigint, product_name string, category_name string")
    return {"erp_customers": erp_customers, "acc_customers": acc_customers, "erp_employees": erp_employees,
            "acc_employees": acc_employees, "erp_orders": erp_orders, "acc_orders": acc_orders,
            "erp_order_details": erp_lines, "acc_order_details": acc_lines, "erp_products": products}


def small_warehouse(spark, **overrides):
    frames = small_tables(spark)
    frames.update(overrides)
    return Warehouse(SourceTables(spark, frames=frames))
