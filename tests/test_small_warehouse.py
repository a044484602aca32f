"""The star schema on a hand-made two-source input, in both key modes."""

from decimal import Decimal

from pyspark.sql import functions as F

from orderstar.plans.kpis import country_kpis, global_kpis, month_kpis
from tests.small_warehouse import small_warehouse


def test_dimensions(spark):
    wh = small_warehouse(spark)
    customers = [(r.customer_key, r.company_norm, r.source, r.country) for r in
                 wh.dim_customers.orderBy("customer_key").collect()]
    assert customers == [(1, "beta ltd", "sql", None), (2, "cafe alpha", "sql", "France"),
                         (3, "gamma inc", "access", "USA")]
    employees = [(r.employee_key, r.emp_norm, r.source) for r in wh.dim_employees.orderBy("employee_key").collect()]
    assert employees == [(1, "ann lee", "sql"), (2, "bo o'neil", "sql"), (3, "zoe day-ray", "access")]
    days = [r.date.isoformat() for r in wh.dim_date.orderBy("date").collect()]
    assert days == ["2020-01-30", "2020-01-31", "2020-02-01", "2020-02-02"]


def facts(wh, mode):
    rows = wh.fact(mode).orderBy("fact_key").collect()
    return [(r.source, r.orderid, r.revenue, r.fact_key, r.customer_key, r.employee_key) for r in rows]


def test_fact_crosswalk(spark):
    got = facts(small_warehouse(spark), "crosswalk")
    d = Decimal
    assert got == [("sql", "10", d("10.0000"), 1, 2, 1), ("sql", "11", d("3.0000"), 2, 1, 2),
                   ("access", "10", d("14.0000"), 3, 3, 3), ("access", "20", d("5.0000"), 4, 2, 1),
                   ("access", "21", d("0.0000"), 5, 3, 3)]


def test_fact_bare_id(spark):
    got = facts(small_warehouse(spark), "bare_id")
    d = Decimal
    assert got == [("sql", "10", d("10.0000"), 1, 2, 3), ("sql", "11", d("3.0000"), 2, 1, 2),
                   ("access", "10", d("14.0000"), 3, 3, 3), ("access", "21", d("0.0000"), 4, 3, 3)]


def test_kpis(spark):
    wh = small_warehouse(spark)
    g = global_kpis(wh.fact_orders).first()
    assert (g.total_orders, g.delivered, g.total_revenue, g.not_delivered, g.delivery_rate) == (
        5, 2, Decimal("32.0000"), 3, 40.0)
    gb = global_kpis(wh.fact("bare_id")).first()
    assert (gb.total_orders, gb.total_revenue, gb.delivery_rate) == (4, Decimal("27.0000"), 50.0)
    by_country = {r.country: (r.total_orders, r.delivered, r.total_revenue, r.not_delivered)
                  for r in country_kpis(wh.star()).collect()}
    assert by_country == {"France": (2, 1, Decimal("15.0000"), 1), "USA": (2, 1, Decimal("14.0000"), 1)}
    by_month = {r.month: (r.total_orders, r.delivered, r.total_revenue) for r in month_kpis(wh.fact_orders).collect()}
    assert by_month == {"2020-01": (2, 1, Decimal("13.0000")), "2020-02": (3, 1, Decimal("19.0000"))}


def test_empty_fact_gives_zero_kpis(spark):
    wh = small_warehouse(spark)
    empty = wh.fact_orders.where(F.lit(False))
    g = global_kpis(empty).first()
    assert (g.total_orders, g.total_revenue, g.delivered, g.not_delivered, g.delivery_rate) == (0, 0, 0, 0, 0.0)
    assert wh.dim_date.where(F.lit(False)).count() == 0


def test_missing_lines_mean_zero_revenue(spark):
    from orderstar.plans.warehouse import Warehouse
    from orderstar.sources.tables import SourceTables
    from tests.small_warehouse import small_tables

    frames = small_tables(spark)
    del frames["erp_order_details"], frames["acc_order_details"]
    wh = Warehouse(SourceTables(spark, frames=frames))
    assert {r.revenue for r in wh.fact_orders.collect()} == {Decimal("0.0000")}


def test_keys_do_not_depend_on_partitioning(spark):
    wh1 = small_warehouse(spark)
    frames = {k: v.repartition(3) for k, v in __import__("tests.small_warehouse", fromlist=["x"])
              .small_tables(spark).items()}
    from orderstar.plans.warehouse import Warehouse
    from orderstar.sources.tables import SourceTables

    wh2 = Warehouse(SourceTables(spark, frames=frames))
    assert sorted(wh1.fact_orders.collect()) == sorted(wh2.fact_orders.collect())
