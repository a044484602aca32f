"""Values at the edges: long ids, accented ligatures, session zones, name gaps, k-means and forecasts.

All rows are made up for these tests; expected values are written by hand.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderstar.functions import clean_id, id_order, normalize_text, parse_date_lenient
from orderstar.functions.text import EXPANSIONS, fold_table
from orderstar.plans.employees import open_orders_by_month
from orderstar.plans.entities import fuzzy_matches
from orderstar.plans.models import revenue_forecast, segments
from orderstar.plans.products import discontinued_revenue
from orderstar.sources.snapshot import snapshot_tables
from orderstar.sources.tables import SourceTables, folder_fingerprint


def texts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_ids_with_long_exponents(spark):
    cases = {"1e0000000003": "1000", "5e-0000000001": "0", "12.5e+01": "125", "0e99999999999": "0",
             "7e-99999999999": "0", "-25e-1": "-2", "3e000": "3"}
    got = texts(spark, cases).select("t", clean_id("t").alias("id")).collect()
    assert {r.t: r.id for r in got} == cases
    with pytest.raises(Exception, match="too long to write out"):
        texts(spark, ["1e99999999999"]).select(clean_id("t")).collect()


def test_long_ids_sort_as_numbers(spark):
    nines = "9" * 40
    ids = ["b", None, "1" + "0" * 40, nines, "10", "9", "-5", "-" + nines, "0"]
    got = [r.t for r in texts(spark, ids).orderBy(*id_order("t")).collect()]
    assert got == ["-" + nines, "-5", "0", "9", "10", nines, "1" + "0" * 40, "b", None]


def test_names_are_stable_under_a_second_pass(spark):
    letters = list(fold_table()[0]) + list(EXPANSIONS) + ["ǽ", "ǿ", "ǽ"]
    once = normalize_text("t")
    rows = texts(spark, letters).select("t", once.alias("once"), normalize_text(once).alias("twice")).collect()
    assert [r for r in rows if r.once != r.twice] == []
    assert {r.t: r.once for r in rows if r.t in ("ǽ", "ǿ", "ß")} == {"ǽ": "ae", "ǿ": "o", "ß": "ss"}


def test_dates_do_not_depend_on_the_session_zone(spark):
    dates = ["2024-03-10 02:30:00", "10/3/2024", "2024-02-30", "31/02/2024", "2024-13-01", "soon", None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            got = [r[0] for r in texts(spark, dates).select(parse_date_lenient("t").cast("string")).collect()]
            assert got == ["2024-03-10 02:30:00", "2024-03-10 00:00:00", None, None, None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_names_with_lost_letters(spark):
    names = ["caf? aroma", "cafe aroma", "c?fe arom?", "cafe ar?ma", "tea house", "?af?", "xafe", "a-b", "ab", "?????????", "..."]
    dim = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "customer_key bigint, company_norm string")

    def squeezed(n):
        return "".join(c for c in n if c.isalnum())

    expected = set()
    for i, a in enumerate(names):
        for j in range(i + 1, len(names)):
            b = names[j]
            if squeezed(a) == squeezed(b):
                expected.add((i, j, "squeezed"))
            elif len(a) == len(b) and all(x == y or "?" in (x, y) for x, y in zip(a, b)):
                expected.add((i, j, "lost_accent"))
    got = [(r.key_a, r.key_b, r.rule) for r in fuzzy_matches(dim).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_segments_settle_and_all_have_members(spark):
    values = [(float(i), float(x), float(y)) for i, (x, y) in enumerate(
        [(0, 0)] * 30 + [(0, 1), (9, 9), (9, 8), (-7, 3), (20, -4), (21, -4), (5, 5)])]
    rows = segments(spark.createDataFrame(values, "id double, x double, y double"), ["x", "y"], 5).collect()
    members = {}
    for r in rows:
        members.setdefault(r.segment, []).append((r.x, r.y))
    assert sorted(members) == [0, 1, 2, 3, 4]
    means = {s: tuple(sum(c) / len(p) for c in zip(*p)) for s, p in members.items()}
    for r in rows:
        off = {s: (r.x - m[0]) ** 2 + (r.y - m[1]) ** 2 for s, m in means.items()}
        assert off[r.segment] <= min(off.values()) + 1e-9


def test_forecast_follows_a_trend(spark):
    months = [(f"{2019 + i // 12}-{i % 12 + 1:02d}", 1000.0 + 10 * i) for i in range(90)]
    got = revenue_forecast(spark.createDataFrame(months, "month string, total_revenue double")).orderBy("month").collect()
    assert [r.month for r in got] == [f"2026-{m:02d}" for m in range(7, 13)]
    assert all(abs(r.forecast_revenue - (1900 + 10 * i)) < 5 for i, r in enumerate(got))


def test_open_orders_at_month_ends(spark):
    day = dt.datetime
    fact = spark.createDataFrame([
        (1, day(2024, 1, 5), day(2024, 3, 1)), (1, day(2024, 1, 31), day(2024, 1, 31)), (2, day(2024, 2, 2), None),
        (2, day(2024, 4, 9), day(2024, 2, 1)), (3, day(2024, 2, 2), None), (1, None, None)],
        "employee_key bigint, date timestamp_ntz, shipped timestamp_ntz")
    dim = spark.createDataFrame([(1, "ann"), (2, "bo"), (3, "")], "employee_key bigint, emp_norm string")
    got = {(r.emp_norm, r.month): r.open_orders for r in open_orders_by_month(fact, dim).collect()}
    assert got == {("ann", "2024-01"): 1, ("ann", "2024-02"): 1, ("ann", "2024-03"): 0, ("ann", "2024-04"): 0,
                   ("bo", "2024-01"): 0, ("bo", "2024-02"): 1, ("bo", "2024-03"): 1, ("bo", "2024-04"): 1}


def test_discontinued_revenue(spark):
    lines = spark.createDataFrame([("sql", "1", 7, 2, 3), ("sql", "1", 7, 2, 3), ("sql", "1", 8, 9, 9), ("access", "1", 7, 5, 1)],
                                  "source string, orderid string, product_id bigint, price int, quantity int")
    fact = spark.createDataFrame([("sql", "1", dt.datetime(2024, 5, 1)), ("access", "1", None)],
                                 "source string, orderid string, date timestamp_ntz")
    products = spark.createDataFrame([(7, True), (8, False)], "product_id int, discontinued boolean")
    assert [tuple(r) for r in discontinued_revenue(lines, fact, products).collect()] == [("sql", "2024-05", 12)]


def test_snapshot_refuses_tables_without_a_folder_of_their_own(spark, tmp_path):
    report = snapshot_tables(spark, ["Čaj", "a-b", "ab", "--"], lambda name: spark.range(3), str(tmp_path)).collect()
    assert [(r.table_name, r.rows, r.error is None) for r in report] == [("Čaj", 3, True), ("ab", 0, False), ("ab", 0, False), ("", 0, False)]


def test_exports_with_names_of_their_own(spark, tmp_path):
    (tmp_path / "Order Details.csv").write_text('Order ID,Unit Price\n7,"2,5"\n')
    tables = SourceTables(spark, str(tmp_path), files={"acc_order_details": ["OrderDetails", "Order Details"]},
                          columns={"acc_order_details": {"order id": "order_id", "Unit Price": "unit_price"}})
    assert [r.asDict() for r in tables.table("acc_order_details").collect()] == [{"order_id": "7", "unit_price": "2,5"}]


def test_a_new_file_at_any_depth_changes_the_fingerprint(spark, tmp_path):
    deep = tmp_path / "orders" / "year=2024" / "month=1"
    deep.mkdir(parents=True)
    before = folder_fingerprint(spark, str(tmp_path))
    (deep / "part.csv").write_text("a")
    assert folder_fingerprint(spark, str(tmp_path)) != before


def test_global_report_does_not_number_the_fact(spark, data_dir):
    from orderstar.plans.kpis import global_kpis
    from orderstar.plans.warehouse import Warehouse

    folder = f"{data_dir}/sf0.001"
    wh = Warehouse(SourceTables(spark, folder))
    report = global_kpis(wh.kept_orders)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "Sort" not in plan and "LogicalRDD" not in plan
    assert report.collect() == global_kpis(wh.fact_orders).collect()
    assert wh.kept_orders.select(F.count("fact_key")).first()[0] > 0
