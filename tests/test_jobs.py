"""Jobs that write layers: CSV round trip, report preconditions, snapshots, merges, streams."""

import os

import pytest

from orderstar.plans import jobs, refresh
from orderstar.sources.csv import scan_csv_strings, sink_csv
from orderstar.sources.snapshot import clean_table_name


def test_csv_round_trip_keeps_quotes_padding_and_nulls(spark, tmp_path):
    # made-up values with doubled quotes, padding, commas, an empty text and a null
    rows = [("a \"q\" b", "  padded  ", "x,y"), ("", None, "None")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = str(tmp_path / "t.csv")
    sink_csv(df, path)
    back = scan_csv_strings(spark, path)
    assert sorted((tuple(r) for r in back.collect()), key=repr) == sorted(rows, key=repr)


def test_table_name_cleaning():
    assert clean_table_name("Order Details$") == "Order Details"
    assert clean_table_name("~tmp-1") == "tmp1"


def test_kpi_report_needs_the_star(spark, out_dir, data_dir):
    with pytest.raises(FileNotFoundError):
        jobs.kpi_report(spark, os.path.join(data_dir, "sf0.001"))


def test_build_and_report(spark, out_dir, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    report = {r.table_name: r for r in jobs.build_warehouse(spark, sf).collect()}
    assert set(report) == {"dim_customers", "dim_employees", "fact_orders", "dim_temps"}
    g = jobs.kpi_report(spark, sf).first()
    assert g.total_orders == report["fact_orders"].rows
    back = scan_csv_strings(spark, f"{out_dir}/{os.listdir(out_dir)[0]}/kpi_summaries/orders_by_month.csv")
    assert sum(int(r.total_orders) for r in back.collect()) == g.total_orders


def test_refresh_resumes_after_a_stop(spark, out_dir, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    stopped = refresh.nightly_refresh(spark, sf, stop_after="stage_access_orders")
    assert stopped.count() == 0 and refresh.current_run(spark, sf) is None
    done = refresh.nightly_refresh(spark, sf).first()
    assert refresh.current_run(spark, sf) is not None
    assert done.total_orders > 0
