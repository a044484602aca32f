"""Sources that join the warehouse by a mapping alone. All rows are made up for the tests."""

import datetime as dt

import pytest

from orderstar.plans.onboarding import MappedWarehouse, MissingColumn, SourceMapping, build_from_mappings
from orderstar.sources.tables import MissingTable

T = dt.datetime


@pytest.fixture
def shops(spark, tmp_path):
    """Two shops: one keeps types and common headers, the other exports text under its own headers and without lines."""
    def write(folder, name, rows, columns):
        spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/{folder}/{name}")

    write("a", "customers", [("C1", "Café Alpha", "Paris"), ("C2", "Beta", "Oslo")], "customer_id string, company_name string, city string")
    write("a", "employees", [(1, "Ann", "Lee")], "employee_id bigint, first_name string, last_name string")
    write("a", "orders", [(10, "C1", 1, T(2020, 1, 5), None), (11, "C9", 1, T(2020, 1, 6), None)],
          "order_id bigint, customer_id string, employee_id bigint, order_date timestamp_ntz, shipped_date timestamp_ntz")
    write("a", "lines", [(10, 2.5, 4)], "order_id bigint, unit_price double, quantity int")
    write("b", "Kunden 2020", [("7.0", "CAFE ALPHA"), ("8", "Gamma")], "`Nr.` string, Firma string")
    write("b", "personal", [("1.0", "Ann", "Lee"), ("2", "Bo", "Day")], "Nr string, Vorname string, Nachname string")
    write("b", "BESTELLUNGEN", [("10.0", "7", "2", "05/02/2020", "2020-02-07")], "Nr string, Kunde string, Verkauf string, Datum string, Versand string")
    typed = SourceMapping("shop", f"{tmp_path}/a", {})
    text = SourceMapping("laden", f"{tmp_path}/b", {"customers": ["kunden", "kunden 2020"], "employees": ["Personal"], "orders": ["Bestellungen"]}, {
        "customers": {"nr.": "id", "FIRMA": "company"}, "employees": {"Nr": "id", "Vorname": "first_name", "Nachname": "last_name"},
        "orders": {"Nr": "order_id", "Kunde": "customer_id", "Verkauf": "employee_id", "Datum": "order_date", "Versand": "shipped_date"}}, text=True)
    return typed, text


def test_a_source_joins_by_its_mapping(spark, shops, tmp_path):
    fact = build_from_mappings(spark, shops, f"{tmp_path}/out")
    rows = {(r["source"], r["orderid"]): r for r in fact.collect()}
    assert set(rows) == {("shop", "10"), ("laden", "10")}
    first, second = rows["shop", "10"], rows["laden", "10"]
    assert (first["fact_key"], float(first["revenue"]), first["delivered"]) == (1, 10.0, 0)
    assert (second["fact_key"], float(second["revenue"]), second["delivered"], second["date"]) == (2, 0.0, 1, T(2020, 2, 5))
    assert first["customer_key"] == second["customer_key"] and first["employee_key"] != second["employee_key"]


def test_the_first_source_survives_and_absent_text_is_empty(spark, shops):
    for order, wanted in ((shops, ("shop", "Café Alpha", "Paris")), (shops[::-1], ("laden", "CAFE ALPHA", ""))):
        members = MappedWarehouse(spark, order).dim_customers.where("company_norm = 'cafe alpha'").collect()
        assert [(m["source"], m["companyname"], m["city"]) for m in members] == [wanted]
        assert members[0]["country"] == "" == members[0]["region"]


def test_gaps_in_a_mapping_are_named(spark, shops, tmp_path):
    typed, text = shops
    unmapped = SourceMapping(text.name, text.folder, text.files, {**text.columns, "customers": {"Nr.": "id"}}, text=True)
    with pytest.raises(MissingColumn, match="company"):
        build_from_mappings(spark, [typed, unmapped], f"{tmp_path}/none")
    with pytest.raises(MissingTable, match="laden"):
        build_from_mappings(spark, [typed, SourceMapping("laden", text.folder, {"customers": ["clients"]}, text=True)], f"{tmp_path}/none")
    with pytest.raises(ValueError):
        MappedWarehouse(spark, [typed, typed])
    assert not (tmp_path / "none").exists()
