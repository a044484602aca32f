"""Exact values at the edges of number parsing, and tables that are rebuilt while others read them."""

from decimal import Decimal

from orderstar.functions.numbers import money_text
from orderstar.plans.conform import conform_lines
from orderstar.plans.warehouse import newest_build, write_table


def test_money_is_rounded_once(spark):
    cases = {"1.000049999999999": Decimal("1.0000"), "1.00005": Decimal("1.0001"), "2.5": Decimal("2.5000"), "x": None}
    found = spark.createDataFrame([(t,) for t in cases], "raw string").select("raw", money_text("raw").alias("money"))
    assert {r["raw"]: r["money"] for r in found.collect()} == cases


def test_every_bigint_product_id_counts(spark):
    rows = [("1", "9223372036854775807", "1", "1"), ("2", "9223372036854775808", "1", "1"), ("3", "12", "1", "1")]
    lines = spark.createDataFrame(rows, "order_id string, product_id string, quantity string, unit_price string")
    found = {r["orderid"]: r["product_id"] for r in conform_lines(None, lines).collect()}
    assert found == {"1": 9223372036854775807, "2": None, "3": 12}


def test_readers_keep_their_build(spark, tmp_path):
    path = str(tmp_path / "table")
    assert newest_build(spark, path) is None
    first = write_table(spark.range(3), path)
    second = write_table(spark.range(5), path)
    assert (first.count(), second.count()) == (3, 5)
    assert spark.read.parquet(newest_build(spark, path)).count() == 5
