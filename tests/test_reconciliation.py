"""A load is accounted for to the last order row and cent."""

from orderstar.plans.jobs import warehouse_load_reconciliation


def test_a_sound_load_balances(spark, data_dir, out_dir):
    folder = f"{data_dir}/sf0.001"
    rows = {r.source: r for r in warehouse_load_reconciliation(spark, folder).collect()}
    assert sorted(rows) == ["access", "sql"] and all(r.balanced for r in rows.values())
    for source, table in (("sql", "erp_orders"), ("access", "acc_orders")):
        assert rows[source].order_rows == spark.read.parquet(f"{folder}/{table}.parquet").count() > 0
