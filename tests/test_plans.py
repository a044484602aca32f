"""Plan checks: the hot paths stay in the JVM and no one-partition window covers a table."""

import os
from orderstar.plans.warehouse import Warehouse


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df):
    return [line.split("ReadSchema: ")[1] for line in plan_text(df).splitlines() if "ReadSchema: " in line]


def test_scans_read_only_needed_columns(spark, data_dir):
    wh = Warehouse.open(spark, os.path.join(data_dir, "sf0.001"))
    schemas = read_schemas(wh.revenue)
    assert len(schemas) == 2
    for schema in schemas:
        assert "discount" not in schema and "product_id" not in schema
    orders = " ".join(read_schemas(wh.orders))
    assert "ship_name" not in orders and "ship_via" not in orders


def test_no_table_rows_pass_through_one_partition(spark, data_dir):
    """Dense keys gather only the per-partition row counts in one partition."""
    wh = Warehouse.open(spark, os.path.join(data_dir, "sf0.001"))
    for df in (wh.dim_customers, wh.fact_orders):
        lines = plan_text(df).splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                assert "HashAggregate(keys=[_part" in lines[i + 1]
