"""Load checks: a profile of every column of every raw source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderstar.functions.text import trim_ws
from orderstar.plans.warehouse import ACC, ERP
from orderstar.sources.tables import SourceTables

RAW_TABLES = [ERP["customers"], ERP["employees"], ERP["products"], ERP["orders"], ERP["lines"],
              ACC["customers"], ACC["employees"], ACC["orders"], ACC["lines"]]


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls, blanks and exact distinct values of each column, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        if isinstance(field.dataType, StringType):
            aggs.append(F.count(F.when(c.isNotNull() & (trim_ws(c) == ""), 1)).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
        aggs.append(F.countDistinct(c).alias(f"d{i}"))
    one = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                                 F.col(f"b{i}").cast("bigint").alias("blanks"),
                                 F.col(f"d{i}").cast("bigint").alias("distinct_values"))
                        for i, f in enumerate(df.schema.fields)])
    return one.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"),
                      F.inline(entries)).select("table_name", "column_name", "rows", "nulls", "blanks",
                                                "distinct_values")


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the nine raw source tables."""
    tables = SourceTables(spark, source_dir)
    parts = [column_profile(tables.table(t), t) for t in RAW_TABLES if tables.has(t)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
