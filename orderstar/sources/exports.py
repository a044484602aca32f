"""Load CSV exports into the raw layer and set malformed rows aside."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators.aggregates import watch_load
from orderstar.sources.csv import scan_csv_marked

MALFORMED = "table_name string, id string, expected_fields int, found_fields int, line string"


def load_exports(spark: SparkSession, exports: Mapping[str, str], out_root: str) -> tuple[DataFrame, DataFrame]:
    """Write ``{table: path of its CSV files}`` to ``out_root/<table>`` as text, overwriting.

    Every row whose number of fields is the header's is loaded with its values unchanged: null, empty text, outer
    spaces and line breaks included. Other rows go to ``out_root/malformed`` with their original text, never shifted
    or cut. Returns the malformed rows, and the number of loaded and malformed rows per table, which is also written
    to ``out_root/load_report``. An export without a header has no columns and isn't written.

    A quoted value may hold line breaks, so a file can't be split: one task reads it whole. Large exports should
    come as several files.
    """
    aside, report = [], []
    for table, path in exports.items():
        rows, mark = scan_csv_marked(spark, path)
        names = [c for c in rows.columns if c != mark]
        if not names:
            report.append((table, 0))
            continue
        sound, seen = watch_load(rows.where(F.col(mark).isNull()).drop(mark))
        sound.write.mode("overwrite").parquet(f"{out_root}/{table}")
        report.append((table, seen.get["rows"]))
        unquoted = F.regexp_replace(mark, '"[^"]*"', "")
        aside.append(rows.where(F.col(mark).isNotNull()).select(
            F.lit(table).alias("table_name"), F.col(f"`{names[0]}`").alias("id"), F.lit(len(names)).alias("expected_fields"),
            (F.regexp_count(unquoted, F.lit(",")) + 1).alias("found_fields"), F.col(mark).alias("line")))
    bad = reduce(DataFrame.unionByName, aside, spark.createDataFrame([], MALFORMED))
    bad.write.mode("overwrite").parquet(f"{out_root}/malformed")
    bad = spark.read.parquet(f"{out_root}/malformed")
    counts = bad.groupBy("table_name").agg(F.count(F.lit(1)).alias("malformed"))
    loaded = spark.createDataFrame(report, "table_name string, loaded bigint").join(counts, "table_name", "left").fillna(0, ["malformed"])
    loaded.write.mode("overwrite").parquet(f"{out_root}/load_report")
    return bad, spark.read.parquet(f"{out_root}/load_report")
