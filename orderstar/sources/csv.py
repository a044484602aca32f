"""CSV scans and sinks in the dialect of the exported files.

Quotes are doubled inside quoted fields, padding is kept both ways, and only an
empty field is null. ``multiLine`` is opt-in because it stops file splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# On read, a null marker that never occurs: an unquoted empty field is then
# null and a quoted empty field ("") is empty text, as written.
_READ = {"header": True, "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": False,
         "ignoreTrailingWhiteSpace": False, "nullValue": "\u0000", "emptyValue": ""}
_WRITE = {"header": True, "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": False,
          "ignoreTrailingWhiteSpace": False, "emptyValue": '""', "nullValue": "",
          "encoding": "UTF-8"}


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read a headered CSV with a declared schema, or with inferred types."""
    reader = spark.read.options(**_READ).option("multiLine", multi_line)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def scan_csv_strings(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read every column as text, with headers trimmed and lowercased."""
    df = spark.read.options(**_READ).option("multiLine", multi_line).csv(path)
    return df.toDF(*[c.strip().lower() for c in df.columns])


def scan_csv_marked(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Read every column as text, with the header's names, and mark malformed rows.

    Returns the rows and the name of an added column: null for a sound row, the row's original text where the
    number of fields differs from the header's.
    """
    reader = spark.read.options(**_READ).option("multiLine", True)
    names = reader.csv(path).columns
    mark = "malformed_row"
    while mark in map(str.lower, names):
        mark += "_"
    schema = StructType([StructField(name, StringType()) for name in [*names, mark]])
    return reader.option("columnNameOfCorruptRecord", mark).schema(schema).csv(path), mark


def sink_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite a UTF-8 CSV folder with a header.

    Summary tables are small, so by default they are written as one file in
    their row order; large tables should pass ``single_file=False``.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_WRITE).csv(path)
