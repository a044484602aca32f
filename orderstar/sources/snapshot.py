"""Raw-layer snapshots: copy every table of a source database, one dataset each."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators.aggregates import watch_load
from orderstar.session import layer_path
from orderstar.sources.tables import SourceTables

REPORT_SCHEMA = "table_name string, rows bigint, error string"


def clean_table_name(name: str) -> str:
    """Keep only letters and digits of any script, space and underscore of a table name."""
    return "".join(c for c in name if c.isalnum() or c in " _").strip()


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text exactly as stored: no trimming, null stays null."""
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def snapshot_tables(spark: SparkSession, tables: Sequence[str], read: Callable[[str], DataFrame],
                    out_root: str, text: bool = False,
                    skip_prefixes: Sequence[str] = (), at_once: int = 4) -> DataFrame:
    """Copy each table whole to ``out_root/<clean name>``, overwriting, ``at_once`` tables at a time.

    Each copy is a Spark job of its own in a scheduler pool of its own, so a slow table doesn't hold up the others;
    with ``spark.scheduler.mode`` set to FAIR, small tables also get cores while a large one is copied.

    Returns one row per copied table: its cleaned name, the rows written, and
    the failure message (rows 0) when that table failed; a failure does not
    stop the others. Tables whose cleaned names are equal or empty have no
    folder of their own, so they are reported as failed and not copied.
    """
    wanted = [n for n in tables if not any(n.startswith(p) for p in skip_prefixes)]
    uses = Counter(clean_table_name(n).lower() for n in wanted)

    def copy(name: str) -> tuple[str, int, str | None]:
        cleaned = clean_table_name(name)
        if not cleaned or uses[cleaned.lower()] > 1:
            return cleaned, 0, f"table {name!r} has no folder name of its own"
        try:
            spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"snapshot of {cleaned}")
            df, seen = watch_load(as_text(read(name)) if text else read(name))
            df.write.mode("overwrite").parquet(f"{out_root}/{cleaned}")
            return cleaned, seen.get["rows"], None
        except Exception as exc:
            return cleaned, 0, f"{type(exc).__name__}: {exc}"

    with ThreadPoolExecutor(at_once) as pool:
        report = list(pool.map(inheritable_thread_target(copy), wanted))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a whole database table over JDBC, in parallel key ranges when a
    numeric partition column and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()


def snapshot_database(spark: SparkSession, url: str, out_root: str, catalog_query: str,
                      properties: dict | None = None, skip_prefixes: Sequence[str] = ("MSys", "~"),
                      text: bool = False, key_ranges: Mapping[str, tuple[str, int, int, int]] | None = None,
                      ) -> DataFrame:
    """Snapshot every table a JDBC catalog query lists (one ``TABLE_NAME`` column).

    ``key_ranges`` maps a large table to ``(numeric column, lowest, highest, connections)``; it is then read over
    that many connections at once. Other tables are read over one.
    """
    names = [r[0] for r in scan_jdbc(spark, url, f"({catalog_query}) t", properties).collect()]

    def read(name: str) -> DataFrame:
        return scan_jdbc(spark, url, name, properties, *(key_ranges or {}).get(name, ()))

    return snapshot_tables(spark, names, read, out_root, text, skip_prefixes)


def _folder_snapshot(spark: SparkSession, source_dir: str, prefix: str, text: bool,
                     skip_prefixes: Sequence[str]) -> DataFrame:
    tables = SourceTables(spark, source_dir)
    names = [n for n in tables.names() if n.lower().startswith(prefix)]
    system = tuple(prefix + p for p in skip_prefixes) + tuple(skip_prefixes)
    return snapshot_tables(spark, names, tables.table, layer_path(spark, source_dir, "raw", prefix.rstrip("_")),
                           text, system)


def extract_erp_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy every base table of the central order database to the raw layer, typed."""
    return _folder_snapshot(spark, source_dir, "erp_", False, ())


def extract_access_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy every user table of the desktop database to the raw layer as text."""
    return _folder_snapshot(spark, source_dir, "acc_", True, ("MSys", "~"))
