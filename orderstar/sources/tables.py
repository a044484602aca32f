"""Find and read the raw tables of a source folder by name, case ignored."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderstar.sources.csv import scan_csv_strings

_SUFFIXES = (".parquet", ".csv", "")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small marker file, or None when it is absent."""
    if not path_exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def folder_fingerprint(spark: SparkSession, folder: str) -> tuple:
    """Number, total size and latest modification time of each entry's files, at any depth."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return ()
    entries: dict[str, tuple[int, int, int]] = {}
    files = fs.listFiles(path, True)
    while files.hasNext():
        found = files.next()
        entry = found.getPath().toString().partition(path.getName() + "/")[2].partition("/")[0]
        count, size, latest = entries.get(entry, (0, 0, 0))
        entries[entry] = (count + 1, size + found.getLen(), max(latest, found.getModificationTime()))
    return tuple(sorted(entries.items()))


class MissingTable(LookupError):
    """A required source table is not in the folder."""


class SourceTables:
    """The raw tables of one input: a folder of datasets, or DataFrames given directly.

    Tables are matched by name with case ignored, with or without a
    ``.parquet``/``.csv`` suffix, so ``Order_Details`` finds ``order_details.parquet``.

    Exports that keep names of their own need no copy: ``files`` gives a table's
    candidate file names, the first that exists wins, and ``columns`` its
    columns as ``{name in the file: name here}``, case ignored.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None,
                 files: Mapping[str, Sequence[str]] | None = None,
                 columns: Mapping[str, Mapping[str, str]] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self._frames = {k.lower(): v for k, v in (frames or {}).items()}
        self._files = {k.lower(): list(v) for k, v in (files or {}).items()}
        self._columns = {k.lower(): {old.lower(): new for old, new in v.items()} for k, v in (columns or {}).items()}
        self._entries: list[str] | None = None
        self._cache: dict[str, DataFrame] = {}

    def _listing(self) -> list[str]:
        if self._entries is None:
            self._entries = list_folder(self.spark, self.folder) if self.folder else []
        return self._entries

    def locate(self, name: str) -> str | None:
        """Path of the first candidate name that an entry has, case ignored."""
        for candidate in self._files.get(name.lower(), [name]):
            wanted = {(candidate + suffix).lower() for suffix in _SUFFIXES}
            for entry in sorted(self._listing()):
                if entry.lower() in wanted:
                    return f"{self.folder}/{entry}"
        return None

    def _renamed(self, key: str, df: DataFrame) -> DataFrame:
        names = self._columns.get(key, {})
        return df.toDF(*[names.get(c.strip().lower(), c) for c in df.columns])

    def has(self, name: str) -> bool:
        return name.lower() in self._frames or self.locate(name) is not None

    def names(self) -> list[str]:
        """Table names present, without suffixes."""
        found = set(self._frames)
        for entry in self._listing():
            if entry.startswith(("_", ".")):
                continue
            for suffix in (".parquet", ".csv"):
                if entry.lower().endswith(suffix):
                    entry = entry[: -len(suffix)]
            found.add(entry)
        return sorted(found)

    def table(self, name: str) -> DataFrame:
        """Read a table; raises ``MissingTable`` when it is absent."""
        key = name.lower()
        if key in self._frames:
            return self._frames[key]
        if key not in self._cache:
            path = self.locate(name)
            if path is None:
                raise MissingTable(f"table {name!r} not found in {self.folder}")
            if path.lower().endswith(".csv"):
                self._cache[key] = self._renamed(key, scan_csv_strings(self.spark, path))
            else:
                self._cache[key] = self._renamed(key, self.spark.read.parquet(path))
        return self._cache[key]

    def optional(self, name: str) -> DataFrame | None:
        return self.table(name) if self.has(name) else None

    def require(self, names: Iterable[str]) -> None:
        """Fail before any work if a required table is missing."""
        missing = [n for n in names if not self.has(n)]
        if missing:
            raise MissingTable(f"missing source tables {missing} in {self.folder}")
