"""Keep one row per key by an explicit priority order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SOURCE_PRIORITY = ("sql", "access")


def source_rank(col: Column | str = "source", priority: Sequence[str] = SOURCE_PRIORITY) -> Column:
    """Position of a source in the priority list; unknown sources come last."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c.isNull(), F.lit(len(priority)))
    for i, name in enumerate(priority):
        expr = expr.when(c == name, F.lit(i))
    return expr.otherwise(F.lit(len(priority)))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One whole row per key: the first by ``order``. Fields are never mixed.

    Expressed as ``row_number() = 1``, which Spark turns into a group limit on
    both sides of the shuffle, so a hot key shrinks to one row per map task
    before it moves.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_version(df: DataFrame, keys: Sequence[str], version_col: str,
                   tiebreak: Sequence[str] = ()) -> DataFrame:
    """Current version of each key: the row with the largest ``version_col``.

    Rows equal in key and version are expected to be copies; pass ``tiebreak``
    columns when they may differ. Ordering on the version alone lets Spark
    prune every column the caller does not use from the scan.
    """
    return keep_first(df, keys, [F.col(version_col).desc_nulls_last()] + [F.col(c).asc() for c in tiebreak])
