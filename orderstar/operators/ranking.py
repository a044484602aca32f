"""Global ranks without a one-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.operators.keys import assign_dense_keys


def global_competition_rank(df: DataFrame, value: str, descending: bool, tiebreak: list[str],
                            rank_name: str) -> DataFrame:
    """``1 +`` the number of rows with a strictly better ``value``, over all rows.

    Rows get global positions from ``assign_dense_keys`` (range partitioned,
    no single-partition window); the rank of a value is the first position
    holding it. That minimum is a grouped aggregate, which Spark pre-combines
    per partition, so a value shared by a third of the rows stays cheap.
    """
    order: list[Column] = [F.col(value).desc() if descending else F.col(value).asc()]
    order += [F.col(c).asc() for c in tiebreak]
    positioned = assign_dense_keys(df, order, "_position")
    firsts = positioned.groupBy(value).agg(F.min("_position").cast("int").alias(rank_name))
    return positioned.join(firsts, value).drop("_position")
