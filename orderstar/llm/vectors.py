"""Shared preparation of vector tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, allow_zero: bool = True) -> DataFrame:
    """One row ``(id long, vector array<double>)`` per id with a usable vector.

    Null and empty vectors and vectors with null or non-finite components are left
    out, zero vectors too unless ``allow_zero``; so are rows without an id. Exact
    repeats of a row count once; of different vectors under one id the smallest
    stays.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    good = finite & (F.size("vector") > 0)
    if not allow_zero:
        good = good & F.exists("vector", lambda x: x != 0)
    rows = df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    return rows.where("id is not null and vector is not null").where(good).groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of equal length as one float64 matrix."""
    return np.stack(vectors.to_numpy()).astype(np.float64, copy=False)


def best_of_each_row(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns of the ``k`` largest scores of each row, ties to the smaller id, and their scores.

    ``ids`` must ascend. Entries of ``-inf`` may be among the result if a row has too few others.
    """
    k = min(k, scores.shape[1])
    if k < scores.shape[1]:
        kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        order = np.empty((len(scores), k), dtype=np.int64)
        for i, row in enumerate(scores):
            at = np.flatnonzero(row >= kth[i])
            order[i] = at[np.argsort(-row[at], kind="stable")[:k]]
    else:
        order = np.argsort(-scores, axis=1, kind="stable")
    return order, np.take_along_axis(scores, order, axis=1)


def merge_best(partial: DataFrame, k: int, copies: int = 1) -> DataFrame:
    """Rank the best ``k`` of each query from rows ``(query_id, found array<struct<score, vec_id>>)``.

    Each row holds one search step's best ``k`` at most, so a query gathers a few short arrays. The same hit may come
    from up to ``copies`` steps; copies lie side by side once sorted, so only the first ones are searched for them.
    """
    hits = F.transform(F.flatten(F.collect_list("found")), lambda hit: F.struct(hit["score"], F.bitwise_not(hit["vec_id"]).alias("after")))
    best = F.slice(F.array_distinct(F.slice(F.sort_array(hits, asc=False), 1, int(k * copies))), 1, int(k))
    return (partial.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.bitwise_not("hit.after").alias("vec_id"), "hit.score"))
