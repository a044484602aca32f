"""Exact top-k search that scores blocks of documents and skips the rest.

Vectors are cut into blocks of ascending ids. A block keeps the largest and smallest
value of every component, which bound any query's score in it. A query visits the
blocks in the order of their bounds, scores all rows of a block at once, and stops
when the next bound is below its kth best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from orderstar.llm.vectors import best_of_each_row, matrix, merge_best, usable_vectors

FOUND = "query_id long, found array<struct<score: decimal(38,0), vec_id: long>>"
#: Two vectors shorter than this have a product that doubles hold exactly, with all its partial sums.
SHORT = 2.0**26
WIDEST = 10**38 - 1


def search_blocks(queries: np.ndarray, own: np.ndarray, table: np.ndarray, ids: np.ndarray, k: int,
                  block: int) -> Iterator[tuple[int, list]]:
    """Best ``k`` rows of ``table`` for each query; ``ids`` ascend and name the rows."""
    starts = range(0, len(ids), block)
    highest = np.stack([table[s:s + block].max(axis=0) for s in starts])
    lowest = np.stack([table[s:s + block].min(axis=0) for s in starts])
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    none = np.full((len(queries), k), -np.inf)
    scores, found = none, np.zeros(none.shape, dtype=np.int64)
    for step in range(len(starts)):
        turn = order[:, step]
        live = bounds[np.arange(len(queries)), turn] >= scores[:, -1]
        if not live.any():
            break
        for b in np.unique(turn[live]):  # queries whose turn it is share one product
            who = np.flatnonzero(live & (turn == b))
            there = ids[b * block:(b + 1) * block]
            new = queries[who] @ table[b * block:(b + 1) * block].T
            new[own[who][:, None] == there[None, :]] = -np.inf
            at, best = best_of_each_row(new, there, k)
            both, named = np.hstack([scores[who], best]), np.hstack([found[who], there[at]])
            rank = np.lexsort((named, -both), axis=1)[:, :k]
            scores[who] = np.take_along_axis(both, rank, axis=1)
            found[who] = np.take_along_axis(named, rank, axis=1)
    for query, best, named in zip(own, scores, found):
        yield query, [(int(s), int(v)) for s, v in zip(best, named) if s > -np.inf]


def _whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component as Python integers, exact at any size."""
    return np.array([[int(x) * scale if abs(x) >= 2.0**53 else int(np.floor(x * scale)) for x in row] for row in vectors], dtype=object)


def search_large(queries: np.ndarray, own: np.ndarray, table: np.ndarray, ids: np.ndarray, k: int, block: int,
                 scale: int) -> Iterator[tuple[int, list]]:
    """Like ``search_blocks`` for unscaled vectors whose products pass the range of exact doubles."""
    for start in range(0, len(own), block):
        asked, best = _whole(queries[start:start + block], scale), [[] for _ in own[start:start + block]]
        for s in range(0, len(ids), block):
            scores = asked @ _whole(table[s:s + block], scale).T
            for i, query in enumerate(own[start:start + block]):
                new = [(score, v) for score, v in zip(scores[i], ids[s:s + block].tolist()) if v != query]
                best[i] = sorted(best[i] + new, key=lambda hit: (-hit[0], hit[1]))[:k]
        yield from zip(own[start:start + block].tolist(), best)


def search_cell(asking: pd.DataFrame, held: pd.DataFrame, k: int, block: int, scale: int) -> Iterator[tuple[int, list]]:
    """Best ``k`` vectors of ``held`` for each of ``asking``; a query may come twice, with short and with long vectors."""
    held = held.sort_values("id")
    queries, own = matrix(asking["vector"]), asking["id"].to_numpy()
    table, ids = matrix(held["vector"]), held["id"].to_numpy()
    with np.errstate(over="ignore"):
        whole, there = np.floor(queries * scale), np.floor(table * scale)
        long_query, long_row = np.linalg.norm(whole, axis=1) >= SHORT, np.linalg.norm(there, axis=1) >= SHORT
    if not long_query.all() and not long_row.all():
        yield from search_blocks(whole[~long_query], own[~long_query], there[~long_row], ids[~long_row], k, block)
    if long_row.any():
        yield from search_large(queries[~long_query], own[~long_query], table[long_row], ids[long_row], k, block, scale)
    yield from search_large(queries[long_query], own[long_query], table, ids, k, block, scale)


def top_inner_products(df: DataFrame, id_col: str, vector_col: str, query_filter: str, k: int = 5, *, scale: int = 256,
                       block: int = 64, rows_at_once: int = 8192, queries_at_once: int = 1024) -> DataFrame:
    """The exact ``k`` largest integer inner products for each query.

    Every component x becomes floor(scale * x). ``query_filter`` is an SQL condition on
    ``id``; candidates are all vectors of the query's length but its own id. Returns
    ``query_id, rank, vec_id, score``, ties to the smaller id. Vectors that are null or
    hold null or non-finite components take no part; see ``usable_vectors`` for repeated
    ids. Products of large components are summed as Python integers, so scores are exact
    and rank exactly up to 38 digits; one that a long can't hold is returned as the nearest
    long. An empty table gives no rows.

    Spark deals out a grid: each cell searches one range of ids for one part of the
    queries, so neither grows with the table.
    """
    rows = usable_vectors(df, id_col, vector_col).withColumn("width", F.size("vector"))
    size = rows.agg(F.count("*").alias("n"), F.count(F.expr(f"case when {query_filter} then 1 end")).alias("asked")).first()
    if not size["asked"]:
        return df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    ranges, parts = -(-size["n"] // rows_at_once), -(-size["asked"] // queries_at_once)
    cell = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    there = rows.withColumn("range", place(ranges)).withColumn("part", cell(parts))
    asked = rows.where(query_filter).withColumn("part", place(parts)).withColumn("range", cell(ranges))

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = search_cell(asking, held, k, block, scale) if len(asking) and len(held) else []
        rows = [(query, [(Decimal(min(max(s, -WIDEST), WIDEST)), v) for s, v in best]) for query, best in found]
        return pd.DataFrame(rows, columns=["query_id", "found"])

    keys = ("width", "range", "part")
    best = merge_best(asked.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInPandas(search, FOUND), k)
    return best.withColumn("score", F.expr("cast(greatest(least(score, 9223372036854775807), -9223372036854775808) as long)"))
