"""Approximate nearest neighbours along shifted space-filling curves.

Every curve orders all vectors by the Hilbert key of a random projection, moved by
a random shift. Spark range-partitions each order into windows. A query scores the
vectors of its own window and of its neighbours on both sides, and the best of all
curves merge. How many neighbouring windows a query reads is measured, not guessed:
for a bounded sample of queries the true neighbours are found by brute force, and
the reach covers the wanted share of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from orderstar.llm.vectors import best_of_each_row, matrix, merge_best, usable_vectors
from orderstar.session import ensure_checkpoint_dir

#: Windows of one curve at most. They grow with the table, so that a query is sent to, and merges, a bounded number of them.
CURVE_WINDOWS = 32

FOUND = "query_id long, found array<struct<score: double, vec_id: long>>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of grid cells (n x dims, each below 2**bits) on the Hilbert curve."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(len(axes)):
            hit = (axes[i] & level) > 0
            swap = np.where(hit, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = axes[0] ^ np.where(hit, low, swap)
            if i:
                axes[i] = axes[i] ^ swap
        level >>= 1
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn, level = np.zeros(len(cells), dtype=np.int64), 1 << (bits - 1)
    while level > 1:
        turn ^= np.where(axes[-1] & level, level - 1, 0)
        level >>= 1
    key = np.zeros(len(cells), dtype=np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            key = (key << 1) | (((axis ^ turn) >> bit) & 1)
    return key


def curve_keys(vectors: np.ndarray, extra: np.ndarray, longest: float, curve: int, dims: int, bits: int) -> np.ndarray:
    """Keys of vectors on one curve; ``extra`` is the coordinate that gives all of them the same length."""
    width = vectors.shape[1] + 1
    chance = np.random.default_rng([7, curve])
    base, _ = np.linalg.qr(chance.normal(size=(width, min(dims, width))))
    flat = (np.column_stack([vectors, extra]) / longest) @ base * np.sqrt(width)
    shift = chance.uniform(0, 1, size=flat.shape[1])
    cells = np.clip((flat + 3 + shift) / 7 * (1 << bits), 0, (1 << bits) - 1)
    return hilbert_keys(cells, bits)


def _by_length(rows: pd.DataFrame) -> dict[int, pd.DataFrame]:
    return dict(list(rows.groupby(rows["vector"].map(len))))


def _score_group(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> Iterator[tuple[int, list]]:
    """Best ``k`` rows for each query among those of its length."""
    there = _by_length(rows)
    for length, asking in _by_length(queries).items():
        if length in there:
            yield from _score_equal(asking, there[length], k)


def _score_equal(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> Iterator[tuple[int, list]]:
    rows = rows.sort_values("id")
    ids, table = rows["id"].to_numpy(), matrix(rows["vector"])
    step = max(1, min(512, 4_000_000 // len(rows)))
    for start in range(0, len(queries), step):
        part = queries.iloc[start:start + step]
        own = part["id"].to_numpy()
        asked = matrix(part["vector"])
        scores = asked @ table.T
        scores[own[:, None] == ids[None, :]] = -np.inf
        order, best = best_of_each_row(scores, ids, k)
        # Products of matrices round by their shape; summed up one by one, a pair has the same score in every window.
        exact = np.where(best > -np.inf, (table[order] * asked[:, None, :]).sum(axis=2), -np.inf)
        for query, at, score in zip(own, order, exact):
            yield query, [(float(s), int(v)) for s, v in zip(score, ids[at]) if s > -np.inf]


def nearest_neighbours(df: DataFrame, id_col: str, vector_col: str, query_filter: str, k: int = 20, *, curves: int = 4,
                       dims: int = 8, bits: int = 5, window: int = 2048, recall: float = 0.95,
                       sample: int = 128, queries_at_once: int = 8192) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by largest inner product.

    ``query_filter`` is an SQL condition on the column ``id`` that picks the queries; every
    other vector is a candidate, never the query's own id. Returns ``query_id, rank, vec_id,
    score``, nearest first, ties to the smaller id; scores are exact. ``window`` is the
    target number of vectors in a window, more in tables of over ``CURVE_WINDOWS`` windows. ``sample`` bounds the queries whose true
    neighbours set the reach so that a share of ``recall`` of them is within it. A task gets
    about ``queries_at_once`` queries; more are dealt over tasks that search the same window.

    Null, zero and non-finite vectors take no part. Candidates have the query's length; each
    length lies on a stretch of its own along the curves. Of many equal vectors only the ``k + 1`` smallest ids can be among
    anyone's nearest, so only those are filed as candidates. An empty table gives no rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    rows = usable_vectors(df, id_col, vector_col, allow_zero=False).checkpoint()
    size = rows.agg(F.count("*").alias("n"), F.count(F.expr(f"case when {query_filter} then 1 end")).alias("asked"),
                    F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("square")).first()
    if not size["asked"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    count, longest = size["n"], float(np.sqrt(size["square"])) or 1.0

    # First within salted parts, then over the parts: no task sorts all copies of a frequent vector.
    same = "row_number() over (partition by vector{} order by id)"
    candidates = (rows.withColumn("nth", F.expr(same.format(", pmod(xxhash64(id), 64)"))).where(F.col("nth") <= k + 1)
                  .withColumn("nth", F.expr(same.format(""))).where(F.col("nth") <= k + 1).drop("nth"))
    queries = rows.where(query_filter)

    def add_keys(parts: Iterator[pd.DataFrame], is_query: bool) -> Iterator[pd.DataFrame]:
        for batch in parts:
            for length, part in _by_length(batch).items():
                table = matrix(part["vector"])
                norm = np.linalg.norm(table, axis=1)
                place = table / norm[:, None] * longest if is_query else table
                extra = np.zeros(len(part)) if is_query else np.sqrt(np.maximum(longest**2 - norm**2, 0))
                for curve in range(curves):
                    yield part.assign(is_query=is_query, length=length, curve=curve,
                                      key=curve_keys(place, extra, longest, curve, dims, bits))

    schema = "id long, vector array<double>, is_query boolean, length int, curve int, key long"
    keyed = (candidates.mapInPandas(lambda parts: add_keys(parts, False), schema)
             .union(queries.mapInPandas(lambda parts: add_keys(parts, True), schema)))
    windows = max(1, round(min(count / window, CURVE_WINDOWS) * curves))
    filed = (keyed.repartitionByRange(windows, "length", "curve", "key", F.xxhash64("id"))
             .withColumn("window", F.spark_partition_id()).checkpoint())

    asked = queries.orderBy(F.xxhash64("id")).limit(sample).collect()
    tried = pd.DataFrame({"id": [r["id"] for r in asked], "vector": [np.array(r["vector"]) for r in asked]})

    def true_best(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                yield pd.DataFrame(_score_group(tried, part, k), columns=["query_id", "found"])

    truth = merge_best(candidates.mapInPandas(true_best, FOUND), k)
    places = filed.select("id", "curve", "window", "is_query")
    apart = (truth.join(places.where("is_query").select(F.col("id").alias("query_id"), "curve", F.col("window").alias("own")), "query_id")
             .join(places.where("not is_query").withColumnRenamed("id", "vec_id"), ["vec_id", "curve"])
             .groupBy("query_id", "vec_id").agg(F.min(F.abs(F.col("own") - F.col("window"))).alias("apart")))
    reach = apart.agg(F.percentile("apart", F.lit(recall))).first()[0]
    reach = int(np.ceil(reach or 0))

    parts = -(-size["asked"] * curves * min(2 * reach + 1, windows) // (windows * queries_at_once))
    spread = (filed.where("is_query").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
              .withColumn("window", F.explode(F.sequence(F.col("window") - reach, F.col("window") + reach))))
    searched = filed.where("not is_query").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(asking: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = _score_group(asking, there, k) if len(asking) and len(there) else []
        return pd.DataFrame(found, columns=["query_id", "found"])

    partial = (spread.groupBy("curve", "window", "part").cogroup(searched.groupBy("curve", "window", "part"))
               .applyInPandas(search, FOUND))
    return merge_best(partial, k, curves)
