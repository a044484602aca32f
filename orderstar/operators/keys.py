"""Dense surrogate keys 1..N in a global sort order, without a one-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.session import ensure_checkpoint_dir

_POSITION_BITS = 33


def assign_dense_keys(df: DataFrame, order: Sequence[Column], key_name: str, start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, …`` in ``order``, the key as the first column.

    The rows are range-partitioned and sorted, then written to the reliable
    checkpoint folder so that the partition contents are fixed (range bounds
    are sampled and could differ between two evaluations). Each row's position
    inside its partition comes from ``monotonically_increasing_id``; a running
    sum over the per-partition counts (one row per partition, so its size is
    bounded by the partition count and it is safe to broadcast) turns positions
    into global keys. ``order`` must be a total order for the keys to be
    reproducible.
    """
    ensure_checkpoint_dir(df.sparkSession)
    columns = df.columns
    fixed = df.sort(*order).checkpoint(eager=True)
    mono = F.monotonically_increasing_id()
    numbered = fixed.select(F.shiftright(mono, _POSITION_BITS).alias("_part"),
                            mono.bitwiseAND((1 << _POSITION_BITS) - 1).alias("_pos"), *columns)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = numbered.join(F.broadcast(offsets), "_part")
    key = (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("bigint").alias(key_name)
    return keyed.select(key, *columns)


def extend_keys(existing: DataFrame, incoming: DataFrame, match: Sequence[str], key_name: str,
                order: Sequence[Column]) -> DataFrame:
    """Keys for ``incoming`` rows that keep every key already in ``existing``.

    Rows whose ``match`` columns already have a key take it; the others are
    numbered after the largest existing key, in ``order``. Returns ``incoming``
    with ``key_name`` as its first column.
    """
    known = existing.select(*match, key_name)
    matched = incoming.join(known, list(match), "inner")
    fresh = incoming.join(known, list(match), "left_anti")
    top = existing.agg(F.max(key_name)).first()[0] or 0
    fresh_keyed = assign_dense_keys(fresh, order, key_name, start=int(top) + 1)
    return matched.select(key_name, *incoming.columns).unionByName(fresh_keyed)
