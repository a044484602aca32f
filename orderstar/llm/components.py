"""Connected components of a link table that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node of ``links (a long, b long)``; ``root`` is its component's smallest node.

    Each step hangs every node's larger neighbours, then its smaller ones, on the smallest neighbour
    (large-star, small-star). Minimum and join instead of neighbour lists keep nodes with very many links
    harmless. Nodes without links aren't returned.
    """
    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        """``edges`` hold u > v; each neighbour moves to the smallest of its centre's neighbours."""
        around = edges.union(edges.select(F.col("v"), F.col("u"))).toDF("u", "v") if larger else edges
        least = around.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
        moved = around.join(least, "u")
        if larger:
            moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        else:
            moved = moved.select(F.col("v").alias("u"), F.col("least").alias("v")).union(least.select("u", F.col("least").alias("v")))
        return moved.where("u != v").distinct()

    state = lambda e: tuple(e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    before = state(edges)
    while before[0]:
        edges = hang(hang(edges, True), False).checkpoint()
        now = state(edges)
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.union(stars.select("root", "root").distinct())


def with_components(rows: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id of the component of each row's set; null where ``sets`` doesn't have it.

    ``rows`` has ``set_id``; ``sets`` has ``set_id``, its smallest id ``least`` and its number of rows ``copies``; ``links``
    ``a, b`` join sets. At most a thousand sets can have over a thousandth of all rows; those are looked up where the rows
    are, so that no task gets all copies of a text.
    """
    named = (sets.select("set_id", "least", "copies").join(connected(links), F.col("set_id") == F.col("node"), "left")
             .select("set_id", "least", "copies", F.coalesce("root", "set_id").alias("root")))
    named = named.join(named.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("set_id", "copies", "component_id").checkpoint()
    often = F.col("copies") * 1000 > (named.agg(F.sum("copies")).first()[0] or 0)
    common, others = F.broadcast(named.where(often).drop("copies")), named.where(~often).drop("copies")
    return rows.join(common, "set_id").unionByName(rows.join(common, "set_id", "left_anti").join(others, "set_id", "left"))
