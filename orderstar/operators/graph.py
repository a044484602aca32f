"""Reachability over a parent relation by iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.session import ensure_checkpoint_dir


def ancestor_paths(edges: DataFrame, child: str, parent: str, max_steps: int | None = None) -> DataFrame:
    """Every (node, ancestor, depth) reachable by following ``child → parent``.

    Breadth-first: each step joins the frontier to the edge table once. A chain
    stops at a missing parent and before revisiting a node already on it, so
    cycles end. The frontier is checkpointed each step to keep the plan short;
    the number of steps is the height of the tallest chain.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    step = edges.select(F.col(child).alias("_c"), F.col(parent).alias("_p")).where(F.col("_p").isNotNull())
    frontier = step.select(F.col("_c").alias("node"), F.col("_p").alias("ancestor"), F.lit(1).alias("depth"),
                           F.array("_c", "_p").alias("chain")).where(F.col("node") != F.col("ancestor"))
    frontier = frontier.checkpoint()
    levels = [frontier.select("node", "ancestor", "depth")]
    depth = 1
    while not frontier.isEmpty() and (max_steps is None or depth < max_steps):
        depth += 1
        nxt = frontier.join(step, frontier["ancestor"] == step["_c"]).where(
            ~F.array_contains("chain", F.col("_p"))).select(
            "node", F.col("_p").alias("ancestor"), F.lit(depth).alias("depth"),
            F.concat("chain", F.array("_p")).alias("chain"))
        frontier = nxt.checkpoint()
        levels.append(frontier.select("node", "ancestor", "depth"))
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out
