"""Links among the members of groups that may be very large, found without listing pairs.

Tasks compare the members of a cell and return only links that join two components, so what leaves a task grows with the
number of members, not of pairs. A group beyond the size of a cell is cut up, and each part gets one common member, which
ties a group of near copies together. Only members that are still apart from it then meet the whole group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from orderstar.llm.components import connected

#: Tells for two lists of row positions which pairs are similar.
Similar = Callable[[np.ndarray, np.ndarray], np.ndarray]


def joining_links(rows: pd.DataFrame, prepare: Callable[[pd.DataFrame], Similar], percent: int) -> pd.DataFrame:
    """Links ``a, b`` that join the roots of similar rows of equal ``grp``, each to the least of its component.

    ``n`` holds set sizes; sets whose sizes differ by more than ``percent`` allows are never similar. ``root`` names what
    is joined already. Rows are compared with the next one of their group, the one after and so on, ordered by size.
    """
    rows = rows.sort_values(["grp", "n"], kind="stable", ignore_index=True)
    similar = prepare(rows)
    group, n = rows["grp"].to_numpy(), rows["n"].to_numpy()
    roots, own = np.unique(rows["root"].to_numpy(), return_inverse=True)
    up = np.arange(own.max() + 1) if len(own) else own
    heads = np.flatnonzero(np.append(True, np.diff(group) != 0))
    which = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(group))))

    def top(x: int) -> int:
        while up[x] != x:
            x = up[x]
        return x

    here, step = np.arange(len(rows)), 0
    while len(here):
        if step & (step - 1) == 0:  # now and then, groups that have become one component are dropped
            label = up[own]
            still = np.minimum.reduceat(label, heads) != np.maximum.reduceat(label, heads)
            here = here[still[which[here]]]
        step += 1
        here = here[here + step < len(rows)]
        here = here[(group[here] == group[here + step]) & (100 * n[here] >= percent * n[here + step])]
        apart = here[up[own[here]] != up[own[here + step]]]
        if len(apart):
            for i in apart[similar(apart, apart + step)].tolist():
                a, b = top(own[i]), top(own[i + step])
                up[max(a, b)] = min(a, b)
            while (up != up[up]).any():
                up = up[up]
    moved = np.flatnonzero(up != np.arange(len(up)))
    return pd.DataFrame({"a": roots[up[moved]], "b": roots[moved]})


def link_groups(members: DataFrame, prepare: Callable[[pd.DataFrame], Similar], percent: int, most: int, cells: int) -> DataFrame:
    """Links ``a, b`` that join all similar members of each group, whatever its size.

    ``members`` has ``grp`` (long), ``node`` (long), ``n``, ``size`` (the group's size or more, in any unit) and what
    ``prepare`` needs. Groups of up to ``most`` share ``cells`` cells; larger ones have cells of their own.
    """
    data = [c for c in members.columns if c != "size"]
    compare = lambda rows: joining_links(rows, prepare, percent)
    run = lambda rows: rows.groupBy("cell").applyInPandas(compare, "a long, b long")
    parts = F.ceil(F.col("size") / most)
    small = members.where(F.col("size") <= most).select(F.pmod(F.xxhash64("grp"), F.lit(cells)).alias("cell"), *data, F.col("node").alias("root"))
    large = members.where(F.col("size") > most)
    if large.isEmpty():
        return run(small)

    own = lambda *parts: F.xxhash64("grp", *parts).alias("cell")
    common = large.groupBy("grp").agg(F.min_by(F.struct(*[c for c in members.columns if c != "grp"]), "node").alias("m")).select("grp", "m.*").checkpoint()
    cut = large.withColumn("part", F.pmod(F.xxhash64("node"), parts)).union(
        common.select(*members.columns).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))))
    links = run(small.union(cut.select(own("part"), *data, F.col("node").alias("root")))).checkpoint()

    roots = connected(links)
    rooted = large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = common.select("grp", "node").join(roots, "node", "left").select("grp", F.coalesce("root", "node").alias("main"))
    rooted = rooted.join(main, "grp").checkpoint()
    share = rooted.groupBy("grp").agg(F.avg((F.col("root") != F.col("main")).cast("double")).alias("share")).where("share > 0")
    rooted = rooted.join(share, "grp")
    across = F.ceil(F.col("size") * F.col("share") / most)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    left = rooted.where("root != main").withColumn("i", F.pmod(F.xxhash64("node"), across)).withColumn("j", every(parts))
    right = rooted.withColumn("j", F.pmod(F.xxhash64("node"), parts)).withColumn("i", every(across))
    return links.union(run(left.unionByName(right).select(own("i", "j"), *data, "root")))
