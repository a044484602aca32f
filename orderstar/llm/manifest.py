"""A Merkle manifest of a dataset: one digest per row, joined level by level up to a single root.

The rows of each group are ordered, and every ``FAN`` consecutive digests are joined to their parent's until one is
left, the group's subroot; the subroots are joined to the root in the same way. All levels are kept as rows that name
their parent. A recursive query then climbs from every row to the root: it gathers the siblings along the way and folds
the digest that was found for the row, so that a changed row gives a different root.

A digest is the lower-case hexadecimal SHA-256 of its parts, written one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from orderstar.operators.keys import assign_dense_keys

#: Nodes that share a parent. A power of two, so that levels are found by shifting.
FAN = 8
_BITS = FAN.bit_length() - 1
#: Runs of leaves that climb through one copy of a node; nodes above more are repeated, so no join key grows hot.
RUNS_A_BLOCK = 512


def row_digest(*fields: str | Column) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _height(count: str) -> Column:
    """Levels that ``count`` nodes need above them until one is left."""
    return F.expr(f"size(filter(sequence(0, 20), l -> {count} > shiftleft(1L, {_BITS} * l)))")


def _levels(count: int) -> int:
    """The same for a known number."""
    return (max(count - 1, 0).bit_length() + _BITS - 1) // _BITS


def _name(tree: str, level: int | str, place: str) -> Column:
    return F.expr(f"concat_ws('.', {tree}, {level}, {place})")


def _join_runs(nodes: DataFrame) -> DataFrame:
    """Every run of ``nodes (tree, place, height, digest)`` with its parent's digest and place; written down."""
    runs = nodes.groupBy("tree", "height", F.shiftright("place", _BITS).alias("run")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("nodes"))
    return runs.select("tree", "height", F.col("run").alias("place"), "nodes", F.sha2(F.concat_ws("", "nodes.digest"), 256).alias("digest")).checkpoint()


def _links(runs: DataFrame, level: int) -> DataFrame:
    """One row per node of ``level``: its parent, and the siblings before and after it."""
    at = runs.select("tree", "height", F.col("place").alias("run"), "nodes", F.posexplode("nodes").alias("at", "node"))
    side = lambda start, length: F.concat_ws("", F.slice(F.col("nodes.digest"), start, length))
    return at.select("tree", "height", F.lit(level).alias("level"), F.col("node.place").alias("place"), _name("tree", level, "node.place").alias("node"),
                     _name("tree", level + 1, "run").alias("parent"), side(F.lit(1), F.col("at")).alias("before"),
                     side(F.col("at") + 2, F.lit(FAN)).alias("after"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _build(nodes: DataFrame, level: int, top: int) -> tuple[list[DataFrame], DataFrame]:
    """Join ``nodes`` of ``level`` upwards. Returns the links of all levels and each tree's last node."""
    links, tops = [], [nodes.where(F.col("height") <= level)]
    for level in range(level, top):
        runs = _join_runs(nodes.where(F.col("height") > level))
        links.append(_links(runs, level))
        nodes = runs.select("tree", "place", "height", "digest")
        tops.append(nodes.where(F.col("height") == level + 1))
    return links, _union(tops)


def prove_rows(rows: DataFrame, id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """Build the manifest of ``rows`` and prove every row against its root.

    ``rows`` holds an integer id, a group, ``leaf`` (the row's digest when the manifest is made) and ``found`` (its digest
    now). Groups are ordered by their UTF-8 bytes and rows by id, null first; rows with equal ids are ordered by digest.
    Returns ``id_col, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row, repeated rows included;
    ``proof_sha256`` is the digest of all siblings from the row up to the root. An empty table gives no rows.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(group_col).alias("grp"), F.col(id_col).cast("long").alias("id"), "leaf", "found")
    first_null = lambda c: F.col(c).asc_nulls_first()
    placed = assign_dense_keys(rows, [first_null("grp"), first_null("id"), F.col("leaf"), F.col("found")], "place", start=0)
    groups = placed.groupBy("grp").agg(F.min("place").alias("start"), F.count("*").alias("size"))
    groups = assign_dense_keys(groups, [F.col("start")], "tree", start=0).withColumn("height", _height("size")).checkpoint()
    n_groups, top = groups.agg(F.count("*"), F.max("height")).first()

    known = groups.select(F.col("grp").alias("of"), "start", "tree", "height")
    leaves = (placed.join(known, F.col("grp").eqNullSafe(F.col("of")))
              .select("tree", "height", (F.col("place") - F.col("start")).alias("place"), "id", "leaf", "found"))
    runs = leaves.groupBy("tree", "height", F.shiftright("place", _BITS).alias("place")).agg(
        F.sort_array(F.collect_list(F.struct("place", "id", "leaf", "found"))).alias("leaves"))
    # A group of one row has no level of its own: the leaf is the subroot.
    runs = runs.withColumn("digest", F.when(F.col("height") == 0, F.col("leaves.leaf")[0]).otherwise(F.sha2(F.concat_ws("", "leaves.leaf"), 256))).checkpoint()

    links, subroots = _build(runs.select("tree", "place", "height", "digest"), 1, top or 0)
    subroots = subroots.select("tree", "height", F.col("digest").alias("subroot")).checkpoint()
    over = subroots.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("place"), _height(f"{n_groups}L").alias("height"), F.col("subroot").alias("digest"))
    upper, root = _build(over, 0, _levels(n_groups))
    root = root.first()
    root = root["digest"] if root else None

    # Repeat each node for every block of runs below it.
    blocks = f"shiftright(size - 1, {_BITS}) div {RUNS_A_BLOCK}"
    below = lambda place: f"least(shiftleft({place}, {_BITS} * (level - 1)) div {RUNS_A_BLOCK}, {blocks})"
    sizes = groups.select("tree", "size", "height")
    columns = ["tree", "block", "node", "parent", "before", "after"]
    parts = [part.join(sizes.drop("height"), "tree").withColumn("last", F.expr(f"least((shiftleft(place + 1, {_BITS} * (level - 1)) - 1) div {RUNS_A_BLOCK}, {blocks})"))
             .withColumn("block", F.explode(F.sequence(F.expr(below("place")), F.col("last")))).select(columns) for part in links]
    for level, part in enumerate(upper):
        of = sizes.select(F.col("tree").alias("of"), "size", F.col("height").alias("top"), F.shiftright("tree", _BITS * level).alias("place"))
        name = _name("of", "top", "0") if level == 0 else F.col("node")
        parts.append(part.join(of, "place").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(blocks))))
                     .select(F.col("of").alias("tree"), "block", name.alias("node"), "parent", "before", "after"))
    nodes = _union(parts).checkpoint() if parts else spark.createDataFrame([], "tree long, block long, node string, parent string, before string, after string")

    # The climb carries digests as bytes, half the size of their text.
    digest = lambda parts: f"unhex(sha2(lower(hex({parts})), 256))"
    others = "array_join(slice(leaves.leaf, 1, i), '') || {} || array_join(slice(leaves.leaf, i + 2, %d), '')" % FAN
    start = runs.selectExpr(
        "tree", f"place div {RUNS_A_BLOCK} as block", "concat_ws('.', tree, least(height, 1), place) as node", "X'' as above",
        f"""transform(leaves, (x, i) -> struct(x.id, unhex(x.leaf) as leaf,
                unhex(if(height = 0, x.found, sha2({others.format("x.found")}, 256))) as folded)) as leaves""")
    climbed = spark.sql(f"""
        WITH RECURSIVE climb(tree, block, node, above, leaves) AS (
            SELECT tree, block, node, above, leaves FROM {{start}}
            UNION ALL
            SELECT c.tree, c.block, n.parent, c.above || n.before || n.after,
                   transform(c.leaves, x -> struct(x.id, x.leaf, {digest("n.before || x.folded || n.after")} AS folded))
            FROM climb c JOIN {{nodes}} n ON c.node = n.node AND c.tree = n.tree AND c.block = n.block)
        SELECT * FROM climb LIMIT ALL""", start=start, nodes=nodes.withColumns({"before": F.unhex("before"), "after": F.unhex("after")}))
    top_name = f"-1.{_levels(n_groups)}.0" if n_groups > 1 else f"0.{top or 0}.0"
    proofs = (climbed.where(F.col("node") == top_name).join(subroots.select("tree", "subroot"), "tree")
              .withColumn("leaves", F.expr("transform(leaves, x -> struct(x.id, lower(hex(x.leaf)) as leaf, lower(hex(x.folded)) as folded))"))
              .select("subroot", F.lower(F.hex("above")).alias("above"), "leaves", F.posexplode("leaves").alias("i", "row")))
    return proofs.select(
        F.col("row.id").alias(id_col), "row.leaf", "subroot", F.lit(root).alias("root"),
        F.sha2(F.concat(F.expr(others.format("''")), "above"), 256).alias("proof_sha256"),
        F.col("row.folded").alias("folded_root"), (F.col("row.folded") == F.lit(root)).alias("verified"))
