"""Operators without reference SQL, checked against brute force on small made-up rows."""

import itertools
from decimal import Decimal

from pyspark.sql import functions as F

from orderstar.operators.keys import assign_dense_keys, extend_keys
from orderstar.operators.ranking import global_competition_rank
from orderstar.plans.employees import hierarchy
from orderstar.plans.entities import fuzzy_matches
from orderstar.plans.products import product_pairs


def test_dense_keys_are_1_to_n_in_order(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).cast("string").alias("k")).repartition(7)
    keyed = assign_dense_keys(df, [F.col("k").asc()], "key")
    got = [(r.key, r.k) for r in keyed.orderBy("key").collect()]
    assert [k for k, _ in got] == list(range(1, 1001))
    assert [v for _, v in got] == sorted(v for _, v in got)


def test_extend_keys_keeps_old_keys(spark):
    old = spark.createDataFrame([(1, "b"), (2, "d")], "key bigint, n string")
    new = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "n string")
    got = {r.n: r.key for r in extend_keys(old, new, ["n"], "key", [F.col("n")]).collect()}
    assert got == {"b": 1, "d": 2, "a": 3, "c": 4}


def test_competition_rank(spark):
    vals = [5, 3, 5, 1, 3, 3, 9]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    got = {r.id: r.rk for r in global_competition_rank(df, "v", True, ["id"], "rk").collect()}
    assert got == {i: 1 + sum(1 for w in vals if w > v) for i, v in enumerate(vals)}


def test_hierarchy_paths(spark):
    # made-up reporting lines, with a cycle 7 -> 8 -> 7 and a dangling manager 99
    edges = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 9)]
    df = spark.createDataFrame(edges, "employee_id bigint, reports_to bigint")
    got = sorted(tuple(r) for r in hierarchy(df).collect())
    parent = dict(edges)
    want = []
    for e, _ in edges:
        chain, cur, depth = [e], parent.get(e), 0
        while cur is not None and cur in parent and cur not in chain:
            depth += 1
            want.append((e, cur, depth))
            chain.append(cur)
            cur = parent.get(cur)
    assert got == sorted(want)


def test_product_pairs(spark):
    lines = [("sql", "1", 1), ("sql", "1", 2), ("sql", "1", 3), ("sql", "1", 2), ("sql", "2", 1), ("sql", "2", 2),
             ("access", "1", 2), ("access", "1", 3), ("access", "3", 4)]
    df = spark.createDataFrame(lines, "source string, orderid string, product_id bigint")
    got = [(r.rank, r.product_a, r.product_b, r.orders) for r in product_pairs(df, k=2).collect()]
    sets = {}
    for s, o, p in lines:
        sets.setdefault((s, o), set()).add(p)
    counts = {}
    for items in sets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
    assert got == [(i + 1, a, b, n) for i, ((a, b), n) in enumerate(want)]


def test_fuzzy_matches(spark):
    names = ["s.a. foods", "sa foods", "m?ller gmbh", "muller gmbh", "mu?ler gmbh", "b's", "bs", "other",
             "m?ller", "abc", "?bc"]
    dim = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "customer_key bigint, company_norm string")
    got = sorted((r.key_a, r.key_b, r.rule) for r in fuzzy_matches(dim).collect())

    def squeeze(s):
        return "".join(c for c in s if c.isalnum())

    want = []
    for (i, a), (j, b) in itertools.combinations(enumerate(names, 1), 2):
        if a == b:
            continue
        r1 = squeeze(a) == squeeze(b)
        r2 = len(a) == len(b) and all(x == y or "?" in (x, y) for x, y in zip(a, b))
        if r1 or r2:
            want.append((i, j, "squeezed" if r1 else "lost_accent"))
    assert got == sorted(want)


def test_rfm_scores_match_definition(spark):
    import datetime as dt

    from orderstar.plans.customers import rfm_scores

    rows = [(1, 3, Decimal("10"), dt.datetime(2026, 12, 1)), (2, 1, Decimal("10"), dt.datetime(2025, 1, 1)),
            (3, 3, Decimal("99"), dt.datetime(2026, 12, 1)), (4, 2, Decimal("1"), None),
            (5, 7, Decimal("5"), dt.datetime(2024, 6, 1))]
    df = spark.createDataFrame(rows, "customer_key bigint, total_orders bigint, total_revenue decimal(38,4), "
                                     "last_order timestamp_ntz")
    got = {r.customer_key: r.rfm for r in rfm_scores(df).collect()}
    kept = [r for r in rows if r[3] is not None]
    n = len(kept)
    rec = {r[0]: (dt.date(2027, 1, 1) - r[3].date()).days for r in kept}

    def score(worse):
        return 1 + (5 * (1 + worse - 1)) // n

    want = {}
    for k, f, m, _ in kept:
        rs = score(sum(1 for x in kept if rec[x[0]] > rec[k]))
        fs = score(sum(1 for x in kept if x[1] < f))
        ms = score(sum(1 for x in kept if x[2] < m))
        want[k] = f"{rs}{fs}{ms}"
    assert got == want
