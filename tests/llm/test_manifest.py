"""Manifest proofs against a tree built by hand. All rows are made up for the tests."""

import hashlib

import pytest

from orderstar.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def expected(rows):
    """``rows`` are (id, group, leaf, found)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([r[2] for r in groups[g]]) for g in order}
    top = levels([trees[g][-1][0] for g in order])
    out = []
    for n, group in enumerate(order):
        for i, (key, _, leaf, found) in enumerate(groups[group]):
            siblings = []
            for tree, at in ((trees[group], i), (top, n)):
                for level in tree[:-1]:
                    run, own = level[at // 8 * 8:at // 8 * 8 + 8], at % 8
                    siblings += run[:own] + run[own + 1:]
                    found = digest(*run[:own], found, *run[own + 1:])
                    at //= 8
            out.append((key, leaf, trees[group][-1][0], top[-1][0], digest(*siblings), found, found == top[-1][0]))
    return out


def rows(n, groups, changed=()):
    return [(i, f"g{i % groups}", digest(str(i)), digest(str(i), "x" * (i in changed))) for i in range(n)]


@pytest.mark.parametrize("given", [
    [],
    [(1, "a", digest("1"), digest("1"))],
    [(2, None, digest("2"), digest("3")), (2, None, digest("2"), digest("2")), (None, "é", digest("4"), digest("4")), (5, "", digest("5"), digest("5"))],
    rows(9, 1, {8}),
    rows(64, 1, {0, 63}),
    rows(700, 70, {5, 699}),
])
def test_proofs_equal_a_tree_built_by_hand(spark, given):
    table = spark.createDataFrame([(*r, "kept out") for r in given], "doc_id long, lang string, leaf string, found string, place string")
    key = lambda r: tuple((v is not None, v) for v in r)
    assert sorted(map(tuple, manifest.prove_rows(table).collect()), key=key) == sorted(expected(given), key=key)


def test_many_runs_climb_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(manifest, "RUNS_A_BLOCK", 8)
    given = rows(900, 2, {17, 500})
    table = spark.createDataFrame(given, "doc_id long, lang string, leaf string, found string")
    assert sorted(map(tuple, manifest.prove_rows(table).collect())) == sorted(expected(given))


def test_row_digest_marks_lengths_and_nulls(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string").select(manifest.row_digest("a", "b", "c").alias("d")).first()
    assert row["d"] == digest("2:12", "-", "2:é")
