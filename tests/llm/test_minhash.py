"""Near copies found by signatures against all pairs. All texts are made up for the tests."""

import random
import re

import pytest

from orderstar.llm import link_groups, minhash

DOCS = "doc_id long, text string, row string, n string"


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def by_all_pairs(rows, words, percent):
    """Component of each row; rows without an id only take part."""
    sets = [shingles(r[1], words) for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in set(root)}
    return [(r[0], len(s), least[root[i]] if s else r[0]) for i, (r, s) in enumerate(zip(rows, sets))]


def near_copies(seed, groups, copies, length=60, changes=3):
    chance = random.Random(seed)
    word = lambda: f"w{chance.randrange(3000)}"
    texts = []
    for _ in range(groups):
        base = [word() for _ in range(length)]
        for _ in range(copies):
            text = list(base)
            for _ in range(chance.randrange(changes + 1)):
                text[chance.randrange(length)] = word()
            texts.append(" ".join(text))
    chance.shuffle(texts)
    return texts


ODD = ["", None, " \t\n", "One", "one", "two words", "TWO\x0bwords", "x " * 30_000, "x " * 20_000 + "y"]


@pytest.mark.parametrize("words, percent", [(2, 80), (5, 80)])
def test_components_equal_all_pairs(spark, words, percent):
    texts = near_copies(1, 12, 8) + near_copies(2, 3, 20, length=25) + ODD
    rows = [(i, t, "kept out", "kept out") for i, t in enumerate(texts)] + [(None, texts[0], "", ""), (None, "alone here", "", ""), (3, texts[3], "", "")]
    found = minhash.remove_near_copies(spark.createDataFrame(rows, DOCS), words=words, percent=percent).collect()
    key = lambda r: tuple((v is not None, v) for v in r)
    assert sorted((tuple(r)[:3] for r in found), key=key) == sorted(by_all_pairs(rows, words, percent), key=key)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_large_groups_are_cut_up(spark, monkeypatch):
    monkeypatch.setattr(minhash, "POSTINGS", 16)
    monkeypatch.setattr(minhash, "SHINGLES", 500)
    rows = [(i, t, "", "") for i, t in enumerate(near_copies(3, 2, 60, changes=6) + near_copies(4, 20, 2))]
    found = minhash.remove_near_copies(spark.createDataFrame(rows, DOCS), words=2).collect()
    assert sorted(tuple(r)[:3] for r in found) == sorted(by_all_pairs(rows, 2, 80))


def test_links_of_a_cell_grow_with_its_members(spark):
    import numpy as np
    import pandas as pd
    rows = pd.DataFrame({"grp": 1, "n": 10, "node": np.arange(300), "root": np.arange(300)})
    links = link_groups.joining_links(rows, lambda _: lambda a, b: np.ones(len(a), bool), 80)
    assert len(links) == 299


def test_empty_table(spark):
    assert minhash.remove_near_copies(spark.createDataFrame([], DOCS)).collect() == []
