"""Vectors of several lengths and sizes, very large mixes and sentences that only look like licences. All rows are made up for the tests."""

import numpy as np
import pytest

from orderstar.llm import block_search, curve_search, licences, mixing


def ranked(vectors, asked, k, score):
    out = []
    for q in asked:
        hits = sorted((-score(vectors[q], v), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(hits[:k], 1)]
    return out


def test_every_length_is_searched(spark):
    chance = np.random.default_rng(8)
    vectors = {i: chance.normal(size=3 if i % 10 == 0 else 1 if i == 77 else 5).tolist() for i in range(200)}
    table = spark.createDataFrame(list(vectors.items()), "key long, vector array<double>")
    found = curve_search.nearest_neighbours(table, "key", "vector", "id % 4 = 0", 4, window=50, queries_at_once=16).collect()
    want = {(q, i) for q, _, i, _ in ranked(vectors, range(0, 200, 4), 4, lambda a, b: float(np.dot(a, b)))}
    assert len({(r["query_id"], r["vec_id"]) for r in found} & want) >= 0.9 * len(want)
    assert {r["query_id"] for r in found} == set(range(0, 200, 4))


def test_large_components_are_scored_exactly(spark):
    chance = np.random.default_rng(9)
    vectors = {i: chance.normal(size=3).tolist() for i in range(60)}
    vectors |= {3: [2.0**40 + 1, 1.0, -5.0], 10: [2.0**40, 3.5, 2.0], 11: [-(2.0**30), 0.25, 1.0], 20: [1e12, -1e12, 7.0]}
    table = spark.createDataFrame(list(vectors.items()), "key long, vector array<double>")
    found = block_search.top_inner_products(table, "key", "vector", "id % 10 = 0", 5, rows_at_once=20, queries_at_once=2, block=8)
    whole = lambda v: [int(np.floor(256 * x)) for x in v]
    want = ranked(vectors, range(0, 60, 10), 5, lambda a, b: sum(x * y for x, y in zip(whole(a), whole(b))))
    fits = lambda s: max(min(s, 2**63 - 1), -(2**63))
    assert sorted(map(tuple, found.collect())) == [(q, r, i, fits(s)) for q, r, i, s in want]


@pytest.mark.parametrize("per_shard", [4096, 400_000_000])
def test_shards_are_drawn_at_every_size(per_shard):
    quotas, shards = np.array([5, 3, 2, 0]) * per_shard, 10
    drawn = [mixing.draw_shard(quotas, shards, per_shard, s, 17) for s in range(shards)]
    counts = np.array([here for here, _ in drawn])
    assert (counts >= 0).all() and (counts.sum(axis=1) == per_shard).all() and (counts.sum(axis=0) == quotas).all()
    assert all((before == counts[:s].sum(axis=0)).all() for s, (_, before) in enumerate(drawn))
    off = np.abs(counts[:, 0] - per_shard / 2)
    assert off.any() and off.max() < 5 * np.sqrt(per_shard / 4)


def test_only_whole_sentences_name_a_licence(spark):
    texts = {"This software is not released under the MIT License.": [], "Ask whether it is released under the MIT License.": [],
             "Nobody knows what was released under the MIT License.": [], "This software is released under the MIT License.": ["MIT"],
             "My project\n\nReleased under the MIT License.": ["MIT"], "Copyright 2020 A. Writer. Licensed under CC BY 4.0": ["CC-BY-4.0"]}
    found = licences.scan_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r["text"]: r["licences"] for r in found} == texts
