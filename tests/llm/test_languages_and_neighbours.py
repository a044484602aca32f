"""Texts without letters, and vectors that several windows find. All rows are made up for the tests."""

import os
from collections import Counter

import numpy as np

from orderstar.llm import curve_search, languages


def test_number_signs_are_not_letters():
    assert [len(languages.letter_cells(t)) for t in ("½ ²", "Ⅷ 12 _", "")] == [0, 0, 0] and len(languages.letter_cells("é"))


def test_no_neighbour_is_listed_twice(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.1", "embeddings.parquet"))
    found = curve_search.nearest_neighbours(table, "vec_id", "embedding", "id % 20 = 0", 20)
    assert found.count() == found.select("query_id", "vec_id").distinct().count() > 0


def test_a_query_merges_a_bounded_number_of_lists(spark, monkeypatch):
    chance = np.random.default_rng(3)
    rows = spark.createDataFrame([(i, [float(x) for x in chance.normal(size=12)]) for i in range(400)], "vec_id long, v array<double>")
    merged = []
    merge = curve_search.merge_best
    monkeypatch.setattr(curve_search, "merge_best", lambda partial, *rest: merged.append(partial) or merge(partial, *rest))
    found = curve_search.nearest_neighbours(rows, "vec_id", "v", "id % 20 = 0", 5, curves=2, window=2)
    assert found.count() == 100 and found.select("query_id", "vec_id").distinct().count() == 100
    lists = Counter(r["query_id"] for r in merged[-1].collect())
    assert len(lists) == 20 and max(lists.values()) <= 2 * 34
