"""Mined phrases against counts of all phrases. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from orderstar.llm import phrases

DOCS = "text string, lang string, a string, id string"


def by_counting(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for n in range(1, 5):
                counts[lang].update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                  if 100 * a >= 80 * count[q := p[i:i + n]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, text.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def texts(seed, n):
    chance = random.Random(seed)
    words = ["New", "new", "york", "é", "日本", "of", "the", "state", "in", "a-b", *(f"w{i}" for i in range(20))]
    for i in range(n):
        parts = chance.choices([*words, "New York City hall", "state of the art"], k=chance.randrange(1, 60))
        yield "".join(p + chance.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "!? "]) for p in parts)


def mined(spark, rows, **options):
    return sorted(tuple(r) for r in phrases.mine_phrases(spark.createDataFrame(rows, DOCS), **options).collect())


def test_phrases_equal_full_counts(spark):
    rows = [(t, ("aa", "bb", None, "und")[i % 4], "kept out", "kept out") for i, t in enumerate(texts(1, 600))]
    rows += [(None, "aa", "", ""), ("", "cc", "", ""), ("x " * 50_000, "bb", "", ""), ("same again " * 40, "", "", "")] + rows[:5]
    for options in ({"least": 30, "top": 2000}, {"least": 5, "top": 12}):
        assert mined(spark, rows, **options) == by_counting(rows, **options)


def test_common_words_are_merged_in_slices_and_parts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PART_WORDS", 500)
    rows = [(t, "aa", "", "") for t in texts(2, 300)]
    assert mined(spark, rows, least=10) == by_counting(rows, 10, 2000)


def test_rare_pairs_are_left_out_before_phrases_are_counted(spark):
    chance = random.Random(3)
    rows = [(" ".join(["new york", *(f"w{chance.randrange(60)}" for _ in range(60))]), 1, "aa") for _ in range(100)]
    docs = spark.createDataFrame(rows, "text string, seed long, lang string")
    words = phrases.with_ids(phrases.count_words(docs))
    assert words.where("a >= 30").count() == 62
    likely = phrases.likely_pairs(docs, phrases.bit_map(words), 30, 3)
    assert likely.count() == 1 and phrases.stripes(docs, phrases.bit_map(likely), 30, 3).count() == 1


def test_empty_tables(spark):
    assert mined(spark, []) == [] and mined(spark, [("too rare", "aa", "", "")]) == []
