"""Phrases of two to four words that occur together more often than apart, mined per language.

Counts are kept as stripes: each prefix of one to three words has a counter of the words that follow it. Each part of the
corpus counts its own stripes, and stripes of one prefix are merged word by word.

A phrase can't occur more often than the phrases inside it. So phrases are only counted where all pairs of words inside may
be frequent. That is found beforehand from short checksums of the pairs, which take a fraction of the space of the pairs
themselves, and told by a bit map of fixed size. A wrong bit costs work, never a count. Words are told apart by 64-bit
hashes, one set for each language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderstar.llm.words import BYTE_VALUE, IS_WORD, mix, text_batches, text_bytes
from orderstar.session import ensure_checkpoint_dir

LONGEST = 4
U64 = np.uint64
FILTER_BITS = 1 << 26
PART_WORDS = 1_000_000
#: Bytes of text that are looked at together.
PART_BYTES = 1_500_000
#: A prefix sends the words that follow it to this many places, so that a very common one is merged by several tasks.
SLICES = 4
#: Bytes of text whose phrases are merged together.
BUCKET_BYTES = 16_000_000

_BREAKS = [*b".,;:!?", *range(0x0A, 0x0E)]
IS_BREAK = np.zeros(256, dtype=bool)
IS_BREAK[_BREAKS] = True
IN_PHRASE = IS_WORD & ~IS_BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """Words of many texts in order: their hashes, places in ``data``, and how many of the words from here on are in one piece."""

    def __init__(self, texts: pa.Array, seeds: np.ndarray):
        self.data, bounds = text_bytes(texts)
        inside = IN_PHRASE[self.data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        heads = bounds[:-1][bounds[:-1] < len(self.data)]
        first[heads] = inside[heads]
        self.starts = np.flatnonzero(first)
        self.text = np.searchsorted(bounds, self.starts, side="right") - 1
        if not len(self.starts):
            self.lengths, self.ids, self.left = self.starts, np.empty(0, U64), self.starts
            return
        letters = np.flatnonzero(inside)
        word = np.cumsum(first[letters]) - 1
        place = letters - self.starts[word]
        self.lengths = np.bincount(word)
        weight = mix(np.arange(int(place.max()) + 1, dtype=U64)) | U64(1)
        sums = np.add.reduceat(_VALUE[self.data[letters]] * weight[place], np.cumsum(self.lengths) - self.lengths)
        self.ids = np.maximum(mix(mix(sums) ^ seeds[self.text]), U64(1))
        piece = np.cumsum(IS_BREAK[self.data])[self.starts] + self.text
        ends = np.append(np.flatnonzero(np.diff(piece)), len(piece) - 1)
        self.left = ends[np.searchsorted(ends, np.arange(len(piece)))] - np.arange(len(piece)) + 1

    def spelled(self, at: np.ndarray) -> pa.Array:
        """The words at these places, A-Z lower-cased."""
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        letters = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(self.starts[at] - ends + lengths, lengths)
        offsets = np.append(0, ends).astype("<i4")
        return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[self.data[letters]])])


_VALUE = np.where(IN_PHRASE, BYTE_VALUE, U64(0))


def _extend(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash of each phrase followed by a word."""
    return mix(phrases * U64(3) + words)


def _words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for whole in batches:
        for batch in text_batches(whole, 0, PART_BYTES):
            yield batch, Words(batch.column(0), batch.column(1).to_numpy().view(U64))


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, seed, text, a``: how often each word occurs in each language."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _words(batches):
            _, at, times = np.unique(words.ids, return_index=True, return_counts=True)
            of = pa.array(words.text[at])
            yield pa.RecordBatch.from_arrays([batch.column(2).take(of), batch.column(1).take(of), words.spelled(at), pa.array(times)],
                                             names=["lang", "seed", "text", "a"])

    return docs.mapInArrow(count, "lang string, seed long, text string, a long").groupBy("lang", "seed", "text").agg(F.sum("a").alias("a"))


def with_ids(words: DataFrame) -> DataFrame:
    """Add the hash ``id`` that stands for each word in phrases."""
    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _words(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.ids.view("<i8"))], names=[*batch.schema.names, "id"])

    return words.select("text", "seed", "lang", "a").mapInArrow(name, "text string, seed long, lang string, a long, id long")


def bit_map(ids: DataFrame) -> np.ndarray:
    """Bit map of the column ``id``; eight megabytes, however many there are."""
    place = F.pmod("id", F.lit(FILTER_BITS)) + 1
    rows = ids.groupBy(F.bitmap_bucket_number(place).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    found = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in rows:
        found[(row["n"] - 1) * len(row["bits"]):row["n"] * len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return found


def _marked(likely: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids the bit map holds."""
    place = ids % U64(FILTER_BITS)
    return ((likely[place >> U64(3)] >> (place & U64(7)).astype(np.uint8)) & 1).astype(bool)


def _checksum(pairs: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each pair of words and 24 bits more."""
    return (pairs % U64(buckets) << U64(24)) | (pairs >> U64(40))


def _merge(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sort by all columns but the last, which is added up for equal rows."""
    *keys, times = columns
    if not len(times):
        return columns
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    keys = [k[order] for k in keys]
    first = np.flatnonzero(np.append(True, np.any([np.diff(k) != 0 for k in keys], axis=0)))
    return *(k[first] for k in keys), np.add.reduceat(times[order], first)


def likely_pairs(docs: DataFrame, likely: np.ndarray, least: int, buckets: int) -> DataFrame:
    """Checksums ``id`` of all pairs of words that occur ``least`` times or more, and of few others.

    ``likely`` is the bit map of frequent words.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        n = 0

        def flush() -> pa.RecordBatch:
            sums, times = _merge(*map(np.concatenate, zip(*held)))
            some, start = np.unique(sums >> U64(24), return_index=True)
            columns = (sums.astype("<u2"), (sums >> U64(16)).astype("u1"), times.astype("<u4"))
            rows = [[c[a:b].tobytes() for a, b in zip(start, [*start[1:], len(sums)])] for c in columns]
            return pa.RecordBatch.from_arrays([pa.array(some.astype(np.int64)), *(pa.array(r, pa.binary()) for r in rows)], names=["bucket", "low", "high", "times"])

        for _, words in _words(batches):
            good = _marked(likely, words.ids)
            at = np.flatnonzero(good[:-1] & good[1:] & (words.left[:-1] > 1))
            if len(at):
                held.append(_merge(_checksum(_extend(words.ids[at], words.ids[at + 1]), buckets), np.ones(len(at), np.int64)))
            n += len(good)
            if n >= PART_WORDS and held:
                yield flush()
                held, n = [], 0
        if held:
            yield flush()

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        low, high, times = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("low", "<u2"), ("high", "u1"), ("times", "<u4")))
        sums, times = _merge(low | high.astype("<u4") << 16, times.astype(np.int64))
        return pd.DataFrame({"id": sums[times >= least].astype(np.int64) | int(rows["bucket"].iloc[0]) << 24})

    return docs.mapInArrow(count, "bucket long, low binary, high binary, times binary").groupBy("bucket").applyInPandas(total, "id long")


def stripes(docs: DataFrame, likely: np.ndarray, least: int, buckets: int) -> DataFrame:
    """Phrases of two to ``LONGEST`` words that occur ``least`` times or more: ``prefix, word, id, a``.

    ``likely`` is the bit map of the checksums of frequent pairs. ``prefix`` stands for all words but the last.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        n = 0

        def flush() -> pa.RecordBatch:
            prefix, word, times = _merge(*map(np.concatenate, zip(*held)))
            bucket = (mix(prefix + word % U64(SLICES)) % U64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            prefix, word, times = prefix[order], word[order], times[order].astype("<u4")
            some, start = np.unique(bucket[order], return_index=True)
            rows = []
            for a, b in zip(start.tolist(), [*start[1:].tolist(), len(prefix)]):
                head = np.flatnonzero(np.append(True, np.diff(prefix[a:b]) != 0))
                table, which = np.unique(word[a:b], return_inverse=True)
                which = which.astype("<u2" if len(table) <= 1 << 16 else "<u4")
                rows.append((prefix[a:b][head].tobytes(), np.diff(np.append(head, b - a)).astype("<u4").tobytes(),
                             table.tobytes(), which.tobytes(), times[a:b].tobytes()))
            return pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), *(pa.array(c, pa.binary()) for c in zip(*rows))],
                                              names=["bucket", "prefixes", "sizes", "table", "words", "times"])

        for _, words in _words(batches):
            ids = words.ids
            good = _marked(likely, _checksum(_extend(ids[:-1], ids[1:]), buckets)) & (words.left[:-1] > 1)
            at = np.flatnonzero(good)
            prefix = ids[at]
            for length in range(1, LONGEST):
                if len(at):
                    held.append(_merge(prefix, ids[at + length], np.ones(len(at), np.int64)))
                longer = at + length < len(good)
                longer[longer] = good[at[longer] + length]
                at, prefix = at[longer], _extend(prefix[longer], ids[at[longer] + length])
            n += len(ids)
            if n >= PART_WORDS and held:
                yield flush()
                held, n = [], 0
        if held:
            yield flush()

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = [np.frombuffer(s, "<u4") for s in rows["sizes"]]
        prefix = np.concatenate([np.repeat(np.frombuffer(p, "<u8"), s) for p, s in zip(rows["prefixes"], sizes)])
        times = np.frombuffer(b"".join(rows["times"]), "<u4").astype(np.int64)
        word = np.concatenate([np.frombuffer(t, "<u8")[np.frombuffer(w, "<u2" if len(t) <= 8 << 16 else "<u4")] for t, w in zip(rows["table"], rows["words"])])
        prefix, word, times = _merge(prefix, word, times)
        keep = times >= least
        prefix, word = prefix[keep], word[keep]
        return pd.DataFrame({"prefix": prefix.view("<i8"), "word": word.view("<i8"), "id": _extend(prefix, word).view("<i8"), "a": times[keep]})

    return (docs.mapInArrow(count, "bucket long, prefixes binary, sizes binary, table binary, words binary, times binary")
            .groupBy("bucket").applyInPandas(total, "prefix long, word long, id long, a long"))


def _grow(found: DataFrame, shorter: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases one word longer than ``shorter``, with the counts of all their beginnings and endings."""
    start = shorter.select(F.col("id").alias("prefix"), "lang", F.col("text").alias("start"), F.concat("lefts", F.array("a")).alias("lefts"))
    last = words.select(F.col("id").alias("word"), F.col("text").alias("last"))
    tail = shorter.select("lang", F.col("text").alias("tail"), F.col("a").alias("of_tail"), "rights")
    text = F.concat_ws(" ", "start", "last")
    return (found.join(start, "prefix").join(last, "word").withColumn("text", text)
            .withColumn("tail", F.expr("substring(text, locate(' ', text) + 1)")).join(tail, ["lang", "tail"])
            .select("lang", "id", "text", "a", "lefts", F.concat(F.array("of_tail"), "rights").alias("rights"), "start", "tail"))


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut at ``.,;:!?`` and line breaks, then into words at blanks and tabs, with A-Z lower-cased. A phrase of two
    to four words that occurs ``a >= least`` times is cut in two where its parts, occurring ``l`` and ``r`` times, bind
    least: the score is the smallest ``floor(2000000 a / (l + r))``, the first such cut counts. Phrases inside a longer one
    that occurs ``covered`` hundredths as often or more are dropped. ``n`` counts the language's words. Ranks follow score,
    then ``a``, then the phrase's UTF-8 bytes. Null texts are empty, a null language is ``und``; repeated rows count each
    time. Tables without a frequent phrase give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    docs = docs.select(F.col(text_col).alias("text"), F.xxhash64(lang).alias("seed"), lang.alias("lang"))
    buckets = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    counted = count_words(docs).checkpoint()
    none = F.array().cast("array<long>")
    words = with_ids(counted.where(F.col("a") >= least)).select("lang", "id", "text", "a", none.alias("lefts"), none.alias("rights")).checkpoint()
    pairs = bit_map(likely_pairs(docs, bit_map(words), least, buckets))
    found = stripes(docs, pairs, least, buckets).checkpoint()
    levels = [_grow(found, words, words).checkpoint()]
    while len(levels) < LONGEST - 1:
        levels.append(_grow(found, levels[-1], words).checkpoint())
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)

    inner = levels[1].unionByName(levels[2]).select("lang", F.explode(F.array("start", "tail")).alias("text"), "a")
    over = inner.groupBy("lang", "text").agg(F.max("a").alias("most"))
    cuts = F.expr("transform(lefts, (l, i) -> struct(2000000bd * a div (l + rights[i]) as score, i as k, l as l, rights[i] as r))")
    ranked = F.expr("row_number() over (partition by lang order by cut.score desc, a desc, text)")
    total = counted.groupBy("lang").agg(F.sum("a").alias("n"))
    return (phrases.join(over, ["lang", "text"], "left").where(f"most is null or 100bd * most < {covered} * a")
            .withColumn("cut", F.array_min(cuts)).withColumn("rank", ranked).where(F.col("rank") <= top).join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
