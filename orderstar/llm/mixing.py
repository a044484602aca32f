"""Mix sources to target weights out of fixed-length blocks of words.

The words of each source, document after document, are cut into blocks. A mix is a row of
slots, dealt over output shards. How many slots of a shard go to each source is drawn at
random, as a multinomial draw that is held to the sources' targets over all shards. The
nth slot of a source takes the block that a pseudorandom permutation of its block numbers
names, so every block is used once before any is used again, and no list of blocks is
ever shuffled or held. Blocks and slots meet in a join on source and block number.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderstar.llm.words import in_parts, mix

WORD = r"[^\x20\x09-\x0D]+"
U64 = np.uint64


class Source(NamedTuple):
    """A source with its number of words, its target and the slots that reach it."""

    name: str | None
    size: int
    target: float
    slots: int
    last_words: int


class Mix(NamedTuple):
    """``documents``: every row with ``size`` and ``start`` (its first word's place in the source).
    ``slots``: ``shard, place, source, block, words``; ``words`` of the block are taken, from its first on."""

    sources: list[Source]
    documents: DataFrame
    slots: DataFrame


def set_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """Words to take of each source: by weight, ``share`` times all words together, at most ``most`` times its own.

    Weights repeat over the sources in code point order, null last. What a source can't give goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, targets = share * sum(sizes.values()), {}
    while names:
        each = left / sum(weight[s] for s in names)
        full = [s for s in names if each * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: each * weight[s] for s in names}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        names = [s for s in names if s not in full]
    return targets


def permute(x: np.ndarray, n: int, key: int, back: bool = False) -> np.ndarray:
    """Pseudorandom permutation of 0..n-1 applied to ``x``, or its inverse."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    low = U64((1 << half) - 1)
    steps = [U64((key * 8 + i) & (2**64 - 1)) for i in range(4)]

    def once(v: np.ndarray) -> np.ndarray:
        a, b = v >> U64(half), v & low
        for step in (steps[::-1] if back else steps):
            a, b = (b ^ (mix(a + mix(step + np.zeros_like(a))) & low), a) if back else (b, a ^ (mix(b + mix(step + np.zeros_like(b))) & low))
        return (a << U64(half)) | b

    x = once(np.asarray(x, dtype=U64))
    while (out := x >= n).any():  # walk on until back inside
        x[out] = once(x[out])
    return x.astype(np.int64)


def _key(seed: int, source: int, turn: int) -> int:
    return (seed * 1_000_003 + source) * 1_009 + turn


def plan_slots(size: int, target: int, block: int, seed: int, number: int) -> tuple[int, int]:
    """Slots that take exactly ``target`` words of a source, and how many words the last one takes."""
    if not size or not target:
        return 0, 0
    blocks = -(-size // block)
    turns, rest = divmod(target, size)
    if not rest:
        turns, rest = turns - 1, size
    missing = blocks * block - size  # words that the last block is short of
    short = int(permute(np.array([blocks - 1]), blocks, _key(seed, number, turns), back=True)[0])
    slots = -(-rest // block)
    if short < slots:
        slots = max(short + 1, -(-(rest + missing) // block))
    before = (slots - 1) * block - (missing if short < slots - 1 else 0)
    return turns * blocks + slots, rest - before


def _draw(chance: np.random.Generator, here: np.ndarray, take: int) -> np.ndarray:
    """Draw ``take`` of the slots in ``here`` without replacement; how many of each source.

    One source after the other is drawn from what the rest leaves. NumPy draws from fewer than a billion slots;
    with more, the same distribution is a normal one to within a slot, and is drawn as such.
    """
    out, rest = np.zeros_like(here), int(here.sum())
    for i, own in enumerate(map(int, here)):
        others = rest - own
        if rest < 1_000_000_000:
            out[i] = chance.hypergeometric(own, others, take)
        else:
            spread = (take / rest * (own / rest) * others * ((rest - take) / (rest - 1))) ** 0.5
            out[i] = min(max(round(take / rest * own + spread * chance.standard_normal()), take - others, 0), own, take)
        rest, take = others, take - int(out[i])
    return out


def draw_shard(quotas: np.ndarray, shards: int, per_shard: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each source in a shard, and in all shards before it.

    The shards are halved again and again on the way to this one, and each half draws its slots without
    replacement from what there is. So any task can draw any shard alone, and all draws add up to ``quotas``.
    """
    low, high, here, before = 0, shards, quotas.astype(np.int64), np.zeros(len(quotas), dtype=np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        take = (middle - low) * per_shard
        left = _draw(np.random.default_rng([seed, low, high]), here, take)
        if shard < middle:
            here, high = left, middle
        else:
            here, before, low = here - left, before + left, middle
    return here, before


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *,
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, block: int = 256,
                per_shard: int = 4096, seed: int = 17) -> Mix:
    """Plan a mix of all documents; see ``Mix`` for what comes back.

    A document's size is its number of words, 0 for a null text. Each source gives its target, rounded to whole
    words; equal input gives an equal mix. Repeated rows count each. A null source is a source of its own. Input
    columns named ``size`` or ``start`` are replaced. Only one row per source reaches the driver.
    """
    sized = docs.drop("size", "start").withColumn("size", F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long"))
    totals = sized.groupBy(source_col).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r[source_col]: r["size"] for r in totals}
    targets = set_targets(sizes, weights, share, most)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    sources = [Source(s, sizes[s], targets[s], *plan_slots(sizes[s], round(targets[s]), block, seed, i)) for i, s in enumerate(names)]

    # Running sums in slices of a source, so that a source with most rows isn't one task's work.
    slices = sum(r["n"] for r in totals) // 1_000 + 1
    sliced = sized.withColumns({"slice": F.pmod(F.xxhash64(id_col), F.lit(slices)), "tie": F.xxhash64(text_col)})
    inside = sliced.withColumn("start", F.expr(f"sum(size) over (partition by `{source_col}`, slice order by `{id_col}`, tie rows unbounded preceding) - size"))
    offsets = (sliced.groupBy(F.col(source_col).alias("of_source"), F.col("slice").alias("of_slice")).agg(F.sum("size").alias("words"))
               .withColumn("offset", F.expr("sum(words) over (partition by of_source order by of_slice) - words")))
    placed = (inside.join(offsets, inside[source_col].eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
              .withColumn("start", F.col("start") + F.col("offset")).drop("slice", "tie", "of_source", "of_slice", "words", "offset"))

    quotas = np.array([s.slots for s in sources], dtype=np.int64)
    total = int(quotas.sum())
    shards = -(-total // per_shard)
    schema = "shard long, place int, source string, block long, words int"

    def fill(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (int(s) for part in parts for s in part["id"]):
            counts, before = draw_shard(quotas, shards, per_shard, shard, seed)
            out = []
            for i in np.flatnonzero(counts):
                source, blocks = sources[i], -(-sources[i].size // block)
                turn, nth = np.divmod(before[i] + np.arange(counts[i]), blocks)
                taken = np.empty(len(nth), dtype=np.int64)
                for t in np.unique(turn):
                    taken[turn == t] = permute(nth[turn == t], blocks, _key(seed, int(i), int(t)))
                words = np.where(taken == blocks - 1, source.size - (blocks - 1) * block, block)
                if before[i] + counts[i] == source.slots:
                    words[-1] = source.last_words
                out.append(pd.DataFrame({"shard": shard, "source": source.name, "block": taken, "words": words}))
            rows = pd.concat(out).sample(frac=1, random_state=np.random.RandomState([seed, shard % 2**32]))
            yield rows.assign(place=np.arange(len(rows)), source=rows["source"].astype(object).where(rows["source"].notna(), None))[["shard", "place", "source", "block", "words"]]

    slots = docs.sparkSession.range(shards).mapInPandas(fill, schema)
    return Mix(sources, placed, slots)


def pieces_taken(mixed: Mix, source_col: str = "source", block: int = 256) -> DataFrame:
    """One row for each piece of a document in a slot: ``source, start`` (of the document), ``shard, place, first, words``.

    ``first`` is the piece's first word within the document.
    """
    held = mixed.documents.where("size > 0").select(F.col(source_col).cast("string").alias("source"), "start", "size")
    blocks = held.withColumn("block", F.explode(F.expr(f"sequence(start div {block}, (start + size - 1) div {block})")))
    slots = mixed.slots.select(F.col("source").alias("of"), F.col("block").alias("at"), "shard", "place", F.col("words").alias("taken"))
    slots = slots.hint("merge")  # they grow with the corpus, but their plan looks tiny
    low, high = f"greatest(start, block * {block})", f"least(start + size, block * {block} + taken)"
    return (blocks.join(slots, blocks.source.eqNullSafe(slots.of) & (blocks.block == slots["at"]))
            .where(f"{high} > {low}")
            .select("source", "start", "shard", "place", F.expr(f"{low} - start").alias("first"), F.expr(f"{high} - {low}").alias("words")))


def mixed_documents(mixed: Mix, text_col: str = "text", source_col: str = "source", block: int = 256) -> DataFrame:
    """The mix itself: the documents' rows, once for each piece taken, with the piece as text and its ``shard`` and ``place``.

    Pieces hold the signs between their words as they were.
    """
    parts = (pieces_taken(mixed, source_col, block).groupBy("source", "start")
             .agg(F.collect_list(F.struct("shard", "place", "first", "words")).alias("parts"))
             .select(F.col("source").alias("of_source"), F.col("start").alias("of_start"), "parts"))
    docs = mixed.documents.where("size > 0")
    rows = docs.join(parts, docs[source_col].eqNullSafe(parts.of_source) & (docs.start == parts.of_start)).drop("of_source", "of_start", "size", "start")
    at, last = rows.columns.index(text_col), len(rows.columns) - 1
    word = re.compile(WORD)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_parts(batches, at):
            row, texts, shard, place = [], [], [], []
            for i, (text, taken) in enumerate(zip(part.column(at), part.column(last))):
                text = text.as_py()
                spans = np.fromiter((end for m in word.finditer(text) for end in m.span()), np.int64)
                for p in sorted(taken.as_py(), key=lambda p: (p["shard"], p["place"])):
                    row.append(i)
                    texts.append(text[spans[2 * p["first"]]:spans[2 * (p["first"] + p["words"]) - 1]])
                    shard.append(p["shard"])
                    place.append(p["place"])
            of = pa.array(row, pa.int64())
            columns = [pa.array(texts, pa.string()) if i == at else part.column(i).take(of) for i in range(last)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(shard, pa.int64()), pa.array(place, pa.int32())],
                                             names=[*part.schema.names[:last], "shard", "place"])

    schema = rows.drop("parts").select("*", F.lit(0).cast("long").alias("shard"), F.lit(0).alias("place")).schema
    return rows.mapInArrow(cut, schema)
