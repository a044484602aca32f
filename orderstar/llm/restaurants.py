"""Text scores of a hierarchical Pitman-Yor language model.

Every preceding word has a restaurant, whose customers are the words that follow it; the
tables of all restaurants send their customers to one parent restaurant, whose own parent
is uniform over all words. How many tables serve a word is sampled by Gibbs sweeps, and a
word's probability is the average over the last sweeps.

Spark deals the pairs of a restaurant and a word into buckets, by the word, and packs each
bucket into one row of arrays. So a word's tables are summed up where its pairs are, and only
the restaurants' totals move between sweeps. The few most frequent words are spread over all
buckets instead, and their sums are passed along with those of the parent restaurant. A pair
of one customer always has one table, so only the others are kept and drawn again. At the end
the texts' tokens go to the buckets, and their scores are added up for each text.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from math import lgamma
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderstar.llm.words import in_parts, mix, word_hashes
from orderstar.session import ensure_checkpoint_dir

U64 = np.uint64
END = U64(0x9E3779B97F4A7C15)
PART_TOKENS, BUCKET_BYTES = 2_000_000, 16_000_000
#: Words with this share of a part's tokens may be spread over all buckets, and at most so many of them.
FREQUENT_SHARE, MOST_FREQUENT = 1 / 2000, 1000
TABULATED = 2000
STRENGTH = 1.0
#: Packed arrays on their way to a bucket or a group of restaurants; ``sums`` is for the parent restaurant.
PACKED = "place int, kind string, sender long, data binary, sums array<double>"


@lru_cache(2)
def _partition_weights(discount: float, most: int) -> np.ndarray:
    """Log number of ways, weighted by the discount, to seat n customers at t tables, for n up to ``most``."""
    log_s = np.full((most + 1, most + 1), -np.inf)
    log_s[1, 1] = 0.0
    for n in range(1, most):
        t = np.arange(1, n + 2)
        log_s[n + 1, t] = np.logaddexp(log_s[n, t - 1], np.log(np.maximum(n - discount * t, 1e-300)) + log_s[n, t])
    return log_s


def partition_weight(n: np.ndarray | int, t: np.ndarray, discount: float) -> np.ndarray:
    """The same for large n, without the rows before it.

    Table sizes follow Sibuya's distribution, so the number of ways is a coefficient of a power of its generating
    function. It is integrated along a parabola through the saddle point.
    """
    t = t.astype(np.float64)
    n = np.broadcast_to(np.asarray(n, dtype=np.float64), t.shape)
    low, high = np.full_like(t, -60.0), np.full_like(t, 5.0)
    for _ in range(30):
        middle = (low + high) / 2
        s = np.exp(middle)
        q = -np.expm1(-s)
        power = q**discount
        below = n < t * discount * power / q * np.exp(-s) / (1 - power)
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    saddle = np.maximum(np.exp(high), 3 / n)[..., None]
    step = np.minimum(1.0, 1.7 / np.sqrt(n[..., None] * saddle)) * 5 / 48
    x = (np.arange(48) + 0.5) * step
    s = saddle * (1 + 1j * x)**2
    height = n[..., None] * s + t[..., None] * np.log(1 - (-np.expm1(-s))**discount)
    top = height.real.max(axis=-1, keepdims=True)
    area = (np.exp(height - top) * 2 * saddle * (1 + 1j * x)).real.sum(axis=-1) * step[..., 0] / np.pi
    return np.log(np.maximum(area, 1e-300)) + top[..., 0] + _log_gamma(n + 1) - _log_gamma(t + 1) - t * np.log(discount)


_log_gamma = np.vectorize(lgamma, otypes=[float])
NODES = np.cos(np.pi * (np.arange(32) + 0.5) / 32)
#: Turns values at the nodes into the coefficients of a Chebyshev series.
TO_SERIES = np.cos(np.outer(np.arange(32), np.arccos(NODES))) * np.where(np.arange(32) > 0, 2, 1)[:, None] / 32


def _draw_large(n: np.ndarray, opening: np.ndarray, parent_p: np.ndarray, discount: float, u: np.ndarray) -> np.ndarray:
    """Draw the tables of dishes of many customers around the most likely numbers."""
    def weight(t: np.ndarray) -> np.ndarray:
        return partition_weight(n[:, None], t, discount) + t * np.log(discount * parent_p[:, None]) + _log_gamma(opening[:, None] / discount + t)

    low, high = np.ones_like(n), n.copy()
    while (low < high).any():  # the weights have a single peak
        middle = (low + high) // 2
        here, after = weight(np.stack([middle, np.minimum(middle + 1, n)], axis=1)).T
        low, high = np.where((after > here) & (low < high), middle + 1, low), np.where(after > here, high, middle)
    reach, peak = (10 * np.sqrt(low)).astype(np.int64) + 20, weight(low[:, None])[:, 0]
    while True:
        first, last = np.maximum(1, low - reach), np.minimum(n, low + reach)
        ends = weight(np.stack([first, last], axis=1)) < peak[:, None] - 25
        short = ~((ends[:, 0] | (first == 1)) & (ends[:, 1] | (last == n)))
        if not short.any():
            break
        reach = np.where(short, reach * 2, reach)
    # The logarithm is smooth, so a series through a few values gives the others.
    half = np.maximum(last - first, 1)[:, None] / 2
    series = TO_SERIES @ weight(first[:, None] + half * (1 + NODES)).T
    step = -(-(last - first + 1) // 256)[:, None]
    t = first[:, None] + step * np.arange(256)
    w = np.polynomial.chebyshev.chebval(np.minimum((t - first[:, None]) / half - 1, 1), series[:, :, None], tensor=False)
    w = np.where(t <= last[:, None], w, -np.inf)
    share = np.cumsum(np.exp(w - w.max(axis=1, keepdims=True)), axis=1)
    sought = u * share[:, -1]
    at, row = np.minimum((share <= sought[:, None]).sum(axis=1), 255), np.arange(len(n))
    before = np.where(at > 0, share[row, at - 1], 0.0)
    within = (sought - before) / np.maximum(share[row, at] - before, 1e-300)
    return np.minimum(n, t[row, at] + (step[:, 0] * within).astype(np.int64))


def seat(customers: np.ndarray, opening: np.ndarray, parent_p: np.ndarray, discount: float, chance: np.ndarray) -> np.ndarray:
    """Draw the number of tables that serve each dish, given all other tables.

    ``opening`` is the restaurant's weight of a new table, ``chance`` a random number from 0 to 1 for each dish.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    small = customers[customers <= TABULATED]
    log_s = _partition_weights(discount, min(TABULATED, 1 << max(5, int(small.max(initial=1)).bit_length())))
    order = np.argsort(customers, kind="stable")
    values, starts = np.unique(customers[order], return_index=True)
    large = order[np.searchsorted(customers[order], TABULATED, side="right"):]
    for who in np.split(large, range(200, len(large), 200)) if len(large) else ():
        tables[who] = _draw_large(customers[who].astype(np.int64), opening[who], parent_p[who], discount, chance[who])
    for n, start, end in zip(values.tolist(), starts, np.append(starts[1:], len(order))):
        if n < 2 or n > TABULATED:
            continue
        t, most = np.arange(n), max(1, 1_000_000 // n)
        for at in range(start, end, most):
            who = order[at:min(end, at + most)]
            weight = log_s[n, 1:n + 1] + np.cumsum(np.log((opening[who, None] + discount * t) * parent_p[who, None]), axis=1)
            share = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
            tables[who] = 1 + (share < chance[who, None] * share[:, -1:]).sum(axis=1)
    return tables


def discount_of(ones: float, twos: float) -> float:
    """Discount that fits how many dishes have one customer and how many two."""
    return float(np.clip(ones / max(1.0, ones + 2 * twos), 0.05, 0.95))


class Part(NamedTuple):
    """Some texts' tokens: word, restaurant and text of each, with the texts' ids and token numbers."""

    words: np.ndarray
    contexts: np.ndarray
    owners: np.ndarray
    ids: list
    train: np.ndarray
    sizes: np.ndarray


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[Part]:
    """Tokens of the batches' texts; columns are id, text and whether to learn from it."""
    held: list[tuple] = []
    ids: list = []
    tokens = 0
    for batch in in_parts(batches, 1):
        hashes, counts = word_hashes(batch.column(1))
        ends = np.cumsum(counts)
        words = np.insert(hashes, ends, END)
        before = np.empty_like(words)
        before[1:] = words[:-1]  # after an end, a text begins
        before[:1] = END
        owners = np.repeat(np.arange(len(ids), len(ids) + len(batch), dtype=np.uint32), counts + 1)
        held.append((words, mix(before + U64(1)), owners,
                     batch.column(2).to_numpy(zero_copy_only=False).astype(bool), counts + 1))
        ids += batch.column(0).to_pylist()
        tokens += len(words)
        if tokens >= PART_TOKENS or len(ids) >= 20_000:
            yield Part(*(np.concatenate([h[i] for h in held]) for i in range(3)), ids, *(np.concatenate([h[i] for h in held]) for i in (3, 4)))
            held, ids, tokens = [], [], 0
    if ids:
        yield Part(*(np.concatenate([h[i] for h in held]) for i in range(3)), ids, *(np.concatenate([h[i] for h in held]) for i in (3, 4)))


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination begins in sorted columns."""
    change = np.zeros(len(columns[0]), dtype=bool)
    change[:1] = True
    for c in columns:
        change[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(change)


def _small(x: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 in as few bytes as the largest needs."""
    return x.astype(np.min_scalar_type(int(x.max(initial=0))))


def _pack(**values: np.ndarray | list) -> bytes:
    """Compressed arrays. The first bytes of all numbers stand together, then the second ones and so on, which takes less room."""
    data = pickle.dumps({k: (v.dtype.str, np.ascontiguousarray(np.ascontiguousarray(v).view(np.uint8).reshape(len(v), v.itemsize).T))
                         if isinstance(v, np.ndarray) else v for k, v in values.items()}, protocol=5)
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(data: bytes) -> dict:
    values = pickle.loads(pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), codec="zstd"))
    return {k: np.ascontiguousarray(v[1].T).view(v[0]).ravel() if isinstance(v, tuple) else v for k, v in values.items()}


def _packed(rows: Iterable[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["place", "kind", "sender", "data", "sums"])


def _chance(keys: np.ndarray, seed: int, sweep: int) -> np.ndarray:
    """A random number from 0 to 1 for each key, which depends on nothing else but the seed and the sweep."""
    return (mix(keys + mix(np.array([seed * 1_000_003 + sweep], dtype=U64))) >> U64(11)) * 2.0**-53


def _dealt(part: Part, buckets: int, frequent: np.ndarray, owners: bool) -> Iterator[tuple[int, bytes]]:
    """A part's pairs for each bucket, with their training customers and, if asked for, the text of each token."""
    low = U64((1 << 24) - 1)
    order = np.argsort((part.words & ~low) | (part.contexts & low))
    words, contexts, texts = part.words[order], part.contexts[order], part.owners[order]
    first = _runs(words, contexts)
    customers = np.add.reduceat(part.train[texts].astype(np.uint32), first)
    times = np.diff(np.append(first, len(words)))
    words, contexts = words[first], contexts[first]
    heads = _runs(words)
    spread = np.repeat(np.isin(words[heads], frequent), np.diff(np.append(heads, len(words))))
    bucket = _small(np.where(spread, mix(words + contexts), words) % U64(buckets))
    order = np.argsort(bucket, kind="stable")
    bucket, words, contexts, customers, first, times = (x[order] for x in (bucket, words, contexts, customers, first, times))
    cuts = _runs(bucket)
    for start, end in zip(cuts, np.append(cuts[1:], len(bucket))):
        own = slice(start, end)
        heads = _runs(words[own])
        known, c = np.unique(contexts[own], return_inverse=True)
        sent = {"words": words[own][heads], "runs": _small(np.diff(np.append(heads, end - start))), "contexts": known, "c": _small(c), "customers": _small(customers[own])}
        if owners:
            n = times[own]
            sent |= {"times": _small(n), "owners": texts[np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())].astype(np.uint16)}
        yield int(bucket[start]), _pack(**sent)


def _deal_pairs(docs: DataFrame, buckets: int, frequent: np.ndarray) -> DataFrame:
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            for bucket, data in _dealt(part, buckets, frequent, owners=False):
                yield pa.RecordBatch.from_pydict({"place": pa.array([bucket], pa.int32()), "data": pa.array([data], pa.binary())})

    return docs.mapInArrow(send, "place int, data binary")


def _counted(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, restaurant and customers of all pairs of a bucket, by word."""
    held = [_unpack(x) for x in rows["data"]]
    words = np.concatenate([np.repeat(h["words"], h["runs"]) for h in held])
    contexts = np.concatenate([h["contexts"][h["c"]] for h in held])
    order = np.lexsort((contexts, words))
    words, contexts = words[order], contexts[order]
    first = _runs(words, contexts)
    return words[first], contexts[first], np.add.reduceat(np.concatenate([h["customers"] for h in held])[order].astype(np.int64), first)


def count_pairs(docs: DataFrame, buckets: int) -> DataFrame:
    """One row ``word, context, customers`` for each pair in ``docs`` (``id, text, train``); others than training texts add no customers."""
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        words, contexts, customers = _counted(rows)
        return pd.DataFrame({"word": words.view(np.int64), "context": contexts.view(np.int64), "customers": customers})

    return _deal_pairs(docs, buckets, np.empty(0, U64)).groupBy("place").applyInPandas(count, "word long, context long, customers long")


def frequent_words(docs: DataFrame, size: int) -> np.ndarray:
    """The most frequent words, from a sample of about 20 MB. They decide only where pairs are kept, not what comes out."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            words, n = np.unique(part.words, return_counts=True)
            often = n >= FREQUENT_SHARE * len(part.words)
            yield pa.RecordBatch.from_pydict({"word": words[often].view(np.int64), "n": n[often]})

    found = docs.sample(min(1.0, 20_000_000 / size), seed=1).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return np.sort(np.array([r["word"] for r in found.orderBy(F.desc("n"), "word").limit(MOST_FREQUENT).collect()], dtype=np.int64).view(U64))


class Shelf:
    """Tables written to a folder of their own; a new version of a table replaces the last one."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.last = spark, f"{ensure_checkpoint_dir(spark)}/text-scores-{uuid.uuid4().hex}", None

    def keep(self, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.option("compression", "none").parquet(path)
        old, self.last = self.last, path
        if old:
            place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        return self.spark.read.schema(rows.schema).parquet(path)

    def tidy(self) -> None:
        """Let Spark drop the shuffle files of the last version; it still holds them right after writing, so run another job before."""
        self.spark.sparkContext._jvm.System.gc()


class Parent(NamedTuple):
    """The parent restaurant after a sweep: its customers and tables in all, and those of the frequent words."""

    discount: float
    guests: float
    tables: float
    uniform: float
    frequent_guests: np.ndarray
    frequent_tables: np.ndarray

    @property
    def opening(self) -> float:
        return STRENGTH + self.discount * self.tables

    def chances(self, guests: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Probability of words with so many customers and tables here."""
        return (guests - self.discount * tables + self.opening * self.uniform) / (STRENGTH + self.guests)

    def seat(self, guests: np.ndarray, words: np.ndarray, seed: int, sweep: int) -> np.ndarray:
        """Draw new tables for words of so many customers."""
        like = np.ones(len(words))
        return seat(guests, self.opening * like, self.uniform * like, self.discount, _chance(words, seed, sweep))


class Model(NamedTuple):
    """What all buckets share: the frequent words and their training tokens, all tokens and words, and the restaurants' discount."""

    frequent: np.ndarray
    frequent_tokens: np.ndarray
    tokens: int
    types: int
    discount: float


def _reported(bucket: int, buckets: int, state: dict, frequent: np.ndarray, seated: np.ndarray | None = None, pairs: tuple = (0, 0)) -> Iterator[tuple]:
    """Rows of a bucket after a sweep: itself, and the tables it adds to the restaurants, for each group of restaurants."""
    own = np.isin(state["words"], frequent)
    at = np.searchsorted(frequent, state["words"][own])
    guests, tokens, tables = (state[k][~own].astype(np.int64) for k in ("guests", "tokens", "tables"))
    sums = np.zeros(8 + 2 * len(frequent))
    sums[:8] = *pairs, tokens.sum(), (tokens > 0).sum(), guests.sum(), (guests == 1).sum(), (guests == 2).sum(), tables.sum()
    sums[8 + at], sums[8 + len(frequent) + at] = state["guests"][own], state["tokens"][own]
    yield bucket, "bucket", bucket, _pack(**state), sums.tolist()
    added = state["ones"] + np.bincount(state["c"], state["t"], len(state["contexts"])).astype(np.int64)
    group = (state["contexts"] >> U64(32)) * U64(buckets) >> U64(32)  # ascends with the contexts
    cuts = _runs(group)
    for start, end in zip(cuts, np.append(cuts[1:], len(group))):
        rest = {} if seated is None else {"seated": _small(seated[start:end])}
        yield int(group[start]), "restaurants", bucket, _pack(contexts=state["contexts"][start:end], tables=_small(added[start:end]), **rest), None


def _open(buckets: int, frequent: np.ndarray) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Make a bucket of its pairs, with one table for each pair and word."""
    def start(rows: pd.DataFrame) -> pd.DataFrame:
        words, contexts, customers = _counted(rows)
        heads = _runs(words)
        w = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(words))))
        known, c = np.unique(contexts, return_inverse=True)
        many, one = customers > 1, customers == 1
        guests = np.add.reduceat((customers > 0).astype(np.int64), heads)
        state = {"words": words[heads], "tokens": _small(np.add.reduceat(customers, heads)), "guests": _small(guests), "tables": np.minimum(guests, 1).astype(np.uint8),
                 "single": _small(np.add.reduceat(one.astype(np.int64), heads)), "contexts": known, "ones": _small(np.bincount(c[one], minlength=len(known))),
                 "w": _small(w[many]), "c": _small(c[many]), "n": _small(customers[many]), "t": np.ones(many.sum(), np.uint8), "kept": []}
        seated = np.bincount(c, customers, len(known)).astype(np.int64)
        return _packed(_reported(int(rows["place"].iloc[0]), buckets, state, frequent, seated, (one.sum(), (customers == 2).sum())))

    return start


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum up a group of restaurants over all buckets, and tell each bucket the sums of its own."""
    group, held = int(rows["place"].iloc[0]), [_unpack(x) for x in rows["data"]]
    known, at = np.unique(np.concatenate([h["contexts"] for h in held]), return_inverse=True)
    sums = {k: np.bincount(at, np.concatenate([h[k] for h in held])).astype(np.int64)[at] for k in held[0] if k != "contexts"}
    ends = np.cumsum([len(h["contexts"]) for h in held])
    return _packed((bucket, "totals", group, _pack(**{k: _small(v[end - len(h["contexts"]):end]) for k, v in sums.items()}), None)
                   for bucket, h, end in zip(rows["sender"], held, ends))


def _with_totals(step: DataFrame) -> DataFrame:
    return step.where("kind = 'bucket'").withColumn("sums", F.lit(None).cast("array<double>")).union(
        step.where("kind = 'restaurants'").groupBy("place").applyInPandas(_add_up, PACKED))


def _state(rows: pd.DataFrame, model: Model, parent: Parent) -> tuple[dict, np.ndarray]:
    """A bucket with the sums of its frequent words, and the tables of its restaurants."""
    state = _unpack(rows.loc[rows["kind"] == "bucket", "data"].iloc[0])
    totals = [_unpack(x) for x in rows[rows["kind"] == "totals"].sort_values("sender")["data"]]
    if "seated" in totals[0]:
        state["seated"] = _small(np.concatenate([x["seated"] for x in totals]))
    own = np.isin(state["words"], model.frequent)
    at = np.searchsorted(model.frequent, state["words"][own])
    state["guests"], state["tables"] = state["guests"].astype(np.int64), state["tables"].astype(np.int64)
    state["guests"][own], state["tables"][own] = parent.frequent_guests[at], parent.frequent_tables[at]
    return state, np.concatenate([x["tables"] for x in totals]).astype(np.int64)


def _keep_sample(state: dict, all_tables: np.ndarray, parent: Parent) -> None:
    state["kept"].append((state["t"], _small(state["guests"]), _small(state["tables"]), _small(all_tables), parent[:4]))


def _sweep(buckets: int, model: Model, parent: Parent, seed: int, sweep: int, keep: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Draw the tables of a bucket's pairs again, and then those of its words in the parent restaurant."""
    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        state, all_tables = _state(rows, model, parent)
        if keep:
            _keep_sample(state, all_tables, parent)
        w, c, words = state["w"], state["c"], state["words"]
        p = parent.chances(state["guests"], state["tables"])
        tables = seat(state["n"], STRENGTH + model.discount * (all_tables[c] - state["t"]), p[w], model.discount, _chance(words[w] + state["contexts"][c], seed, sweep))
        guests = state["single"] + np.bincount(w, tables, len(words)).astype(np.int64)
        own = np.isin(words, model.frequent)
        seats = np.zeros(len(words), np.int64)
        seats[~own] = parent.seat(guests[~own], words[~own], seed, sweep)
        state |= {"t": _small(tables), "guests": _small(guests), "tables": _small(seats)}
        return _packed(_reported(int(rows["place"].iloc[0]), buckets, state, model.frequent))

    return draw


def _summed(step: DataFrame, frequent: np.ndarray) -> np.ndarray:
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sums": [np.sum(np.stack(rows["sums"]), axis=0)]})

    found = step.where("kind = 'bucket'").select("place", "sums").groupBy(F.col("place") % 16).applyInPandas(add, "sums array<double>").collect()
    return sum((np.array(r["sums"]) for r in found), np.zeros(8 + 2 * len(frequent)))


def _parent(sums: np.ndarray, model: Model, last: Parent | None, seed: int, sweep: int) -> Parent:
    guests = sums[8:8 + len(model.frequent)].astype(np.int64)
    tables = last.seat(guests, model.frequent, seed, sweep) if last else np.minimum(guests, 1)
    return Parent(discount_of(sums[5] + (guests == 1).sum(), sums[6] + (guests == 2).sum()), float(sums[4] + guests.sum()),
                  float(sums[7] + tables.sum()), 1 / (model.types + 1), guests, tables.astype(np.int64))


def learn(docs: DataFrame, buckets: int, frequent: np.ndarray, sweeps: int, samples: int, seed: int) -> tuple[DataFrame, Model, Parent]:
    """Seat the customers of all training texts in ``docs`` (``id, text, train``); the last ``samples`` sweeps are kept."""
    shelf = Shelf(docs.sparkSession)
    step = shelf.keep(_deal_pairs(docs, buckets, frequent).groupBy("place").applyInPandas(_open(buckets, frequent), PACKED))
    sums = _summed(step, frequent)
    tokens = sums[8 + len(frequent):].astype(np.int64)
    model = Model(frequent, tokens, int(sums[2] + tokens.sum()), int(sums[3] + (tokens > 0).sum()), discount_of(sums[0], sums[1]))
    parent = _parent(sums, model, None, seed, 0)
    shelf.tidy()
    for sweep in range(1, sweeps + 1):
        draw = _sweep(buckets, model, parent, seed, sweep, sweep > sweeps + 1 - samples)
        step = shelf.keep(_with_totals(step).groupBy("place").applyInPandas(draw, PACKED))
        parent = _parent(_summed(step, frequent), model, parent, seed, sweep)
        shelf.tidy()
    return step, model, parent


def _pair_scores(state: dict, model: Model, w: np.ndarray, c: np.ndarray, customers: np.ndarray) -> np.ndarray:
    """Log10 probability of pairs, averaged over the kept sweeps; ``w`` and ``c`` say where a pair's word and restaurant stand."""
    drawn = state["w"].astype(np.int64) << 32 | state["c"]
    at = np.flatnonzero(customers > 1)
    place = np.searchsorted(drawn, w[at] << 32 | c[at])
    total = np.zeros(len(w))
    for t, guests, tables, all_tables, parent in state["kept"]:
        p = Parent(*parent, None, None).chances(guests.astype(np.int64), tables.astype(np.int64))
        seats = np.minimum(customers, 1)
        seats[at] = t[place]
        total += customers - model.discount * seats + (STRENGTH + model.discount * all_tables)[c] * p[w]
    return np.log10(total / len(state["kept"]) / (STRENGTH + state["seated"].astype(np.int64))[c])


def score_texts(docs: DataFrame, train: str, id_col: str = "doc_id", text_col: str = "text", *, sweeps: int = 4, burn_in: int = 2,
                samples: int = 3, seed: int = 11) -> DataFrame:
    """Score every whole text: ``id, n_tokens, n_known, train_tokens, base_score, score``.

    ``train`` is an SQL condition on the columns of ``docs`` that picks the texts to learn from; null counts as
    false. Tokens are lower-cased (A-Z) words and one end per text; a null text counts as empty and has the end
    alone. ``score`` is the model's log10 probability of the text, ``base_score`` that of single words with half a
    count added, ``n_known`` the tokens that occur in training. Every row comes back, repeated rows too. With
    nothing to learn from, all words are equally likely. Equal input gives equal scores. The first ``sweeps`` and
    ``burn_in`` sweeps only settle the tables; the next ``samples`` ones are averaged.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(F.expr(train), F.lit(False)).alias("train"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    frequent = frequent_words(rows, size) if buckets > 1 else np.empty(0, U64)
    step, model, parent = learn(rows, buckets, frequent, sweeps + burn_in + samples, samples, seed)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, part in enumerate(_parts(batches)):
            chunk = (task << 32) + number
            about = _pack(ids=part.ids, sizes=part.sizes)
            for place, kind, data in [(chunk % buckets, "texts", about), *((b, "tokens", x) for b, x in _dealt(part, buckets, frequent, owners=True))]:
                yield pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([kind]), pa.array([chunk], pa.int64()), pa.array([data], pa.binary()),
                                                  pa.array([None], pa.list_(pa.float64()))], names=["place", "kind", "sender", "data", "sums"])

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        """Add up the scores of one bucket's tokens for each part's texts."""
        bucket = int(rows["place"].iloc[0])
        out = [(chunk, -1, data) for chunk, data in rows.loc[rows["kind"] == "texts", ["sender", "data"]].itertuples(index=False, name=None)]
        sent = rows[rows["kind"] == "tokens"]
        if len(sent):
            state, all_tables = _state(rows, model, parent)
            _keep_sample(state, all_tables, parent)
            keys, customers = [], []
            for data in sent["data"]:
                x = _unpack(data)
                keys.append(np.repeat(np.searchsorted(state["words"], x["words"]), x["runs"]) << 32 | np.searchsorted(state["contexts"], x["contexts"])[x["c"]])
                customers.append(x["customers"])
            ends = np.cumsum([len(k) for k in keys])
            pairs, at = np.unique(np.concatenate(keys), return_inverse=True)
            w = pairs >> 32
            values = _pair_scores(state, model, w, pairs & 0xFFFFFFFF, np.bincount(at, np.concatenate(customers)).astype(np.int64))
            times = state["tokens"].astype(np.int64)
            own = np.isin(state["words"], model.frequent)
            times[own] = model.frequent_tokens[np.searchsorted(model.frequent, state["words"][own])]
            bases = np.log10((times + 0.5) / (model.tokens + 0.5 * (model.types + 1)))
            for chunk, data, end, k in zip(sent["sender"], sent["data"], ends, keys):
                x = _unpack(data)
                add = lambda v: np.bincount(x["owners"], np.repeat(v, x["times"]))
                word = k >> 32
                out.append((chunk, bucket, _pack(scores=add(values[at[end - len(k):end]]), bases=add(bases[word]), known=_small(add(times[word] > 0).astype(np.int64)))))
        return pd.DataFrame(out, columns=["chunk", "bucket", "data"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        about, *found = (_unpack(x) for x in rows.sort_values("bucket")["data"])  # in a fixed order, so that sums are always the same
        n = len(about["ids"])
        sums = {k: np.zeros(n) for k in ("scores", "bases", "known")}
        for x in found:
            for k, v in sums.items():
                v[:len(x[k])] += x[k]
        return pd.DataFrame({"id": pd.Series(about["ids"], dtype="Int64"), "n_tokens": about["sizes"], "n_known": sums["known"].astype(np.int64),
                             "train_tokens": model.tokens, "base_score": sums["bases"], "score": sums["scores"]})

    scored = rows.mapInArrow(send, PACKED).union(_with_totals(step)).groupBy("place").applyInPandas(score, "chunk long, bucket int, data binary")
    return scored.groupBy("chunk").applyInPandas(gather, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
