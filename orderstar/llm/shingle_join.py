"""Near copies by n-gram Jaccard similarity, joined over vertical fragments.

All n-grams get one global order, rare ones first. Two texts that are similar enough
share one of the first few n-grams of their own (prefix filter), which yields candidate
pairs. The global order is cut into fragments; a pair's overlap is counted in each
fragment on its own and summed.

* N-grams are counted in packed arrays: each part of the corpus sends its sorted n-grams to
  the buckets of their hashes, and gets back only those that occur in several texts. An
  n-gram of a single text can't overlap, so it is only counted.
* Texts with equal n-gram sets are one set from then on.
* Sets that share a key are first told apart by profiles, small counts of their n-grams. What
  remains together is compared by its n-grams, fragment by fragment. Sets that are in one
  component already need no further test; all other pairs are tested.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from orderstar.llm.components import connected, with_components
from orderstar.llm.link_groups import link_groups
from orderstar.llm.words import in_parts, mix, word_hashes
from orderstar.session import ensure_checkpoint_dir

U64 = np.uint64
PART_GRAMS = 2_000_000
#: Slices of the hashes by which a profile counts n-grams.
SLICES = 32


def gram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; a shorter text is one n-gram, an empty one has none."""
    hashes, counts = word_hashes(texts)
    grams = np.full(max(0, len(hashes) - words + 1), words, dtype=U64)
    for i in range(words):
        grams = mix(grams + hashes[i:len(hashes) - words + 1 + i])
    sets, end = [], 0
    for count in counts.tolist():
        start, end = end, end + count
        if count >= words:
            sets.append(np.unique(grams[start:end - words + 1]))
        else:
            own = np.full(min(count, 1), count, dtype=U64)
            for i in range(count):
                own = mix(own + hashes[start + i])
            sets.append(own)
    return sets


def _pack(grams: np.ndarray) -> bytes:
    """Forty bits of each n-gram; its bucket tells it from others with a chance of error of one in a million."""
    return (grams & U64(0xFFFFFFFF)).astype("<u4").tobytes() + ((grams >> U64(32)) & U64(0xFF)).astype("u1").tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    n = len(packed) // 5
    return np.frombuffer(packed, "<u4", n).astype(U64) | (np.frombuffer(packed, "u1", n, 4 * n).astype(U64) << U64(32))


def shared_grams(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """One row ``id, row, n, set_id, keys, fragments, profile`` per document; ``row`` is a number of its own.

    ``n`` is the number of distinct n-grams, ``set_id`` names the set. ``fragments`` hold the n-grams that other
    documents have too, ``keys`` those among the first of the document's order that a partner must share; both are
    empty if it can't have a partner. ``profile`` counts the shared n-grams by ``SLICES`` slices of their hashes.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // 6_000_000 + 1

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, part = TaskContext.get().partitionId(), 0
        ids: list = []
        sets: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            grams, sizes = np.concatenate(sets), np.array([len(s) for s in sets], dtype="<i4")
            owners = np.repeat(np.arange(len(sets), dtype="<u4"), sizes)
            bucket = (grams >> U64(40)) % U64(buckets)
            order = np.argsort(bucket, kind="stable")  # by text within a bucket, which packs best
            grams, owners, bucket = grams[order], owners[order], bucket[order]
            cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=U64))
            width = "<u2" if len(sets) <= 1 << 16 else "<u4"
            some = np.flatnonzero(np.diff(cuts))
            packed = [_pack(grams[cuts[b]:cuts[b + 1]]) for b in some]
            named = [owners[cuts[b]:cuts[b + 1]].astype(width).tobytes() for b in some]
            total = lambda f: np.array([np.add.reduce(f(s), dtype=U64) if len(s) else 0 for s in sets], dtype=U64)
            set_ids = mix(mix(total(lambda s: s) + sizes.astype(U64)) + total(mix)).view("<i8")
            table = pa.array(ids, pa.int64())
            known = table.is_valid().to_numpy(zero_copy_only=False)
            about = (table.fill_null(0).to_numpy().astype("<i8").tobytes(), known.tobytes(), sizes.tobytes(), set_ids.tobytes())
            chunk = (task << 32) + part
            none = [None] * len(some)
            columns = [[*some.tolist(), chunk % buckets], [chunk] * (len(some) + 1), [*packed, None], [*named, None]]
            columns += [[*none, x] for x in about]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.int64(), *[pa.binary()] * 6])],
                                              names=["bucket", "chunk", "grams", "owners", "ids", "known", "sizes", "set_ids"])

        held = 0
        for batch in in_parts(batches, 1):
            ids += batch.column(0).to_pylist()
            new = gram_sets(batch.column(1), words)
            sets += new
            held += sum(map(len, new))
            if held >= PART_GRAMS or len(ids) >= 60_000:
                yield flush()
                ids, sets, held, part = [], [], 0, part + 1
        if ids:
            yield flush()

    about = "ids binary, known binary, sizes binary, set_ids binary"

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        """Of each part's n-grams in this bucket, keep those of several documents, placed in the global order."""
        tables = rows[rows["grams"].isna()].assign(owners=None, places=None)
        rows = rows[rows["grams"].notna()]
        if not len(rows):
            return tables[["chunk", "owners", "places", "ids", "known", "sizes", "set_ids"]]
        lists = [_unpack(p) for p in rows["grams"]]
        sizes = np.array([len(x) for x in lists])
        owners = np.concatenate([np.frombuffer(o, "<u2" if len(o) == 2 * n else "<u4").astype("<u4") for o, n in zip(rows["owners"], sizes)])
        grams = np.concatenate(lists)
        chunk = np.repeat(np.arange(len(rows)), sizes)
        order = np.argsort(grams, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(grams[order]) != 0))
        times = np.diff(np.append(first, len(grams)))
        seen = np.empty(len(grams), dtype=np.int64)
        seen[order] = np.repeat(times, times)
        bucket = U64(int(rows["bucket"].iloc[0]))
        place = (np.log2(seen).astype(U64) << U64(57)) | (mix(grams + (bucket << U64(40))) >> U64(7))
        out = []
        keep = seen > 1
        ends = np.cumsum(sizes)
        for name, start, end in zip(rows["chunk"], ends - sizes, ends):
            own = keep[start:end]
            if own.any():
                out.append((name, owners[start:end][own].tobytes(), place[start:end][own].tobytes(), None, None, None, None))
        found = pd.DataFrame(out, columns=["chunk", "owners", "places", "ids", "known", "sizes", "set_ids"])
        return pd.concat([x for x in (found, tables[found.columns]) if len(x)]) if len(tables) or len(found) else found

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        """Each document's shared n-grams in the global order, its keys and its fragments."""
        table = rows[rows["ids"].notna()].iloc[0]
        ids, known = np.frombuffer(table["ids"], "<i8"), np.frombuffer(table["known"], bool)
        sizes, set_ids = np.frombuffer(table["sizes"], "<i4"), np.frombuffer(table["set_ids"], "<i8")
        rows = rows[rows["places"].notna()]
        owners = np.frombuffer(b"".join(rows["owners"]), "<u4")
        places = np.frombuffer(b"".join(rows["places"]), "<u8")
        order = np.lexsort((places, owners))
        owners, places = owners[order], places[order]
        cuts = np.searchsorted(owners, np.arange(len(ids) + 1))
        out = []
        task, part = divmod(int(table["chunk"]), 1 << 32)
        first_row = (task << 37) + (part << 17)  # a part holds fewer than 2**17 texts
        for i, (n, start, end) in enumerate(zip(sizes.tolist(), cuts[:-1].tolist(), cuts[1:].tolist())):
            first = n - -(-n * percent // 100) + 1 - (n - (end - start))
            keys, fragments, profile = [], [], None
            if first > 0 and end > start:
                own = places[start:end].view(np.int64)
                keys, fragment = own[:first], own >> 57
                profile = np.bincount(own & (SLICES - 1), minlength=SLICES).astype("<u4").tobytes()
                at = np.flatnonzero(np.diff(fragment)) + 1
                fragments = [(int(part[0] >> 57), part) for part in np.split(own, at)]
            out.append((ids[i] if known[i] else None, first_row + i, n, set_ids[i], keys, fragments, profile))
        frame = pd.DataFrame(out, columns=["id", "row", "n", "set_id", "keys", "fragments", "profile"])
        return frame.astype({"id": "Int64"})

    sent = rows.mapInArrow(send, f"bucket int, chunk long, grams binary, owners binary, {about}")
    counted = sent.groupBy("bucket").applyInPandas(count, f"chunk long, owners binary, places binary, {about}")
    return counted.groupBy("chunk").applyInPandas(
        gather, "id long, row long, n long, set_id long, keys array<long>, fragments array<struct<fragment: int, grams: array<long>>>, profile binary")


def _by_profile(percent: int):
    """Pairs whose profiles allow enough overlap."""
    def prepare(rows: pd.DataFrame):
        profiles = np.frombuffer(b"".join(rows["profile"]), "<u4").reshape(len(rows), -1)
        n = rows["n"].to_numpy()

        def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            most = np.minimum(profiles[a], profiles[b]).sum(axis=1, dtype=np.int64)
            return 100 * most >= percent * (n[a] + n[b] - most)

        return similar

    return prepare


def _by_fragments(percent: int):
    """Pairs whose overlaps, counted fragment by fragment, sum up to enough. Counting stops once the rest can't suffice."""
    def prepare(rows: pd.DataFrame):
        parts = [{f["fragment"]: f["grams"] for f in fragments} for fragments in rows["fragments"]]
        n, shared = rows["n"].tolist(), [sum(map(len, p.values())) for p in parts]

        def similar_pair(a: int, b: int) -> bool:
            wanted = -(-percent * (n[a] + n[b]) // (100 + percent))
            both, left_a, left_b = 0, shared[a], shared[b]
            for fragment in sorted(parts[a].keys() | parts[b].keys()):
                if both + min(left_a, left_b) < wanted:
                    return False
                one, other = parts[a].get(fragment, ()), parts[b].get(fragment, ())
                if len(one) and len(other):
                    both += len(np.intersect1d(one, other, assume_unique=True))
                left_a, left_b = left_a - len(one), left_b - len(other)
            return both >= wanted

        return lambda a, b: np.array([similar_pair(i, j) for i, j in zip(a.tolist(), b.tolist())], dtype=bool)

    return prepare


def link_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80,
                     postings: int = 50_000, grams_a_cell: int = 1_000_000) -> DataFrame:
    """One row ``id, n_shingles, component_id`` per document.

    Texts link when their sets of ``words``-word shingles have a Jaccard similarity of ``percent`` hundredths or
    more; ``component_id`` is the smallest id reachable over links. Words are lower-cased (A-Z) runs between blanks
    and line breaks. A text with fewer words is one shingle; one without words, or a null text, has none and links
    with nothing. Repeated rows each come back. Every pair that shares a key and isn't joined yet is tested, so no
    component is split; ``postings`` and ``grams_a_cell`` bound what a task compares at a time.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    grams = shared_grams(docs, id_col, text_col, words, percent).checkpoint()
    sets = grams.where("n > 0").groupBy("set_id").agg(F.min("id").alias("least"), F.count("*").alias("copies"), F.min(F.struct("id", "row")).alias("one")).checkpoint()
    # One row of each set carries its n-grams from here on; exact copies stay behind.
    single = grams.where("size(keys) > 0").join(sets.select("one.row"), "row", "left_semi")
    keys = single.select(F.explode("keys").alias("grp"), F.col("set_id").alias("node"), "n", "profile")
    times = keys.groupBy("grp").agg(F.count("*").alias("size")).where("size > 1")
    held = keys.join(times, "grp").checkpoint()
    likely = connected(link_groups(held, _by_profile(percent), percent, postings, held.count() // postings + 1))

    members = single.select(F.col("set_id").alias("node"), "n", "fragments", F.expr("aggregate(fragments, 0L, (s, f) -> s + size(f.grams))").alias("shared"))
    members = members.join(likely.withColumnRenamed("root", "grp"), "node").checkpoint()
    sizes = members.groupBy("grp").agg(F.sum("shared").alias("size"))
    total = members.agg(F.sum("shared")).first()[0] or 0
    links = link_groups(members.drop("shared").join(sizes, "grp"), _by_fragments(percent), percent, grams_a_cell, total // grams_a_cell + 1)

    own = grams.select("id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("set_id")).otherwise(F.col("row")).alias("set_id"))
    return with_components(own, sets, links).select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
