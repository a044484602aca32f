"""Near copies by MinHash signatures, joined through an inverted index of signature coordinates.

A text's shingles give a signature of ``COORDINATES`` minima. Similar sets agree in a coordinate as often as they share
shingles, so a pair counts as likely when enough coordinates collide. Each signature is posted under its values, and

* prefix: two signatures with enough collisions share one of the few rarest values of each, so only those are posted;
* skip: the longer lists are never walked; the pairs that meet in a short list are looked up in their signatures.

Likely pairs only decide which texts are compared. Links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderstar.llm.components import connected, with_components
from orderstar.llm.link_groups import link_groups
from orderstar.llm.shingle_join import gram_sets
from orderstar.llm.words import in_parts, mix
from orderstar.session import ensure_checkpoint_dir

U64 = np.uint64
COORDINATES = 48
#: Chance that a pair just similar enough has too few collisions.
MISS = 1e-6
#: Members that one task compares: postings by signature, or shingles by set.
POSTINGS, SHINGLES = 50_000, 1_000_000
_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=U64))


def fewest_collisions(percent: int) -> int:
    """Collisions that a pair of this similarity reaches but for a chance of ``MISS``."""
    p, below, count = percent / 100, 0.0, 0
    while True:
        below += comb(COORDINATES, count) * p ** count * (1 - p) ** (COORDINATES - count)
        if below > MISS:
            return count
        count += 1


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 32-bit minima for each set of shingle hashes; the sets must not be empty."""
    found = np.empty((len(sets), COORDINATES), dtype=np.uint32)
    first, held = 0, 0
    for i, s in enumerate(sets, 1):  # a few thousand shingles at a time stay in the processor's cache
        held += len(s)
        if held > 30_000 or i == len(sets):
            shingles = np.concatenate(sets[first:i])
            starts = np.cumsum([0, *map(len, sets[first:i - 1])])
            for c, seed in enumerate(_SEEDS):
                x = (shingles ^ seed) * U64(0xD6E8FEB86659FD93)
                x ^= x >> U64(32)
                x *= U64(0xD6E8FEB86659FD93)
                found[first:i, c] = np.minimum.reduceat((x >> U64(32)).astype(np.uint32), starts)
            first, held = i, 0
    return found


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """Name of each set: the same for equal sets."""
    sizes = np.array([len(s) for s in sets], dtype=U64)
    total = lambda f: np.array([np.add.reduce(f(s), dtype=U64) for s in sets], dtype=U64)
    return (mix(total(lambda s: s) + sizes) + total(mix)).view("<i8")


def sign_texts(rows: DataFrame, words: int) -> DataFrame:
    """``row, id, n, set_id, marks`` for each of ``text, row, id``; ``marks`` is the signature, null without shingles."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 0):
            sets = gram_sets(batch.column(0), words)
            some = [i for i, s in enumerate(sets) if len(s)]
            marks: list = [None] * len(sets)
            for i, mark in zip(some, signatures([sets[i] for i in some]) if some else ()):
                marks[i] = mark.view("<i4")
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array(map(len, sets), pa.int64()), pa.array(_set_ids(sets)), pa.array(marks, pa.list_(pa.int32()))],
                names=["row", "id", "n", "set_id", "marks"])

    return rows.select("text", "row", "id").mapInArrow(sign, "row long, id long, n long, set_id long, marks array<int>")


def likely_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all sets (``set_id, n, marks``) whose signatures collide often enough."""
    enough = fewest_collisions(percent)
    posts = sets.select("set_id", F.posexplode("marks").alias("c", "value")).select(
        "set_id", (F.shiftleft(F.col("c").cast("long"), 32) + F.col("value").cast("long").bitwiseAND(0xFFFFFFFF)).alias("grp"))
    times = posts.groupBy("grp").agg(F.count("*").alias("size")).where("size > 1")
    # Values of one set alone can't collide: they leave that much less to post.
    shared = posts.join(times, "grp").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("size", "grp"))).alias("posts"))
    prefix = F.slice("posts", 1, F.greatest(F.size("posts") - enough + 1, F.lit(0)))
    low = F.expr("unhex(array_join(transform(marks, m -> lpad(hex(m & 255), 2, '0')), ''))")
    posted = (shared.select("set_id", F.explode(prefix).alias("post")).join(sets.select(F.col("set_id").alias("node"), "n", low.alias("marks")), F.col("set_id") == F.col("node"))
              .select("post.grp", "node", "n", "post.size", "marks").checkpoint())

    def collisions(rows: pd.DataFrame):
        marks = np.frombuffer(b"".join(rows["marks"]), np.uint8).reshape(-1, COORDINATES)
        return lambda a, b: np.count_nonzero(marks[a] == marks[b], axis=1) >= enough

    return link_groups(posted, collisions, percent, POSTINGS, posted.count() // POSTINGS + 1)


def confirmed_links(rows: DataFrame, sets: DataFrame, likely: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the sets of each group of likely ones that are similar by their shingles."""
    groups = connected(likely).join(sets.select(F.col("set_id").alias("node"), "n", "row"), "node")
    sizes = groups.groupBy("root").agg(F.sum("n").alias("size"))
    wanted = groups.join(sizes, "root").select("row", F.col("node").alias("of"), F.col("root").alias("grp"), "n", "size").checkpoint()
    count, total = wanted.agg(F.count("*"), F.sum("n")).first()
    wanted = wanted.drop("n")
    texts = rows.select("row", "text").join(F.broadcast(wanted) if count < 500_000 else wanted, "row").select("text", "grp", "of", "size")

    def shingle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 0):
            found = gram_sets(batch.column(0), words)
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(map(len, found), pa.int64()), batch.column(3),
                                              pa.array([s.tobytes() for s in found], pa.binary())], names=["grp", "node", "n", "size", "shingles"])

    def overlap(rows: pd.DataFrame):
        held = [np.frombuffer(s, "<u8") for s in rows["shingles"]]

        def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            both = np.array([len(np.intersect1d(held[i], held[j], assume_unique=True)) for i, j in zip(a.tolist(), b.tolist())])
            sizes = np.array([len(held[i]) + len(held[j]) for i, j in zip(a.tolist(), b.tolist())])
            return 100 * both >= percent * (sizes - both)

        return similar

    members = texts.mapInArrow(shingle, "grp long, node long, n long, size long, shingles binary").checkpoint()
    return link_groups(members, overlap, percent, SHINGLES, (total or 0) // SHINGLES + 1)


def remove_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row ``id_col, n_shingles, component_id, kept`` per document.

    Texts link when their sets of ``words``-word shingles have a Jaccard similarity of ``percent`` hundredths or more;
    ``component_id`` is the smallest id reachable over links, and the document with that id is kept. Words are lower-cased
    (A-Z) runs between blanks and line breaks. A text with fewer words is one shingle; one without words, or a null text,
    has none and links with nothing. Repeated rows each come back. Documents without an id never name a component that has
    one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id")).withColumn("row", F.xxhash64("id", "text"))
    signed = sign_texts(rows, words).checkpoint()
    sets = signed.where("n > 0").groupBy("set_id").agg(F.first("n").alias("n"), F.first("marks").alias("marks"), F.min("row").alias("row"),
                                                       F.min("id").alias("least"), F.count("*").alias("copies")).checkpoint()
    links = confirmed_links(rows, sets, likely_links(sets, percent), words, percent)
    own = signed.select("id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("set_id")).otherwise(F.col("row")).alias("set_id"))
    found = with_components(own, sets, links)
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
