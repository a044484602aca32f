"""Languages of a document as a mixture, inferred from its letter sequences.

Training counts hashed sequences of up to three letters for each language. For a
document, expectation-maximisation finds the share of each language that explains its
sequences best. The set of languages is then thinned out: a language stays only if it
raises the log likelihood by more than a penalty that grows with the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orderstar.llm.words import in_parts, mix

UNKNOWN = "und"
CELLS = 1 << 16
NOT_LETTERS = re.compile(r"[\W\d_]+")


class LanguageModel(NamedTuple):
    """Log probability of each hashed letter sequence (rows) in each language (columns)."""

    languages: tuple[str, ...]
    log_p: np.ndarray


def letter_cells(text: str) -> np.ndarray:
    """Hashed sequences of one to three signs, with a blank on both sides of each word."""
    letters = NOT_LETTERS.sub(" ", text.lower()).strip()
    if not any(map(str.isalpha, letters)):  # signs such as ½ and Ⅷ are numbers
        return np.empty(0, dtype=np.uint16)
    signs = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    pairs = (signs[:-1] << np.uint64(21)) | signs[1:]
    codes = np.concatenate([signs[1:-1], pairs, (pairs[:-1] << np.uint64(21)) | signs[2:]])
    return (mix(codes) & np.uint64(CELLS - 1)).astype(np.uint16)


def train_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the letter sequences of every labelled text; rows without text or language are left out.

    Only one row per language and cell reaches the driver, however many texts there are.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in in_parts(batches, 0):
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                cells = letter_cells(text)
                total = totals.setdefault(lang, np.zeros(CELLS, dtype=np.int64))
                total += np.bincount(cells, minlength=CELLS) if len(cells) > 4096 else 0
                if len(cells) <= 4096:
                    np.add.at(total, cells, 1)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(at), pa.string()), "cell": at.astype(np.int32), "n": total[at]})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((CELLS, len(languages)), 0.5)
    column = {lang: i for i, lang in enumerate(languages)}
    table[counts["cell"].to_numpy(dtype=np.int64), counts["lang"].map(column).to_numpy(dtype=np.int64)] += counts["n"].to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def infer_shares(cells: list[np.ndarray], model: LanguageModel, penalty: float, rounds: int = 30) -> np.ndarray:
    """Share of each language in each document (documents x languages); all must have letters."""
    distinct = [np.unique(c, return_counts=True) for c in cells]
    starts = np.cumsum([0, *(len(c) for c, _ in distinct[:-1])])
    owner = np.repeat(np.arange(len(cells)), [len(c) for c, _ in distinct])
    count = np.concatenate([n for _, n in distinct]).astype(np.float64)
    log_p = model.log_p[np.concatenate([c for c, _ in distinct])].astype(np.float64)
    top = log_p.max(axis=1)
    p = np.exp(log_p - top[:, None])
    total = np.add.reduceat(count, starts)

    def fit(docs: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares and log likelihood after expectation-maximisation; languages at zero stay out."""
        take = np.isin(owner, docs) if len(docs) < len(cells) else slice(None)
        n, likely = count[take], p[take]
        size = np.bincount(owner[take], minlength=len(cells))[docs]
        begin, who = np.concatenate([[0], np.cumsum(size)[:-1]]), np.repeat(np.arange(len(docs)), size)
        for _ in range(rounds):
            joint = likely * shares[who]
            new = np.add.reduceat(joint * (n / joint.sum(axis=1))[:, None], begin) / total[docs][:, None]
            moved, shares = np.abs(new - shares).max(), new
            if moved < 1e-3:
                break
        mixed = np.log((likely * shares[who]).sum(axis=1)) + top[take]
        return shares, np.add.reduceat(n * mixed, begin)

    docs = np.arange(len(cells))
    shares, fitness = fit(docs, np.full((len(cells), len(model.languages)), 1 / len(model.languages)))
    cost = penalty * np.log1p(total)
    # Most documents have one language: if the best one alone loses less than a penalty, no set does better.
    alone = np.add.reduceat(count[:, None] * log_p, starts)
    single = alone.max(axis=1) >= fitness - cost
    shares[single] = np.eye(len(model.languages))[alone[single].argmax(axis=1)]
    open_ = docs[~single]
    while len(open_):
        tried = np.where(shares[open_] > 0, shares[open_], np.inf)
        fewer = shares[open_].copy()
        fewer[np.arange(len(open_)), tried.argmin(axis=1)] = 0
        left = fewer.sum(axis=1) > 0
        open_, fewer = open_[left], fewer[left]
        if not len(open_):
            break
        fewer, fit_fewer = fit(open_, fewer / fewer.sum(axis=1)[:, None])
        better = fit_fewer >= fitness[open_] - cost[open_]
        open_ = open_[better]
        shares[open_], fitness[open_] = fewer[better], fit_fewer[better]
    return shares


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", penalty: float = 5.0) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_shares`` to every row.

    ``lang_pred`` is the language with the largest share, ties to the first by name, and ``score``
    its share. ``lang_shares`` maps each language that is kept to its share. A null text or one
    without a letter is ``und`` with score 0 and no shares, as is every text if nothing was learned.
    Input columns of those names are replaced.
    """
    added = ("lang_pred", "score", "lang_shares")
    rows = docs.drop(*(set(added) - {text_col}))
    at = rows.columns.index(text_col)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, at):
            cells = [letter_cells(text or "") for text in batch.column(at).to_pylist()]
            known = [i for i, c in enumerate(cells) if len(c)] if model.languages else []
            names, scores, shares = [UNKNOWN] * len(cells), [0.0] * len(cells), [[] for _ in cells]
            if known:
                for i, share in zip(known, infer_shares([cells[i] for i in known], model, penalty)):
                    best = int(share.argmax())
                    names[i], scores[i] = model.languages[best], min(1.0, float(share[best]))
                    shares[i] = [(model.languages[k], float(share[k])) for k in np.flatnonzero(share)]
            new = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(shares, pa.map_(pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *added])

    schema = rows.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"),
                         F.create_map().cast("map<string,double>").alias("lang_shares")).schema
    return rows.mapInArrow(identify, schema)
