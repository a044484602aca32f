"""SentencePiece encoding with a streaming Viterbi search, and decoding.

The search walks a text once. For each boundary it keeps the best way there, and only
for as many boundaries as the longest piece has characters. Whenever all ways that
can still go on share a boundary, the ids before it are final and leave the window,
so memory doesn't grow with the text.

For unigram models the best way has the largest sum of scores. In a BPE model a way
counts only if its neighbouring pieces withstand merging, which leaves exactly one way
to each boundary: the one that merging would give.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from orderstar.llm.recent import Recent

BLANK = "▁"
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
BPE = 2


class PieceModel:
    """Vocabulary and search of one SentencePiece model with identity normalisation."""

    def __init__(self, model: bytes, remembered: int = 250_000):
        proto = model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces:
            raise ValueError("only models that keep the text as it is are supported")
        self.is_bpe, self.prefix = proto.trainer_spec.model_type == BPE, spec.add_dummy_prefix
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)}
        self.scores = [p.score for p in proto.pieces]
        self.ranks = {piece: self.scores[number] for piece, number in self.ids.items()}
        self.names = [p.piece for p in proto.pieces]
        self.bytes = [next((i for i, p in enumerate(proto.pieces) if p.type == BYTE and p.piece == f"<0x{b:02X}>"), proto.trainer_spec.unk_id)
                      for b in range(256)]
        self.plain = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(BLANK, " ").encode()
                      if p.type in (NORMAL, USER_DEFINED) else b"" for p in proto.pieces]
        self.codes = [number.to_bytes(4, "little") for number in range(len(self.names))]
        self.plain_bytes = pa.array(self.plain, pa.large_binary())
        self.longest = max(map(len, self.ids), default=1)
        # Numbers from ``self.outside`` on stand for what has no id: any sign outside the vocabulary, the start of
        # a text, and signs that pieces hold without being pieces themselves.
        self.outside, self.start = len(self.names), len(self.names) + 1
        signs = sorted({sign for piece in self.ids for sign in piece} - self.ids.keys())
        self.parts = [*self.names, "\0", "", *signs]
        self.sizes = list(map(len, self.parts))
        #: A sign leads to the number of the piece that ends there, if any, and to the signs that go on.
        self.tree: dict = {}
        for piece, number in [*self.ids.items(), *((sign, self.start + 1 + i) for i, sign in enumerate(signs))]:
            node = self.tree
            for sign in piece:
                step = node.setdefault(sign, [None, {}])
                node = step[1]
            step[0] = number
        self.worst = min(self.scores, default=0.0) - 10.0
        # No piece goes on past a word into a blank or holds these signs, so texts can be cut there.
        alone = "".join(c for c in "\n\t\r" if not any(c in piece for piece in self.ids))
        whole = any(BLANK in piece.lstrip(BLANK) for piece in self.ids)
        letters = "A-Za-zÀ-ÖØ-öø-ÿ"
        joined = re.compile(rf"[{letters}]([^{letters}])")
        signs = set(string.punctuation).difference(*(joined.findall(piece) for piece in self.ids))
        words = rf"{BLANK}*[^{BLANK}{re.escape(alone)}]+|{BLANK}+" + (f"|[{re.escape(alone)}]" if alone else "")
        if signs:  # nor does any piece go on from a letter to these
            words = rf"{BLANK}*+[{letters}]++(?=[{BLANK}{re.escape(alone + ''.join(sorted(signs)))}]|\Z)|" + words
        self.cut = re.compile(r"(?s).+" if whole else words)
        self.known = Recent(self.encode_part, remembered, longest=64)
        self.pairs = Recent(self.withstands, 2 * remembered)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging its best pair again and again."""
        parts = list(text)
        ranks = [self.ranks.get(a + b, -math.inf) for a, b in pairwise(parts)]
        while ranks and (best := max(ranks)) > -math.inf:
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            for left in range(max(at - 1, 0), min(at + 1, len(ranks))):
                ranks[left] = self.ranks.get(parts[left] + parts[left + 1], -math.inf)
        return parts

    def withstands(self, pair: int) -> bool:
        """Whether merging leaves two neighbouring pieces apart and whole; ``pair`` is first * number of parts + second."""
        both = [self.parts[number] for number in divmod(pair, len(self.parts))]
        return self.merge("".join(both)) == [piece for piece in both if piece]

    def search(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield start and number of each piece on the best way through ``text``.

        A sign outside the vocabulary is a piece of its own.
        """
        best, totals = {0: self.start}, {0: 0.0}  # by boundary: the piece that ends there, and the sum of scores
        bpe, base, size, tree, pairs, count, longest = self.is_bpe, 0, len(text), self.tree, self.pairs, len(self.parts), self.longest
        for at in range(size):
            node, end, row = tree, at, best[at] * count
            for sign in text[at:at + longest]:
                if sign not in node:
                    break
                number, node = node[sign]
                end += 1
                if number is None:
                    continue
                if bpe:  # only one way to each boundary withstands merging
                    if end not in best and pairs[row + number]:
                        best[end] = number
                    continue
                total = totals[at] + (self.scores[number] if number < self.outside else self.worst)
                if end not in best or total > totals[end]:
                    best[end], totals[end] = number, total
            if end == at:
                best[at + 1] = self.outside
                totals[at + 1] = totals.get(at, 0.0) + self.worst
            if at - base >= 2 * longest:
                front = self.shared(best, [e for e in best if e > at], base)
                if front > base:
                    yield from self.way(best, base, front)
                    for old in [b for b in best if b < front]:
                        del best[old]
                        totals.pop(old, None)
                    base = front
        yield from self.way(best, base, size)

    def shared(self, best: dict[int, int], ends: list[int], base: int) -> int:
        """Last boundary on the ways to all of ``ends``."""
        ways = set(ends)
        while len(ways) > 1:
            far = max(ways)
            ways.discard(far)
            ways.add(far - self.sizes[best[far]] if far > base else base)
        return ways.pop()

    def way(self, best: dict[int, int], base: int, end: int) -> list[tuple[int, int]]:
        pieces = []
        while end > base:
            number = best[end]
            end -= self.sizes[number]
            pieces.append((end, number))
        return pieces[::-1]

    def encode_part(self, part: str) -> bytes:
        codes: list[bytes] = []
        for start, number in self.search(part):
            if number < self.outside:
                codes.append(self.codes[number])
            else:
                codes.extend(self.codes[self.bytes[b]] for b in part[start].encode("utf-8", "surrogatepass"))
        return b"".join(codes)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        if not text:
            return b""
        self.known.clear_unused()
        self.pairs.clear_unused()
        parts = self.cut.findall((BLANK if self.prefix else "") + text.replace(" ", BLANK))
        return b"".join(map(self.known.__getitem__, parts))

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.plain.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text

    def decode_rows(self, rows: pa.ListArray) -> pa.Array:
        """Texts of many rows of ids at once; null or no ids give an empty text."""
        ids = rows.flatten()
        if not len(ids):
            return pa.array([""] * len(rows), pa.string())
        plain = self.plain_bytes.take(ids)
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()])
        # The bytes of all pieces follow each other, so a row's text lies between those of its first and last piece.
        cuts = np.frombuffer(plain.buffers()[1], dtype=np.int64)[ends]
        joined = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(cuts), plain.buffers()[2]])
        try:
            texts = joined.cast(pa.large_string())
        except pa.ArrowInvalid:  # some ids don't form whole signs
            return pa.array([self.decode(row or ()) for row in rows.to_pylist()], pa.string())
        if self.prefix:
            texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
        return texts.cast(pa.string())


@lru_cache(maxsize=1)
def _model(model: bytes) -> PieceModel:
    return PieceModel(model)


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the ids of each whole text as ``array<int>``; a null or empty text has none.

    ``model`` is the content of a SentencePiece model file. Every row stays, repeated rows
    included; a column of the name ``ids_col`` is replaced.
    """
    rows = docs.drop(ids_col)
    if text_col not in rows.columns:
        raise ValueError(f"no column {text_col}")
    at = rows.columns.index(text_col)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                codes = [_model(model).encode(text or "") for text in part.column(at).to_pylist()]
                ends = np.cumsum([0, *(len(c) // 4 for c in codes)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(codes), dtype="<i4")))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*part.schema.names, ids_col])

    return rows.mapInArrow(encode, rows.select("*", F.array().cast("array<int>").alias(ids_col)).schema)


def decode_pieces(rows: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of each row's ids; null or no ids give an empty text. ``text_col`` is replaced if it is there."""
    rows = rows.drop(text_col)
    at = rows.columns.index(ids_col)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                texts = _model(model).decode_rows(part.column(at))
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, text_col])

    return rows.mapInArrow(decode, rows.select("*", F.lit("").alias(text_col)).schema)
