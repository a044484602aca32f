"""Token id files: one Zstandard frame per document, closed by a seek table.

Layout of a file, readable by any Zstandard decoder:

* one independent frame per document, holding its ids as little-endian unsigned integers;
* a skippable frame with the width of an id in bytes and every document's id;
* the seek table of the public seekable Zstandard format: compressed size, plain size and
  checksum (low half of XXH64) of every frame, so a reader fetches and checks single documents.

Spark range-partitions the documents by id, so the files in order hold all documents in
order. A manifest beside them lists the files of finished tasks only; what a lost task
left is never read.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from tokenizers import Tokenizer

from orderstar.llm.recent import Recent

INDEX_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
NO_ID = -(2**63)
SPACE = r"\t-\r \x85\xa0  -     　"

#: Byte-level pre-tokenizers always cut here: before the last white space in front of other text, and after
#: it unless it is a blank, and between a letter and a sign. So each piece has its own ids wherever it stands.
PIECES = re.compile(rf" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[{SPACE}!-/:-@\[-`{{-~]|\Z)| ?[^{SPACE}]+|[{SPACE}]+(?=[{SPACE}][^{SPACE}])|[{SPACE}]+")


#: Letters of every Unicode version. A byte-level pre-tokenizer keeps a run of them, with a blank before, in one part.
WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ώЀ-ҁ]+")


def _byte_signs() -> dict[int, str]:
    """The sign by which byte-level vocabularies write each byte: itself if it is visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(256 + place) for place, byte in enumerate(hidden)}


BYTE_SIGNS = _byte_signs()


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece once while it is remembered."""

    def __init__(self, tokenizer_json: str, remembered: int = 400_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        ids = range(max(self.tokenizer.get_vocab().values(), default=0) + 1)
        self.dtype = np.dtype("<u2" if len(ids) <= 1 << 16 else "<u4")
        self.codes = [number.to_bytes(self.dtype.itemsize, "little") for number in ids]
        self.known = Recent(self._one, remembered)
        self.model = self.tokenizer.model
        spec = json.loads(tokenizer_json)
        cut = spec["pre_tokenizer"] or {}
        #: Whether nothing but the pre-tokenizer's cuts stands between a text and the model.
        self.direct = (spec["normalizer"] is None and cut.get("type") == "ByteLevel" and not cut["add_prefix_space"]
                       and all(token["special"] for token in spec["added_tokens"]))

    def _one(self, piece: str) -> bytes:
        if self.direct and WORD.fullmatch(piece):  # one part: the model alone gives the same ids at a fifth of the time
            signs = piece.replace(" ", BYTE_SIGNS[32]) if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_SIGNS)
            ids = [token.id for token in self.model.tokenize(signs)]
        else:
            ids = self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids
        return b"".join([self.codes[number] for number in ids])

    def encode(self, texts: list[str]) -> list[bytes]:
        self.known.clear_unused()
        return [b"".join(map(self.known.__getitem__, PIECES.findall(text))) for text in texts]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_json)


class FrameWriter:
    """Writes documents to one file and ends it with the id index and the seek table."""

    def __init__(self, stream, dtype: np.dtype):
        self.stream, self.dtype = stream, dtype
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.ids: list[int] = []
        self.table: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, codes: bytes) -> None:
        frame = self.compressor.compress(codes)
        self.stream.write(frame)
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.table.append((len(frame), len(codes), xxhash.xxh64_intdigest(codes) & 0xFFFFFFFF))

    def close(self) -> None:
        index = struct.pack("<B", self.dtype.itemsize) + np.array(self.ids, dtype="<i8").tobytes()
        self.stream.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        self.table.append((len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        entries = np.array(self.table, dtype="<u4").tobytes()
        self.stream.write(struct.pack("<II", TABLE_MAGIC, len(entries) + 9) + entries
                          + struct.pack("<IBI", len(self.table), CHECKSUMS, FOOTER_MAGIC))
        self.stream.close()


def read_frames(file, only: set[int] | None = None) -> Iterator[tuple[int | None, int, np.ndarray | None]]:
    """Yield ``(doc_id, number of ids, ids)`` of each document of a seekable file, in order.

    With ``only``, other documents' frames are neither fetched nor decompressed, and their ids are None.
    """
    size = file.size()
    frames, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != FOOTER_MAGIC or not flags & CHECKSUMS:
        raise ValueError("not a seekable file with checksums")
    table = np.frombuffer(file.read_at(frames * 12, size - 9 - frames * 12), dtype="<u4").reshape(frames, 3).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(table[:, 0])])
    index = file.read_at(int(table[-1, 0]) - 8, int(starts[-2]) + 8)
    width, ids = index[0], np.frombuffer(index[1:], dtype="<i8")
    decompressor = zstandard.ZstdDecompressor()
    for doc_id, start, (packed, plain, check) in zip(ids.tolist(), starts.tolist(), table.tolist()):
        named = None if doc_id == NO_ID else doc_id
        if only is not None and named not in only:
            yield named, plain // width, None
            continue
        codes = decompressor.decompress(file.read_at(packed, start), max_output_size=plain)
        if len(codes) != plain or xxhash.xxh64_intdigest(codes) & 0xFFFFFFFF != check:
            raise ValueError(f"frame of document {named} is damaged")
        yield named, plain // width, np.frombuffer(codes, dtype=f"<u{width}")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int | None, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode whole texts and write them under ``folder``, a new folder that all executors reach.

    A null text counts as empty, and ``end_id`` closes every document. Documents go in the order of their
    ids, null ids first; repeated rows each keep a frame. An empty table writes only an empty manifest.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, writer, tokens = _encoder(tokenizer_json), TaskContext.get(), None, 0
        end = b"" if end_id is None else np.array([end_id], dtype=encoder.dtype).tobytes()
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.zst"
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [text or "" for text in part.column(1).to_pylist()]
                if writer is None and texts:
                    store, path = _open(folder)
                    writer = FrameWriter(store.open_output_stream(f"{path}/{name}", compression=None), encoder.dtype)
                for doc_id, codes in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    writer.add(doc_id, codes + end)
                    tokens += len(codes + end) // encoder.dtype.itemsize
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "file": [name], "tokens": [tokens]},
                                             schema=pa.schema([("part", pa.int32()), ("file", pa.string()), ("tokens", pa.int64())]))

    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text")))
    ordered.mapInArrow(write, "part int, file string, tokens long").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, only: Iterable[int] | None = None) -> DataFrame:
    """Read documents back as ``doc_id, start, ids``.

    ``start`` is the number of ids in all documents before, ``ids`` the document's ids as little-endian
    unsigned 32-bit integers. ``only`` names the documents to fetch.
    """
    wanted = None if only is None else set(only)
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])
    arrow = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _open(folder)
                held, size, start = [], 0, row["start"]
                with store.open_input_file(f"{path}/{row['file']}") as file:
                    for doc_id, n, ids in read_frames(file, wanted):
                        if ids is not None:
                            held.append((doc_id, start, ids.astype("<u4").tobytes()))
                            size += 4 * n
                        start += n
                        if size > 4_000_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

    # One row per file: the manifest stays small however many documents there are.
    files = spark.read.schema("part int, file string, tokens long").parquet(f"{folder}/manifest")
    starts = files.select("part", "file", F.expr("sum(tokens) over (order by part) - tokens").alias("start"))
    return starts.repartition(max(1, files.count())).mapInArrow(read, schema)
