"""Words of many texts as 64-bit hashes, found over whole batches at once.

A word is a run of UTF-8 bytes outside blank, tab and line break signs (0x20, 0x09-0x0D),
with A-Z lower-cased. Two different words share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256)
_LOWER[65:91] += 32
#: A random odd number for each lower-cased byte; none for the signs between words.
BYTE_VALUE = np.where(IS_WORD, mix(_LOWER.astype(np.uint64) + np.uint64(1000)) | np.uint64(1), np.uint64(0))


def text_batches(batch: pa.RecordBatch, column: int, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most_bytes`` of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of an array of texts, and where each text starts (with the end of the last); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[ends[0]:ends[-1]]
    return data, ends - ends[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and how many words each text has."""
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    is_word = IS_WORD[data]
    first = is_word.copy()
    first[1:] &= ~is_word[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    first[heads] = is_word[heads]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts), dtype=np.int64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    weight = mix(np.arange(int(place.max()) + 1, dtype=np.uint64)) | np.uint64(1)
    hashes = mix(np.add.reduceat(BYTE_VALUE[data[starts[0]:]] * weight[place], starts - starts[0]))
    return hashes, np.diff(np.searchsorted(starts, bounds))


def in_parts(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """All batches, cut by ``text_batches``."""
    for batch in batches:
        yield from text_batches(batch, column)
