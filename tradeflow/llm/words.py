"""Words and word shingles of whole texts as 64-bit hashes, a batch of texts at a time.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  A-Z are lower-cased first.  All separators are single bytes in
UTF-8, so words are found and hashed on the bytes of an Arrow batch without making a
Python string of any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Texts are hashed in blocks of about this many bytes, so memory does not depend on batch size.
BLOCK_BYTES = 1 << 18

#: Rows of text handed to a Python worker at once.
BATCH_ROWS = 500

_SEPARATORS = b" \t\n\v\f\r"
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of several texts: hashes in order, and where each text's words begin and end."""

    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray


def for_python(docs: DataFrame) -> DataFrame:
    """``docs``, to be handed to Python workers in batches that suit whole texts.

    Sets the session's Arrow batch size: 10,000 long texts at once, the default, would fill a
    worker's memory.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return docs


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _byte_codes() -> np.ndarray:
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    return mix(lower + np.uint64(1))


_CODES = _byte_codes()
#: Bytes of words: all but white space, and letters alone (with everything beyond ASCII).
VISIBLE = np.array([b not in _SEPARATORS for b in range(256)])
LETTERS = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES * 2)
        inverse = pow(int(_BASE), -1, 1 << 64)
        for k, base in enumerate((_BASE, np.uint64(inverse))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0][:n], _powers[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` and each text's offsets in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    off = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or off[-1] == off[0]:
        return np.zeros(0, dtype=np.uint8), off - off[0]
    return np.frombuffer(data, dtype=np.uint8)[off[0]:off[-1]], off - off[0]


def text_blocks(batch: pa.RecordBatch, column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows with about ``limit`` bytes of text each."""
    if batch.num_rows == 0:
        return
    _, off = text_bytes(batch.column(batch.schema.get_field_index(column)))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(off, off[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def hash_words(texts: pa.Array, alphabet: np.ndarray = VISIBLE) -> Words:
    """Hash every word of ``texts``: each run of bytes that ``alphabet`` marks."""
    data, off = text_bytes(texts)
    n = len(data)
    if n == 0:
        none = np.zeros(len(off) - 1, dtype=np.int64)
        return Words(np.zeros(0, dtype=np.uint64), none, none)
    word = alphabet[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    filled = off[1:] > off[:-1]
    heads, tails = off[:-1][filled], off[1:][filled] - 1
    begins[heads] = word[heads]
    ends[tails] = word[tails]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverse = _powers_to(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * inverse[begins]
                 + (ends - begins).astype(np.uint64))
    return Words(hashes, np.searchsorted(begins, off[:-1]), np.searchsorted(begins, off[1:]))


def shingles(words: Words, size: int) -> Words:
    """Hashes of every ``size`` consecutive words of a text.

    A text of fewer words, but at least one, gives one shingle of all its words.
    """
    n = words.last - words.first
    counts = np.where(n >= size, n - size + 1, (n > 0).astype(np.int64))
    last = np.cumsum(counts)
    first = last - counts
    at = np.repeat(words.first - first, counts) + np.arange(last[-1] if len(last) else 0)
    end = np.repeat(words.last, counts)
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        inside = at + k < end
        part = words.hashes[np.minimum(at + k, max(len(words.hashes) - 1, 0))]
        out = mix(out + np.uint64(k + 1)) + np.where(inside, part, np.uint64(0))
    return Words(mix(out), first, last)
