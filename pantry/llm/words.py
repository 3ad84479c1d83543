"""Words, their hashes and runs of them, computed for whole Arrow columns at once.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All of those are single
bytes in UTF-8, so words are found on the encoded bytes without decoding
anything. Hashes are 64-bit polynomial hashes taken from running sums, so
the cost per word does not depend on how long the words or runs are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20  # text handled at once; the arrays below take about 40 times this
BLOCK_BYTES = 4 << 20  # text whose words meet in one block; a task needs about 50 times this
SEPARATORS = b" \t\n\x0b\x0c\r"

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_PLAIN_WORD = np.zeros(256, bool)
_PLAIN_WORD[[c for c in range(256) if chr(c).isalnum() and c < 128 or c >= 128]] = True
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        have = np.full(n + n // 8, np.uint64(base % 2**64))  # some more than asked for, as the next texts may be a little longer
        have[0] = 1
        _powers[name] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each range, equal for equal contents wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", _BASE, len(values)), out=sums[1:])
    back = _power("down", pow(_BASE, -1, 2**64), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts in order; text i has words first[i] to first[i + 1].

    Word j is the bytes starts[j] to ends[j] of ``raw``, the texts' UTF-8.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    raw: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hash, text, word position) of every run of n consecutive words within one text."""
        per_text = np.maximum(self.counts() - (n - 1), 0)
        text = np.repeat(np.arange(len(per_text)), per_text)
        at = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        start = self.first[text] + at
        return _range_hashes(self.hashes, start, start + n), text, at


def split_words(texts: pa.Array, plain: bool = False, other_case: bool = True) -> Words:
    """Words of a string column; a null text has none.

    With ``plain``, ASCII punctuation separates words too, and upper and
    lower case count the same, those of A-Z alone without ``other_case``.
    """
    is_word = _PLAIN_WORD if plain else _IS_WORD
    texts = texts.cast(pa.large_string()).fill_null("")
    if plain and other_case:
        texts = pc.utf8_lower(texts)
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if data and edges[-1] > edges[0] else np.zeros(0, np.uint8)
    raw = _LOWER[raw] if plain else raw
    edges = edges - edges[0]
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = is_word[raw]
    begins, stops = inside.copy(), np.zeros(len(raw) + 1, bool)
    begins[1:] &= ~inside[:-1]
    stops[1:] = inside[:-1] & ~inside[1:]
    inner = edges[1:-1]
    inner = inner[(inner > 0) & (inner < len(raw))]
    begins[inner] = inside[inner]  # a word never runs on into the next text
    stops[inner] = inside[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(_range_hashes(_BYTE[raw], starts, ends), np.searchsorted(starts, edges), starts, ends, raw)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text, so memory does not follow the batch size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column).cast(pa.large_string())
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
        block = (ends[1:] - ends[0]) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            yield batch.slice(low, high - low)


def block_count(docs: DataFrame) -> int:
    """How many blocks to deal the texts' words into, so that a block stays the same size however many texts there are."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BLOCK_BYTES))


def pack(values: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest bytes first, so that small numbers compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def squeeze(values: np.ndarray) -> bytes:
    """Packed numbers, compressed: takes a tenth less than what Spark's own compression makes of them."""
    data = pack(values)
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unsqueeze(data: bytes, dtype: type) -> np.ndarray:
    return unpack(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), dtype)


def text_tags(texts: pa.Array) -> np.ndarray:
    """CRC-32 of each text: with the document's id it tells apart rows that share the id."""
    return np.array([zlib.crc32(t.as_buffer()) if t.is_valid else 0 for t in texts.cast(pa.large_string())], np.uint32)
