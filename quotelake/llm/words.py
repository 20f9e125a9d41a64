"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow column.

All separators are ASCII, and every byte of a longer UTF-8 character is 0x80 or above, so word
borders can be found on bytes. Hashes are 64-bit polynomials over prefix sums: the hash of any
stretch of bytes or words costs one subtraction and one multiplication, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
"""Bytes of words that end at white space: ``[^\\x20\\x09-\\x0D]+``."""

ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
"""Bytes of lower-cased words of letters and digits: ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+``."""

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

BLOCK_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (an invertible finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hashes of stretches ``[start, end)`` of one array of 64-bit values."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, values: np.ndarray, base: int = 0x9E3779B97F4A7C13):
        self.inverse, power = self._tables(base, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], out=self.sums[1:])

    @classmethod
    def _tables(cls, base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Powers of the odd ``base`` and of its inverse modulo 2**64, kept between blocks."""
        have = cls._powers.get(base)
        if have is None or len(have[0]) < n:
            size = max(n, 1 << 16)
            tables = []
            for factor in (pow(base, -1, 1 << 64), base):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                tables.append(np.cumprod(steps, dtype=np.uint64))
            have = (tables[0], tables[1])
            if n <= 4 * BLOCK_BYTES:
                cls._powers[base] = have
        return have

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class Words:
    """The words of a block of texts.

    ``start`` and ``end`` are byte positions in ``data``; text ``i`` holds the words
    ``first[i]`` to ``first[i + 1]`` and the bytes ``offsets[i]`` to ``offsets[i + 1]``.
    A null text has no bytes and no words.
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray = SPACED, lower: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
        self.data = LOWER[raw] if lower else raw
        self.offsets = bounds - bounds[0]
        mask = inside[self.data]
        opens, closes = mask.copy(), mask.copy()
        opens[1:] &= ~mask[:-1]
        closes[:-1] &= ~mask[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(mask))]
        opens[cuts] = mask[cuts]
        closes[cuts - 1] = mask[cuts - 1]
        self.mask = mask
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)
        self._bytes: Rolling | None = None

    @property
    def bytes(self) -> Rolling:
        if self._bytes is None:
            self._bytes = Rolling(BYTE_VALUES[self.data])
        return self._bytes

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        return self.bytes.of(self.start, self.end)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.count)), self.count)

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """All words with one space after each, and where every word begins (one entry more than
        words). The space after the last word of a text is a line feed."""
        at = np.concatenate([[0], np.cumsum(self.end - self.start + 1)])
        joined = np.full(int(at[-1]), 0x20, np.uint8)
        inside = np.ones(len(joined), bool)
        inside[at[1:] - 1] = False
        joined[inside] = self.data[self.mask]
        joined[at[self.first[1:][self.count > 0]] - 1] = 0x0A
        return joined, at

    def windows(self, length: int) -> np.ndarray:
        """First words of all windows of ``length`` words that lie within one text."""
        at = np.arange(max(0, len(self.start) - length + 1))
        last = np.repeat(self.first[1:], self.count)[: len(at)]
        return at[at + length <= last]

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of one value per byte over each text."""
        return sums_between(flags, self.offsets)


def sums_between(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[cuts])


def covered(starts: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window that begins at one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a column into runs of rows with about ``most`` bytes of text; a longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)) if len(texts) else np.zeros(0)
    at, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > at and total + size > most:
            yield at, i
            at, total = i, 0
        total += size
    if at < len(texts):
        yield at, len(texts)
