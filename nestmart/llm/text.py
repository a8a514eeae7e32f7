"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Arrow hands a batch of texts over as one run of bytes with offsets.  Words are found and
hashed over that run, a few megabytes at a time, so memory follows the slice and not the
table; one text longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
#: Bytes hashed at a time; the working arrays of this size stay in the CPU's caches.
HASH_BYTES = 1 << 18


def _byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Anything but a space, a tab or a line break is part of a word.
BETWEEN_SPACES = ~_byte_class((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits and every character beyond ASCII are part of a word.
LETTERS_AND_DIGITS = _byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below count (a view of a table that grows as needed)."""
    table = _powers.get(base)
    if table is None or len(table) < count:
        table = np.full(max(count, HASH_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if count <= 16 * HASH_BYTES:
            _powers[base] = table
    return table[:count]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` reads the hash of any span of values."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return sums


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end); equal spans at different places hash alike."""
    return mix((prefix[ends] - prefix[starts]) * powers(_BASE_INVERSE, len(prefix))[starts])


def text_slices(
    batch: pa.RecordBatch, column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of whole rows with the bytes of their texts and the rows' offsets into them.

    Row i's text is ``data[offsets[i]:offsets[i + 1]]``; a null text has no bytes.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, content = texts.buffers()
    if not len(texts):
        return
    ends = np.frombuffer(places, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(content, dtype=np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield batch.slice(first, last - first), data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


class Words:
    """The words of a slice: byte positions, and the index of each text's first word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray):
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = word_bytes[data]
        new_text = np.zeros(len(data) + 1, dtype=bool)
        new_text[offsets] = True
        before, after = inside[:-1], inside[1:]
        self.starts = np.flatnonzero(after & (~before | new_text))
        self.ends = np.flatnonzero(before & (~after | new_text))
        self.data = data
        #: Text i has the words first[i] to first[i + 1].
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash per word, of other bytes at the same places if data is given."""
        data = self.data if data is None else data
        out = np.empty(len(self.starts), dtype=np.uint64)
        low = 0
        while low < len(out):
            at = self.starts[low]
            high = max(int(np.searchsorted(self.ends, at + HASH_BYTES, side="right")), low + 1)
            sums = prefix_hashes(_BYTE_VALUES[data[at : self.ends[high - 1]]])
            out[low:high] = span_hashes(sums, self.starts[low:high] - at, self.ends[low:high] - at)
            low = high
        return out


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and each text's first run.

    A text of fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(runs)])
    # The runs of text i start at its first words, one after another.
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    out = length.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for step in range(size):
        words = padded[at + step]
        if len(counts) and counts.min() < size:
            words[length <= step] = 0
        out = out * np.uint64(_BASE) + words
    return mix(out), begins
