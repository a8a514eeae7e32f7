"""Token ids of many texts at once.

A tokenizer that lower-cases, drops white space and never joins words gives each word the
same ids wherever it stands.  For such a tokenizer a task encodes every distinct word once
and looks the others up; any other tokenizer encodes whole texts.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from nestmart.llm.text import BETWEEN_SPACES, Words, lower_ascii

# Spark already runs a task on every core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Distinct words that a worker remembers before it starts anew.
REMEMBERED_WORDS = 2_000_000


def tokenizer_file(name: str) -> str:
    """The content of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _WordTable:
    """Entry numbers by 64-bit word hash: open addressing, whole arrays at a time."""

    def __init__(self, bits: int = 16):
        self.bits, self.count = bits, 0
        self.keys = np.zeros(1 << bits, dtype=np.uint64)
        self.entries = np.zeros(1 << bits, dtype=np.int32)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The entry of each hash, or -1."""
        slots = self._slots(hashes)
        out = np.where(self.keys[slots] == hashes, self.entries[slots], -1)
        left = np.flatnonzero((out < 0) & (self.keys[slots] != 0))
        slots = slots[left]
        while len(left):
            slots = (slots + 1) & (len(self.keys) - 1)
            here = self.keys[slots]
            same = here == hashes[left]
            out[left[same]] = self.entries[slots[same]]
            on = ~same & (here != 0)
            left, slots = left[on], slots[on]
        return out

    def add(self, hashes: np.ndarray, entries: np.ndarray) -> None:
        """Takes up distinct hashes that aren't in the table."""
        if 2 * (self.count + len(hashes)) > len(self.keys):
            full = self.keys != 0
            hashes = np.concatenate([self.keys[full], hashes])
            entries = np.concatenate([self.entries[full], entries])
            self.__init__(max(self.bits + 1, int(len(hashes)).bit_length() + 2))
        self.count += len(hashes)
        slots = self._slots(hashes)
        while len(hashes):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = hashes[free]
            placed = self.keys[slots] == hashes
            self.entries[slots[placed]] = entries[placed]
            hashes, entries, slots = hashes[~placed], entries[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)


class Encoder:
    """Encodes the texts of a slice; ``add_special_tokens`` is off."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        joined, apart = self._ids(["Ab, cD.  9x"])[0], self._ids(["ab", ",", "cd", ".", "9x"])
        self.by_word = joined == [i for ids in apart for i in ids] and self._ids(["'t  A"])[0] == self._ids(["'t a"])[0]
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.table = _WordTable()
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.bounds = np.zeros(1 << 16, dtype=np.int64)
        self.known = 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if self.known + len(words) + 1 >= len(self.bounds):
            self.bounds = np.concatenate([self.bounds, np.zeros(len(self.bounds) + len(words), dtype=np.int64)])
        encoded = self._ids(words)
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        begin = self.bounds[self.known]
        ends = begin + np.cumsum(lengths)
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + int(ends[-1] - begin), dtype=np.uint32)])
        self.ids[begin : ends[-1]] = np.fromiter((i for ids in encoded for i in ids), np.uint32, count=int(ends[-1] - begin))
        self.bounds[self.known + 1 : self.known + 1 + len(words)] = ends
        self.table.add(hashes, np.arange(self.known, self.known + len(words), dtype=np.int32))
        self.known += len(words)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and the texts' bounds in them."""
        if self.by_word:
            flat, counts = self._by_word(data, offsets)
        else:
            raw = data.tobytes()
            encoded = self._ids([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
            counts = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
            flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, count=int(counts.sum()))
        bounds = np.concatenate([[0], np.cumsum(counts + 1)])
        out = np.full(bounds[-1], end_id, dtype=np.uint32)
        inside = np.ones(len(out), dtype=bool)
        inside[bounds[1:] - 1] = False
        out[inside] = flat
        return out, bounds

    def _by_word(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.known > REMEMBERED_WORDS:
            self._forget()
        # Special tokens are written "<|name|>" and matched with their case.
        special = bool(np.any((data[:-1] == 0x3C) & (data[1:] == 0x7C)))
        words = Words(data, offsets, BETWEEN_SPACES)
        words.starts, words.ends, words.first = _without_stops(data, words)
        hashes = words.hashes(data if special else lower_ascii(data)) | np.uint64(1)
        if special:
            hashes ^= np.uint64(0xA5A5A5A5A5A5A5A4)
        entries = self.table.find(hashes)
        new = np.flatnonzero(entries < 0)
        if len(new):
            fresh, at, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            raw, starts, ends = data.tobytes(), words.starts[new[at]], words.ends[new[at]]
            first = self.known
            self._learn(fresh, [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
            entries[new] = first + back
        begins = self.bounds[entries]
        lengths = self.bounds[entries.astype(np.int64) + 1] - begins
        ends = np.concatenate([[0], np.cumsum(lengths)])
        flat = self.ids[np.repeat(begins - ends[:-1], lengths) + np.arange(ends[-1])]
        return flat, np.diff(ends[words.first])


def _without_stops(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with a full stop or comma after a last letter as a word of its own.

    That leaves fewer distinct words.  Letters are those of ASCII and, in two bytes of UTF-8,
    of the Latin script.
    """
    padded = np.concatenate([np.zeros(3, dtype=np.uint8), data])
    last, before, lead = padded[words.ends + 2], padded[words.ends + 1], padded[words.ends]
    folded = before | 0x20
    sign = (lead == 0xC3) & ((before == 0x97) | (before == 0xB7))  # the signs for times and divided by
    dotted = (lead == 0xC4) & (before == 0xB0)  # a capital that ends in a combining dot in lower case
    latin = (before >= 0x80) & (lead >= 0xC3) & (lead <= 0xC9) & ~sign & ~dotted
    letter = ((folded >= 0x61) & (folded <= 0x7A)) | latin
    split = ((last == 0x2E) | (last == 0x2C)) & letter & (words.ends - words.starts >= 2)
    shift = np.concatenate([[0], np.cumsum(split)])
    at = np.arange(len(split)) + shift[:-1]
    starts = np.empty(len(split) + shift[-1], dtype=np.int64)
    ends = np.empty_like(starts)
    starts[at], ends[at] = words.starts, words.ends - split
    stop = at[split] + 1
    starts[stop], ends[stop] = words.ends[split] - 1, words.ends[split]
    return starts, ends, words.first + shift[words.first]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer; what it learned serves later tasks too."""
    return Encoder(definition)

