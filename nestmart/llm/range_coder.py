"""Compression of token ids by an adaptive context-mixing range coder.

Ids are cut into blocks that start with empty contexts and have a checksum of their own.  In
a block the last two ids and the last id each predict the next one, by what followed them
before.  How much of the range either prediction gets adapts to how often it was right in the
same situation: how steady both were, whether they agree and which was right last.  What
neither predicts is coded by its frequency in the chunk.

The blocks of a chunk are coded side by side, one id of each at a time, which lets numpy do
the work.  Whoever encodes knows all ids beforehand and finds every prediction by sorting;
only the range itself is narrowed id by id.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable

import numpy as np

BLOCK_IDS = 2048
_PLAIN = 18  # bits of the frequencies of ids
_LOW = 32  # the range is kept from 2 ** 32 to 2 ** 48; 16 bits leave at a time
_SLOTS = 11  # bits of a block's context tables
_AT_ONCE = 64  # blocks whose predictions are found together
_HEAD = struct.Struct("<III")
_SIZE = struct.Struct("<Q")
#: Different ids that one part can have: each needs a share of the frequencies.
MOST_KNOWN = 1 << (_PLAIN - 1)

# A prediction is 4 * id + how often it was right lately, from 1; -4 if there is none.
_NONE = -4
# What came true: the prediction by two ids, the one by one id, or neither.  A situation has
# three counts in one number: of the first, of the first two and of all.
_COUNT = np.array([(1 << 32) + (1 << 16) + 1, (1 << 16) + 1, 1], dtype=np.int64)
_SITUATIONS = 128


def _first_counts() -> np.ndarray:
    """Counts to start from: one for each prediction that can come true, two for neither."""
    situation = np.arange(_SITUATIONS)
    by_two = (situation >> 3 & 3) > 0
    by_one = ((situation >> 1 & 3) > 0) & (situation & 1 == 0)
    return by_two * _COUNT[0] + by_one * _COUNT[1] + 2 * _COUNT[2]


def _situations(by_two: np.ndarray, by_one: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Numbers of the situations; ``before`` tells what came true for the ids before."""
    return before << 5 | (by_two & 3) << 3 | (by_one & 3) << 1 | (by_two >> 2 == by_one >> 2)


def _learned(predictions: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The predictions to make next time, now that ``ids`` are known."""
    fresh = ids * 4 + 1
    lately = (predictions - fresh).view(np.uint32)  # 0 to 2 if the prediction was right
    return fresh + (lately < 3) + ((lately - 1) < 2)


def _quotient(parts: np.ndarray, by: np.ndarray) -> np.ndarray:
    """``parts // by`` for numbers from 0 to 2 ** 48, which floating point divides exactly enough."""
    return (parts / by).astype(np.int64)


def _context_hashes(known: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots for each id as the last one and as the one before it."""
    ids = np.arange(known, dtype=np.uint64)
    near, far = ids * np.uint64(0x9E3779B97F4A7C15), ids * np.uint64(0xC2B2AE3D27D4EB4F)
    return (near >> np.uint64(64 - _SLOTS)).astype(np.uint16), (far >> np.uint64(64 - _SLOTS)).astype(np.uint16)


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Fewer than 2 ** 18 counts, scaled to sum up to 2 ** 18, none below 1."""
    scaled = counts * ((1 << _PLAIN) - len(counts)) // int(counts.sum()) + 1
    scaled[np.argmax(scaled)] += (1 << _PLAIN) - scaled.sum()
    return scaled


def _digits_to_bytes(digits: np.ndarray) -> bytes:
    """16-bit digits of one block, with what some carry over into the one before."""
    while (over := digits >> 16).any():
        digits &= 0xFFFF
        digits[:-1] += over[1:]
    return digits.astype("<u2").tobytes()


def encode_ids(ids: np.ndarray) -> bytes:
    """A chunk of any ids, as parts of few enough different ones with their sizes before them."""
    if len(ids) > MOST_KNOWN and ids.max() >= MOST_KNOWN and len(np.unique(ids)) > MOST_KNOWN:
        middle = len(ids) // 2 // BLOCK_IDS * BLOCK_IDS
        return encode_ids(ids[:middle]) + encode_ids(ids[middle:])
    part = _encode_part(ids)
    return _SIZE.pack(len(part)) + part


def _in_order(keys: np.ndarray) -> np.ndarray:
    """Flat places of all items, row by row, with equal keys of a row together and in order."""
    rows, length = keys.shape
    return (np.argsort(keys, axis=1, kind="stable") + np.arange(rows)[:, None] * length).reshape(-1)


def _starts(keys: np.ndarray, length: int) -> np.ndarray:
    """Marks where a row or a run of equal keys starts."""
    starts = np.ones(len(keys), dtype=bool)
    np.not_equal(keys[1:], keys[:-1], out=starts[1:])
    starts[::length] = True
    return starts


def _predictions(ids: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """What each slot predicts for each id, from the ids that came to the same slot before."""
    order = _in_order(slots)
    sorted_ids = ids.reshape(-1)[order]
    starts = _starts(slots.reshape(-1)[order], ids.shape[1])
    again = np.zeros(len(order) + 2, dtype=bool)  # the id before was the same, by place + 2
    again[3:] = (sorted_ids[1:] == sorted_ids[:-1]) & ~starts[1:]
    found = np.empty(len(order), dtype=np.int32)
    found[1:] = sorted_ids[:-1] * 4 + 1 + again[2:-1] + (again[2:-1] & again[1:-2])
    found[starts] = _NONE
    out = np.empty_like(found)
    out[order] = found
    return out.reshape(ids.shape)


def _modelled(ids: np.ndarray, near: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What came true for each id of some blocks, and the situation's counts before it."""
    last = np.zeros_like(ids)
    last[:, 1:] = ids[:, :-1]
    second = np.zeros_like(ids)
    second[:, 2:] = ids[:, :-2]
    by_one = _predictions(ids, near[last])
    by_two = _predictions(ids, near[last] ^ far[second])
    came = np.where(by_two >> 2 == ids, 0, np.where(by_one >> 2 == ids, 1, 2)).astype(np.uint8)
    before = np.full_like(came, 2)
    before[:, 1:] = came[:, :-1]
    situations = _situations(by_two, by_one, before).astype(np.uint8)
    order = _in_order(situations)
    sorted_situations = situations.reshape(-1)[order]
    sums = np.zeros(len(order) + 1, dtype=np.int64)
    np.cumsum(_COUNT[came.reshape(-1)[order]], out=sums[1:])
    starts = _starts(sorted_situations, ids.shape[1])
    counts = np.empty(len(order), dtype=np.int64)
    counts[order] = sums[:-1] - sums[np.flatnonzero(starts)][np.cumsum(starts) - 1] + _first_counts()[sorted_situations]
    return came, counts.reshape(ids.shape)


def _numbered(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids in ascending order, each id's place among them, and their counts."""
    if not len(ids) or ids.max() >= len(ids):
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)  # no longer than the ids, and quicker than sorting them
    known = np.flatnonzero(counts)
    return known, (np.cumsum(counts > 0) - 1)[ids], counts[known]


def _encode_part(ids: np.ndarray) -> bytes:
    """The number of ids, the different ones with their frequencies, and the blocks."""
    known, back, counts = _numbered(ids)
    head = zlib.compress(np.concatenate([known.astype("<u4"), counts.astype("<u4")]).tobytes(), 1)
    out = [_HEAD.pack(len(ids), len(known), len(head)), head]
    if not len(ids):
        return b"".join(out)
    frequency = _frequencies(counts)
    below = np.cumsum(frequency) - frequency
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.full(blocks * BLOCK_IDS, int(np.argmax(counts)), dtype=np.int32)
    padded[: len(ids)] = back
    padded = padded.reshape(blocks, BLOCK_IDS)
    hashes = _context_hashes(len(known))
    low, width = np.zeros(blocks, dtype=np.int64), np.full(blocks, 1 << (_LOW + 15), dtype=np.int64)
    digits = np.zeros((blocks, 2 * BLOCK_IDS + 4), dtype=np.int32)
    used = np.zeros(blocks, dtype=np.int64)
    # By id and block: all counts, those of the shares before, and the place in the share.
    total, skipped, start, size = (np.empty((BLOCK_IDS, blocks), dtype=np.int32) for _ in range(4))
    plain = np.empty((BLOCK_IDS, blocks), dtype=bool)
    for first in range(0, blocks, _AT_ONCE):
        some = slice(first, first + _AT_ONCE)
        came, seen = _modelled(padded[some], *hashes)
        by_two, by_either = seen >> 32, seen >> 16 & 0xFFFF
        plain[:, some] = (came == 2).T
        total[:, some] = (seen & 0xFFFF).T
        skipped[:, some] = np.where(came == 2, by_either, np.where(came == 1, by_two, 0)).T
        start[:, some] = np.where(came == 2, below[padded[some]], 0).T
        size[:, some] = np.where(came == 2, frequency[padded[some]], np.where(came == 1, by_either - by_two, by_two)).T
    for step in range(BLOCK_IDS):
        unit = _quotient(width, total[step])
        skip = unit * skipped[step]
        unit = np.where(plain[step], (width - skip) >> _PLAIN, unit)
        low += skip + unit * start[step]
        width = unit * size[step]
        small = np.flatnonzero(width < 1 << _LOW)
        while len(small):
            at, out_now, wider = used[small], low[small], width[small] << 16
            digits[small, at] = out_now >> _LOW
            used[small] = at + 1
            low[small] = (out_now & ((1 << _LOW) - 1)) << 16
            width[small] = wider
            small = small[wider < 1 << _LOW]
    for _ in range(3):
        digits[np.arange(blocks), used] = low >> _LOW
        used += 1
        low = (low & ((1 << _LOW) - 1)) << 16
    content = ids.astype("<u4", copy=False)
    coded = [_digits_to_bytes(digits[b, : used[b]].copy()) for b in range(blocks)]
    sums = [zlib.crc32(content[b * BLOCK_IDS : (b + 1) * BLOCK_IDS]) for b in range(blocks)]
    table = np.array([[len(c) for c in coded], sums], dtype="<u4")
    return b"".join([*out, table.tobytes(), *coded])


def decode_ids(chunk: bytes, damaged: Callable[[int], None] | None = None) -> np.ndarray:
    """The ids of a chunk.

    A block whose checksum fails raises an error, or is reported to ``damaged`` by its number
    in the chunk while all others are still returned.
    """
    found, at = [], 0
    while at < len(chunk):
        (size,) = _SIZE.unpack_from(chunk, at)
        at += _SIZE.size
        found.append(_decode_part(chunk[at : at + size], sum(map(len, found)) // BLOCK_IDS, damaged))
        at += size
    return np.concatenate(found)


def _decode_part(chunk: bytes, before: int, damaged: Callable[[int], None] | None) -> np.ndarray:
    length, n_known, n_head = _HEAD.unpack_from(chunk)
    if not length:
        return np.zeros(0, dtype=np.uint32)
    at = _HEAD.size + n_head
    known, counts = np.frombuffer(zlib.decompress(chunk[_HEAD.size : at]), dtype="<u4").reshape(2, n_known)
    frequency = _frequencies(counts.astype(np.int64))
    below = np.cumsum(frequency) - frequency
    by_place = np.repeat(np.arange(n_known), frequency)
    blocks = -(-length // BLOCK_IDS)
    sizes, sums = np.frombuffer(chunk, dtype="<u4", count=2 * blocks, offset=at).reshape(2, blocks)
    at += 8 * blocks
    n_digits = int(sizes.sum()) // 2
    digits = np.zeros(n_digits + 3 + 2 * BLOCK_IDS, dtype=np.int64)  # a damaged block may read two for each id
    digits[:n_digits] = np.frombuffer(chunk, dtype="<u2", count=n_digits, offset=at)
    place = (np.cumsum(sizes.astype(np.int64)) - sizes) // 2
    near, far = (hashes.astype(np.int64) for hashes in _context_hashes(n_known))
    first_slots = (np.arange(2 * blocks) << _SLOTS).reshape(2, blocks)
    first_situations = np.arange(blocks) * _SITUATIONS
    table = np.full(2 * blocks << _SLOTS, _NONE, dtype=np.int32)
    counts = np.tile(_first_counts(), blocks)
    last = second = np.zeros(blocks, dtype=np.int32)
    came = np.full(blocks, 2, dtype=np.int32)
    width = np.full(blocks, 1 << (_LOW + 15), dtype=np.int64)
    code = (digits[place] << 32) | (digits[place + 1] << 16) | digits[place + 2]
    place += 3
    out = np.empty((BLOCK_IDS, blocks), dtype=np.int32)
    for step in range(BLOCK_IDS):
        slots = first_slots + near[last]
        slots[0] ^= far[second]
        found = table[slots]
        situation = first_situations + _situations(found[0], found[1], came)
        seen = counts[situation]
        unit = _quotient(width, seen & 0xFFFF)
        end_two, end_one = unit * (seen >> 32), unit * (seen >> 16 & 0xFFFF)
        code = np.minimum(code, width - 1)  # only a damaged block has more
        after_two, after_one = code >= end_two, code >= end_one
        came = after_two.astype(np.int32) + after_one
        now = np.where(after_two, found[1], found[0]) >> 2
        start = end_two * after_two
        width, whole = np.where(after_two, end_one - end_two, end_two), width
        # Where neither prediction holds the code, the id is the one whose interval does.
        plain = np.flatnonzero(after_one)
        skip = end_one[plain]
        unit = (whole[plain] - skip) >> _PLAIN
        ids = by_place[np.minimum(_quotient(code[plain] - skip, unit), (1 << _PLAIN) - 1)]
        now[plain], start[plain], width[plain] = ids, skip + unit * below[ids], unit * frequency[ids]
        code -= start
        small = np.flatnonzero(width < 1 << _LOW)
        while len(small):
            at = place[small]
            wider = width[small] << 16
            code[small] = (code[small] << 16) | digits[at]
            place[small] = at + 1
            width[small] = wider
            small = small[wider < 1 << _LOW]
        counts[situation] = seen + _COUNT[came]
        table[slots] = _learned(found, now)
        last, second = now, last
        out[step] = now
    # A damaged block may end anywhere, but has ids of the chunk.
    ids = known[out.T.reshape(-1)[:length]].astype("<u4")
    for b in range(blocks):
        if zlib.crc32(ids[b * BLOCK_IDS : (b + 1) * BLOCK_IDS]) != sums[b]:
            if damaged is None:
                raise ValueError(f"block {before + b} is damaged")
            damaged(before + b)
    return ids
