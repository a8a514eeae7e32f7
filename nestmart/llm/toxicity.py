"""Toxicity of texts by how well they compress.

Two zstandard dictionaries are trained, one on ordinary text and one on what is typical of
toxic text.  A few words at a time, a text is compressed twice: with the ordinary dictionary,
and with the toxic one in front of it.  Words that only the second explains take fewer bytes
there.  How many windows save at least a threshold of bytes, compared with how many do in
ordinary texts, becomes a probability by a logistic curve.  Threshold and curve are calibrated
on labelled texts that the dictionaries used for it have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestmart.llm.text import BETWEEN_SPACES, Words, lower_ascii, text_slices

#: At most so many ordinary and half as many toxic texts are sampled to fit the model, and so
#: many characters of each are used.  Scoring reads whole texts.
FIT_TEXTS = 3_000
FIT_CHARACTERS = 20_000

WINDOW_WORDS = 6
#: Windows compressed in one call.
WINDOWS_AT_ONCE = 1 << 14
ORDINARY_BYTES = 30_000
TOXIC_BYTES = 2_000
#: A word is typical of toxic texts if it is in so many more than chance would have it, in
#: standard deviations, and in three at least.
TYPICAL = 4.0
_LEVEL = 12
_SPACES = np.where(BETWEEN_SPACES, np.arange(256), 0x20).astype(np.uint8)


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, the bytes a window must save, the share of ordinary windows that do, and the curve."""

    ordinary: bytes
    toxic: bytes
    least_saving: int = 1
    usual_share: float = 0.0
    curve: tuple[float, float] = (0.0, 0.0)

    def probability(self, savings: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """``savings`` has a row per text: how many of its windows save 0, 1, 2 ... bytes or more."""
        unusual = _unusual(savings[:, self.least_saving], windows, self.usual_share)
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * unusual, -30, 30)))


#: Savings beyond this count as this.
MOST_SAVED = 8


def _unusual(hits: np.ndarray, windows: np.ndarray, share: float) -> np.ndarray:
    """How far the hits exceed those of ordinary texts of the same length."""
    return np.arcsinh((hits - share * windows) / np.sqrt(share * windows + 0.1))


class _Compressor:
    def __init__(self, dictionary: bytes):
        settings = {"format": zstandard.FORMAT_ZSTD1_MAGICLESS, "write_content_size": 0, "write_dict_id": 0}
        content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=_LEVEL)
        parameters = zstandard.ZstdCompressionParameters.from_level(_LEVEL, **settings)
        self.compressor = zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)

    def sizes(self, windows: list[bytes]) -> np.ndarray:
        lengths = np.fromiter(map(len, windows), dtype=np.uint64, count=len(windows))
        segments = np.stack([np.cumsum(lengths) - lengths, lengths], axis=1)
        packed = zstandard.BufferWithSegments(b"".join(windows), segments.tobytes())
        compressed = self.compressor.multi_compress_to_buffer(packed, threads=1)
        return np.fromiter(map(len, compressed), dtype=np.int64, count=len(windows))


@lru_cache(maxsize=4)
def _compressors(ordinary: bytes, toxic: bytes) -> tuple[_Compressor, _Compressor]:
    return _Compressor(ordinary), _Compressor(toxic + ordinary)


def window_savings(model: ToxicityModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, how many windows save 0 to 8 bytes or more, and how many it has."""
    plain, aware = _compressors(model.ordinary, model.toxic)
    # Text known to both lets every window compress, so that the last few bytes show.
    known = model.ordinary[-64:-32] + b" "
    data = _SPACES[lower_ascii(data)]
    words = Words(data, offsets, BETWEEN_SPACES)
    windows = -(-words.counts // WINDOW_WORDS)
    text = np.repeat(np.arange(len(windows)), windows)
    at = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    first = words.first[text] + at * WINDOW_WORDS
    last = np.minimum(first + WINDOW_WORDS, words.first[text + 1]) - 1
    raw = data.tobytes()
    saved = np.zeros((len(windows), MOST_SAVED + 1), dtype=np.int64)
    for low in range(0, len(text), WINDOWS_AT_ONCE):
        here = slice(low, low + WINDOWS_AT_ONCE)
        places = zip(words.starts[first[here]].tolist(), words.ends[last[here]].tolist(), strict=True)
        pieces = [known + raw[a:b] + b" " for a, b in places]
        gain = np.clip(plain.sizes(pieces) - aware.sizes(pieces), 0, MOST_SAVED)
        np.add.at(saved, (text[here], gain), 1)
    return np.cumsum(saved[:, ::-1], axis=1)[:, ::-1], windows


def _words_of(text: bytes) -> list[bytes]:
    return [word.strip(b".,;:!?\"'()[]") for word in text.lower().split()]


def _typical_words(ordinary: list[bytes], toxic: list[bytes]) -> set[bytes]:
    """The words that many more toxic texts have than their share."""
    usual, found = (Counter(w for text in texts for w in set(_words_of(text))) for texts in (ordinary, toxic))

    def typical(word: bytes, count: int) -> bool:
        by_chance = len(toxic) * (usual[word] + 1) / (len(ordinary) + 1)
        return count >= 3 and count - by_chance > TYPICAL * (by_chance + 1) ** 0.5

    return {word for word, count in found.items() if word and typical(word, count)}


def _trained(samples: list[bytes], size: int, segment: int) -> bytes:
    """A dictionary for the samples; few samples are one themselves."""
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=6).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


def _dictionaries(ordinary: list[bytes], toxic: list[bytes]) -> ToxicityModel:
    typical = _typical_words(ordinary, toxic)
    samples = [b" ".join(w for w in _words_of(text) if w in typical) + b" " for text in toxic]
    pieces = []
    for text in ordinary:
        words = text.lower().split()
        pieces += [b" ".join(words[k : k + 8]) for k in range(0, len(words), 8)]
    # Every piece of a sample weighs the same, so take them evenly.
    pieces = pieces[:: len(pieces) // 60_000 + 1]
    return ToxicityModel(
        _trained(pieces, ORDINARY_BYTES, 32).rjust(64), _trained([s for s in samples if len(s) > 7], TOXIC_BYTES, 24)
    )


def _savings_of(model: ToxicityModel, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    return window_savings(model, np.frombuffer(b"".join(texts), dtype=np.uint8), offsets)


def _fit_curve(x: np.ndarray, toxic: np.ndarray) -> tuple[tuple[float, float], float]:
    """A logistic curve by Newton's method, never falling, and its loss."""
    design, weights = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)
    ridge = np.diag([1e-6, 1e-2])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (toxic - p) - ridge @ weights
        weights = weights + np.linalg.solve((design.T * (p * (1 - p) + 1e-9)) @ design + ridge, slope)
    weights[1] = max(weights[1], 0.0)
    p = np.clip(1 / (1 + np.exp(-np.clip(design @ weights, -30, 30))), 1e-9, 1 - 1e-9)
    return (float(weights[0]), float(weights[1])), float(-np.mean(np.where(toxic, np.log(p), np.log(1 - p))))


def fit_toxicity(texts: list[str], toxic: list[bool]) -> ToxicityModel:
    """A model from labelled texts.

    The texts are halved; each half is scored with dictionaries of the other to choose the
    threshold and the curve.  Without texts of both kinds every score is the share of toxic ones.
    """
    content, labels = [text.encode() for text in texts], np.array(toxic, dtype=bool)
    share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-6, 1 - 1e-6))

    def dictionaries(chosen: np.ndarray) -> ToxicityModel:
        picked = [(content[k], labels[k]) for k in np.flatnonzero(chosen)]
        return _dictionaries([t for t, bad in picked if not bad], [t for t, bad in picked if bad])

    if labels.all() or not labels.any():
        return ToxicityModel(b" " * 64, b"", curve=(float(np.log(share / (1 - share))), 0.0))
    half = np.zeros(len(labels), dtype=bool)
    for kind in (True, False):
        half[np.flatnonzero(labels == kind)[::2]] = True
    savings = np.zeros((len(labels), MOST_SAVED + 1), dtype=np.int64)
    windows = np.zeros(len(labels), dtype=np.int64)
    for part in (half, ~half):
        if part.any():
            savings[part], windows[part] = _savings_of(dictionaries(~part), [content[k] for k in np.flatnonzero(part)])
    fits = []
    for least in range(1, MOST_SAVED + 1):
        usual = float(savings[~labels, least].sum() / max(windows[~labels].sum(), 1))
        curve, loss = _fit_curve(_unusual(savings[:, least], windows, usual), labels)
        fits.append((loss, least, usual, curve))
    _, least, usual, curve = min(fits)
    model = dictionaries(np.ones(len(labels), dtype=bool))
    return ToxicityModel(model.ordinary, model.toxic, least, usual, curve)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, limit: int = FIT_TEXTS, id_column: str = "doc_id", text_column: str = "text"
) -> tuple[list[str], list[bool]]:
    """Distinct labelled texts to fit a model on: ``limit`` ordinary ones and half as many toxic ones at most.

    ``labels`` has (doc_id, toxic).  The rows are drawn by a hash of their id, so a repeated run
    draws the same.  Rows without an id, a label or a text are left out, and a text with both
    labels counts as toxic.
    """
    marks = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("id"), (F.col("toxic") == 1).alias("bad"))
    draw = F.xxhash64("id"), F.col("id")
    drawn = marks.where("bad").orderBy(*draw).limit(limit // 2).union(marks.where("not bad").orderBy(*draw).limit(limit))
    texts = documents.select(F.col(id_column).alias("id"), F.left(F.col(text_column).cast("string"), F.lit(FIT_CHARACTERS)).alias("text"))
    rows = (
        texts.join(F.broadcast(drawn), "id")  # no more rows than the limits allow
        .where("text is not null")
        .groupBy("text")
        .agg(F.bool_or("bad").alias("bad"))
        .collect()
    )
    rows.sort(key=lambda row: row.text)
    return [row.text for row in rows], [row.bad for row in rows]


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score, predicted) of every row; the score is the probability that the text is toxic.

    Whole texts are read.  A null or empty text has no windows and gets the score of a text
    without unusual ones.  ``predicted`` is 1 from a score of 0.5 on.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                score = model.probability(*window_savings(model, data, offsets))
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(score)], names=["id", "score"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    scored = texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_column), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
