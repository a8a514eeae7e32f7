"""Token ids of documents in compressed files, in the order of document ids.

The documents are range-partitioned by id and sorted, so the files in the order of ``part``
hold them in ascending order.  A row of a file is a chunk: whole documents of a few million
ids, coded by ``range_coder``, with their ids and lengths beside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestmart.llm.range_coder import decode_ids, encode_ids
from nestmart.llm.text import text_slices
from nestmart.llm.tokens import encoder

#: A chunk is closed once it has so many ids; a longer document is a chunk of its own.
CHUNK_IDS = 4_000_000


def _chunks(tokenizer, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode = TaskContext.get().partitionId(), encoder(tokenizer.value).encode
        held, names, lengths, before = [], [], [], 0

        def chunk() -> pa.RecordBatch:
            ids, counts = np.concatenate(held), np.concatenate(lengths)
            documents = pa.chunked_array(names).combine_chunks()
            ends = pa.array([0, len(counts)], pa.int32())
            columns = [
                pa.array([part], pa.int32()),
                pa.array([before], pa.int64()),
                pa.array([len(ids)], pa.int64()),
                pa.ListArray.from_arrays(ends, documents),
                pa.ListArray.from_arrays(ends, pa.array(counts)),
                pa.array([encode_ids(ids)], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["part", "before", "n_tokens", "ids", "lengths", "content"])

        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                ids, bounds = encode(data, offsets, end_id)
                held.append(ids)
                names.append(rows.column("id"))
                lengths.append(np.diff(bounds))
                if sum(map(len, held)) >= CHUNK_IDS:
                    yield chunk()
                    before += sum(map(len, held))
                    held, names, lengths = [], [], []
        if held:
            yield chunk()

    return run


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = 1
) -> None:
    """Writes the ids of all documents, each followed by ``end_id``, to new files below path.

    ``tokenizer`` is the content of a tokenizer's JSON file.  A null or empty text has
    ``end_id`` alone.  Every row is a document, also if it repeats an id; rows without an id
    come first.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer)
    (
        texts.repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(
            _chunks(definition, end_id),
            f"part int, before bigint, n_tokens bigint, ids array<{kind}>, lengths array<bigint>, content binary",
        )
        .write.option("compression", "none")  # the content is compressed already
        .option("parquet.block.size", 32 << 20)
        .parquet(path)
    )


def _documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, before, names, lengths, content = (
                batch.column(c)[row] for c in ("part", "before", "ids", "lengths", "content")
            )
            ids = decode_ids(content.as_py())
            counts = lengths.values.to_numpy()
            ends = np.concatenate([[0], np.cumsum(counts)])
            step = max(1, len(counts) * (16 << 20) // max(4 * len(ids), 1))
            for a in range(0, len(counts), step):
                b = min(a + step, len(counts))
                tokens = ids[ends[a] : ends[b]]
                places = pa.array(((ends[a : b + 1] - ends[a]) * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        names.values.slice(a, b - a),
                        pa.array(np.full(b - a, part.as_py(), dtype=np.int32)),
                        pa.array(ends[a:b] + before.as_py()),
                        pa.array(counts[a:b]),
                        pa.Array.from_buffers(pa.binary(), b - a, [None, places.buffers()[1], pa.py_buffer(tokens.tobytes())]),
                    ],
                    names=["id", "part", "at", "n_tokens", "tokens"],
                )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, tokens) of every document in the files.

    ``start`` counts the ids of all documents before it and ``tokens`` has its own as
    little-endian 32-bit integers.
    """
    files = spark.read.parquet(path)
    kind = files.schema["ids"].dataType.elementType.simpleString()
    # One row for each file's part, however many chunks it has.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("part_start"))
    documents = files.select("part", "before", "ids", "lengths", "content").mapInArrow(
        _documents_of, f"id {kind}, part int, at bigint, n_tokens bigint, tokens binary"
    )
    return documents.join(F.broadcast(parts), "part").select(
        "id", (F.col("part_start") + F.col("at")).alias("start"), "n_tokens", "tokens"
    )
