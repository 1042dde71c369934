"""Packing documents into training sequences by power-of-two decomposition.

A document's ids are cut into pieces whose lengths are powers of two: as many of
the longest sequence as fit, then one for each binary digit of the rest.  Every
piece is a sequence of its own, so no sequence crosses documents and none is
padded; batches are drawn from buckets of equal length.

A null or empty text is a document of its end id alone.  Repeated rows are
packed as often as they occur, and an empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.tokenization import encoded
from lendwise.session import new_work_dir

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"

#: Ids gathered before a batch of pieces leaves a task.
BATCH_IDS = 2_000_000


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths of the pieces of a document, longest first; ``longest`` is a power of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1)
                                              if rest >> bit & 1]


def _batch(docs: list[tuple[int | None, int | None, np.ndarray]], longest: int, placed: bool) -> pa.RecordBatch:
    lengths = [piece_lengths(ids.size, longest) for *_, ids in docs]
    counts = [len(x) for x in lengths]
    flat = np.array([n for x in lengths for n in x], np.int64)
    ends = np.cumsum(flat)
    sizes = np.array([ids.size for *_, ids in docs], np.int64)
    begins = np.repeat(np.cumsum(sizes) - sizes, counts)
    offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
    ids = np.concatenate([ids for *_, ids in docs]).astype("<u4")
    rows = pa.array(np.repeat(np.arange(len(docs)), counts))
    doc_ids = pa.array([i for i, *_ in docs], pa.int64()).take(rows)
    places = [pa.array([place for _, place, _ in docs], pa.int64()).take(rows)] if placed else []
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(ends - flat - begins), pa.array(flat), pa.array(np.repeat(sizes, counts)),
         pa.Array.from_buffers(pa.binary(), flat.size, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]), *places],
        ["doc_id", "start", "length", "doc_tokens", "ids", *["position"] * placed])


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, longest: int = 4096) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, ids, sequence_id and offset.

    ``ids`` holds unsigned 32-bit little-endian integers.  ``offset`` is 0, as
    every piece begins its sequence.  A long column ``position`` of ``docs``, the place of a
    document in training, is passed on to its pieces.
    """
    extra = ["position"] if "position" in docs.columns else []
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            places = batch["position"].to_pylist() if extra else [None] * batch.num_rows
            for doc_id, place, ids in zip(batch["doc_id"].to_pylist(), places,
                                          encoded(batch["text"], tokenizer_json, end_id)):
                held.append((doc_id, place, ids))
                count += ids.size
                if count >= BATCH_IDS:
                    yield _batch(held, longest, bool(extra))
                    held, count = [], 0
        if held:
            yield _batch(held, longest, bool(extra))

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *extra)
            .mapInArrow(pieces, PIECES + (", position long" if extra else ""))
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def write_buckets(pieces: DataFrame, path: str | None = None) -> DataFrame:
    """Store the sequences with one folder per length and return them as stored."""
    path = path or new_work_dir(pieces.sparkSession, "packed-sequences")
    pieces.write.partitionBy("length").parquet(path)
    return pieces.sparkSession.read.schema(pieces.schema).parquet(path)
