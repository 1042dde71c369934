"""Token ids in Arrow files of equal-length sequences.

The corpus becomes one stream of ids in ascending doc_id order.  Each part file
is an Arrow file whose rows are fixed-size lists: ``ids``, of 16 bits if the vocabulary
allows it, and a ``mask`` of one bit that is false for the padding of the last row.  All rows
are equally long and uncompressed, so a memory-mapped file gives any sequence without copying.
A second Arrow file beside it says where each document begins.

A null text counts as empty: its document holds only the end id.  Rows repeated
with one doc_id follow each other.  An empty table gives no files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.blocks import file_system
from lendwise.llm.tokenization import encoded, id_type
from lendwise.llm.work import written
from lendwise.session import new_work_dir

#: Sequences in one record batch of a file.
ROWS = 512

MANIFEST = "first_id long, path string, n_docs long, n_tokens long"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def sequence_schema(length: int, kind: type = np.uint32) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])


def _rows(ids: np.ndarray, length: int, kind: type) -> pa.RecordBatch:
    """Sequences of ``length`` ids, the last one padded."""
    padded = np.zeros(-(-ids.size // length) * length, kind)
    padded[:ids.size] = ids
    mask = np.arange(padded.size) < ids.size
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
         pa.FixedSizeListArray.from_arrays(pa.array(mask), length)], schema=sequence_schema(length, kind))


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 2048,
                      root: str | None = None) -> DataFrame:
    """Write the files and return their manifest: first_id, path, n_docs, n_tokens.

    A task that runs again writes under a new name, and the manifest lists only
    the files of the attempts that counted.
    """
    root = root or new_work_dir(docs.sparkSession, "token-files")
    kind = id_type(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, folder = file_system(root)
        path = f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}"
        starts, doc_ids, total, held, count = [], [], 0, [], 0
        sink = None
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(),
                                   encoded(batch["text"], tokenizer_json, end_id)):
                if sink is None:
                    system.create_dir(folder, recursive=True)
                    sink = pa.ipc.new_file(out := system.open_output_stream(f"{path}.arrow"),
                                           sequence_schema(length, kind))
                doc_ids.append(doc_id)
                starts.append(total)
                total += ids.size
                held.append(ids)
                count += ids.size
                if count >= ROWS * length:
                    ids = np.concatenate(held)
                    whole = ids.size // length * length
                    sink.write_batch(_rows(ids[:whole], length, kind))
                    held, count = [ids[whole:]], ids.size - whole
        if sink is None:
            return
        if count:
            sink.write_batch(_rows(np.concatenate(held), length, kind))
        sink.close()
        out.close()
        with (system.open_output_stream(f"{path}.documents.arrow") as out,
              pa.ipc.new_file(out, DOCUMENTS) as index):
            index.write_batch(pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                 pa.array(np.diff(starts + [total]), pa.int64())], schema=DOCUMENTS))
        name = path.rsplit("/", 1)[1]
        yield pa.RecordBatch.from_pydict({"first_id": pa.array([doc_ids[0]], pa.int64()),
                                          "path": [f"{root}/{name}"], "n_docs": [len(doc_ids)],
                                          "n_tokens": [total]})

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return written(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def open_sequences(path: str) -> tuple[pa.ipc.RecordBatchFileReader, pa.Table]:
    """A part's sequences, memory-mapped where the file system allows, and its documents."""
    system, name = file_system(path)

    def source(file: str):
        if isinstance(system, fs.LocalFileSystem):
            return pa.memory_map(file)
        return system.open_input_file(file)
    return (pa.ipc.open_file(source(f"{name}.arrow")),
            pa.ipc.open_file(source(f"{name}.documents.arrow")).read_all())


def _ids(rows: pa.RecordBatch) -> np.ndarray:
    """The ids of a batch without its padding, as a view of the file."""
    held = rows["mask"].flatten().true_count
    return rows["ids"].flatten().to_numpy(zero_copy_only=True)[:held]


def stored_documents(path: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of a part with its start there and its ids, in stored order."""
    sequences, documents = open_sequences(path)
    batch, begin, ids = 0, 0, np.zeros(0, np.uint32)
    for doc_id, start, count in zip(*(documents[c].to_pylist() for c in DOCUMENTS.names)):
        parts = []
        while count:
            while start >= begin + ids.size:
                begin += ids.size
                ids = _ids(sequences.get_batch(batch))
                batch += 1
            parts.append(ids[start - begin:start - begin + count])
            start += parts[-1].size
            count -= parts[-1].size
        yield doc_id, start - sum(p.size for p in parts), np.concatenate(parts)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read the files back: doc_id, start in the whole stream, n_tokens and the CRC-32 of the ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                rows = [(doc_id, before + start, ids.size, zlib.crc32(ids.astype("<u4").tobytes()))
                        for doc_id, start, ids in stored_documents(path)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    parts = manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return (parts.select("first_id", "path", "before")
            .repartitionByRange(max(1, manifest.count()), "first_id")
            .select("path", "before")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
