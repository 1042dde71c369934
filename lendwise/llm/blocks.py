"""Sending rows to the task that reads a given part of a table.

A block is a run of rows of one file.  When every block needs its own small share
of a large table, such as the statistics of its n-grams, the share is written to
the shared folder under the block's name and the task picks it up there, so the
texts themselves never move between machines.  Blocks are numbered by the places
of their rows in the file, because each scan may cut the files differently.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.work import written
from lendwise.session import new_work_dir

#: Bytes of a file that a block holds on average.
BLOCK_BYTES = 16 << 20


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path as Spark writes it."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def in_blocks(df: DataFrame) -> DataFrame:
    """``df`` with the column ``block``; rows without a place in a file are written to one first.

    ``df`` must only select from a table in files, so that it is read alike each time.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        df = written(df, "blocks")
    files = (df.select("_metadata.file_path", "_metadata.file_size").groupBy("file_path")
             .agg(F.first("file_size").alias("size"), F.count(F.lit(1)).alias("rows")))
    size, rows = files.agg(F.sum("size"), F.sum("rows")).first()
    block_rows = max(1, BLOCK_BYTES * rows // size) if rows else 1
    return df.withColumn("block", F.xxhash64(
        "_metadata.file_path", F.floor(F.col("_metadata.row_index") / F.lit(block_rows))))


def deliver(rows: DataFrame, texts: DataFrame, purpose: str) -> str:
    """Store the rows of each ``block`` of ``texts`` together and return the folder.

    ``rows`` holds no nulls.  Each block also gets a row of nulls, so that one
    without rows differs from one whose delivery is missing.
    """
    path = new_work_dir(rows.sparkSession, purpose)
    (rows.unionByName(texts.select("block").distinct(), allowMissingColumns=True)
     .repartition("block").write.partitionBy("block").parquet(path))
    return path


def delivered(folder: str, block: int, columns: list[str]) -> pa.Table:
    """In a task: the rows stored for ``block``."""
    system, path = file_system(folder)
    files = system.get_file_info(fs.FileSelector(f"{path}/block={block}", allow_not_found=True))
    tables = [pq.read_table(system.open_input_file(f.path), columns=columns) for f in files
              if f.path.endswith(".parquet")]
    if not tables:
        raise FileNotFoundError(f"nothing was delivered to block {block} in {folder}")
    return pa.concat_tables(tables).drop_null().combine_chunks()
