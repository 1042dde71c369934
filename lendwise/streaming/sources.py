"""Streaming reads of the lending tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.schemas import TABLES
from lendwise.sources import storage
from lendwise.sources.tables import table_path


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None,
                      file_glob: str | None = None) -> DataFrame:
    """Stream the files of table ``name`` from ``folder`` with its fixed schema.

    Files are taken oldest first, so a table written one file per arrival
    batch streams in arrival order.  ``<name>.parquet`` may be one file or a
    folder of part files.  ``file_glob`` instead picks the table's files by
    name from ``folder``.
    """
    reader = spark.readStream.schema(TABLES[name])
    if file_glob is None and storage.is_folder(spark, table_path(folder, name)):
        folder = table_path(folder, name)
    else:
        reader = reader.option("pathGlobFilter", file_glob or f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
