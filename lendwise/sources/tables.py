"""Reading the lending tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.schemas import TABLES
from lendwise.sources import storage

#: Bytes of Parquet input for each partition that a shuffle begins with.
PARTITION_BYTES = 4_000_000

_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MERGED_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions the session's shuffles begin with."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get(_FIRST_PARTITIONS, None) or 0))


def fit_shuffles(spark: SparkSession, tables_dir: str, *names: str) -> None:
    """Let shuffles begin with more partitions the larger the named tables are.

    With a fixed number the memory of a task grows with the tables.  Adaptive execution
    merges partitions that turn out small and splits those of a frequent key; loans take up to
    20 times their shuffled size in memory, so merged ones stay at 16 MB unless the session
    says otherwise.  The number is only ever raised, as results are computed after this call.
    """
    parts = -(-sum(storage.size(spark, table_path(tables_dir, n)) for n in names) // PARTITION_BYTES)
    if parts > shuffle_partitions(spark):
        spark.conf.set(_FIRST_PARTITIONS, str(parts))
        if spark.conf.get(_MERGED_SIZE, None) is None:
            spark.conf.set(_MERGED_SIZE, "16m")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` keeping only the table's own columns.

    Selecting the declared columns (rather than ``*``) lets Catalyst prune
    what each query does not use down to the Parquet scan.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
