"""Typed loaders for the lending tables from Parquet, CSV or JSON files.

Each loader checks every input file's *own* columns (a Parquet read with a
schema would quietly fill a missing column with nulls), casts values to
the fixed schema, and writes a typed Parquet table.  A missing column or a
value that cannot be cast fails the job before anything is left behind, and
so does a record that is cut off or has too few or too many fields.

Files are only ever opened by Spark's own readers, so any store that Spark can
read will do.  Parquet files are checked while they are read: a column that a file lacks
takes a default that no table holds, and such a value fails the job.  A Parquet file
without rows has nothing to check.  The header or keys of text files are looked up first.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructField, StructType

from lendwise.schemas import HOLDINGS, LOANS, MEMBERS, REPAYMENTS
from lendwise.sources import storage

FORMATS = ("parquet", "csv", "json")

#: Column in which Spark's text readers put a record that they cannot read.
UNREADABLE = "_unreadable_record"

#: CSV as most programs write it: quotes are doubled inside quotes.  An empty
#: field is null and a quoted empty one is empty text, so null has a name that
#: no field holds.  Fields are only counted when all columns are parsed.
CSV_OPTIONS = {"header": True, "escape": '"', "nullValue": "\0", "columnPruning": False}

#: Files named in an error message.
NAMED_FILES = 20


class LoadError(ValueError):
    """An input file lacks a required column or holds a value of the wrong type."""


#: What a Parquet column reads as, by type, where its file lacks it.
ABSENT = {"string": "no such column 5f1c2f6e-58b7-4f0e-9d0e-3c8a7e0b4a11", "bigint": str(-1 << 63),
          "int": str(-1 << 31), "smallint": str(-1 << 15), "double": "-1.7976931348623157E308",
          "date": "-9999-01-01", "timestamp": "-9999-01-01 00:00:00", "timestamp_ntz": "-9999-01-01 00:00:00"}


def _absent(kind: DataType) -> str:
    """SQL for the default of a missing column."""
    value = f"-{'9' * (kind.precision - kind.scale)}.{'9' * kind.scale}" if isinstance(kind, DecimalType) \
        else ABSENT.get(kind.simpleString())
    return f"CAST('{value}' AS {kind.simpleString()})" if value else "NULL"


def _read_parquet(spark: SparkSession, path: str, schema: StructType, options: dict) -> DataFrame:
    """The columns of ``schema`` as the files hold them; a file that lacks one fails the task."""
    stored = {f.name: f.dataType for f in spark.read.options(**options).parquet(path).schema.fields}
    fields = [StructField(f.name, stored.get(f.name, f.dataType), True,
                          {"EXISTS_DEFAULT": _absent(stored.get(f.name, f.dataType))}) for f in schema.fields]
    rows = spark.read.options(**options).schema(StructType(fields)).parquet(path)
    checked = []
    for field in fields:
        message = F.concat(F.lit(f"input files lack required columns: {field.name} in "), "_metadata.file_path")
        checked.append(F.when(F.col(f"`{field.name}`") == F.expr(_absent(field.dataType)), F.raise_error(message))
                       .otherwise(F.col(f"`{field.name}`")).alias(field.name))
    return rows.select(*checked)


def _refuse(bad: list[Row]) -> None:
    """Raise LoadError for files with missing columns, naming some of them."""
    if bad:
        detail = "; ".join(f"{r.path}: {', '.join(r.missing)}" for r in bad[:NAMED_FILES])
        if len(bad) > NAMED_FILES:
            detail += "; and more"
        raise LoadError(f"input files lack required columns: {detail}")


def _check_keys(spark: SparkSession, path: str, required: list[str]) -> None:
    """Every required column must be a key of some record of each JSON file."""
    keys = F.filter(F.json_object_keys("value"), lambda key: key.isin(required))
    found = (spark.read.text(path).select(F.input_file_name().alias("path"), F.explode_outer(keys).alias("key"))
             .groupBy("path").agg(F.collect_set("key").alias("keys")))
    missing = F.array_except(F.array(*map(F.lit, required)), F.coalesce("keys", F.array()))
    _refuse(found.select("path", missing.alias("missing")).where(F.size("missing") > 0).limit(NAMED_FILES + 1).collect())


def _headers(spark: SparkSession, path: str, required: list[str]) -> dict[tuple, list[str]]:
    """The distinct headers of CSV files, each with its files if there are several headers."""
    lines = spark.read.text(path).where("_metadata.file_block_start = 0")
    first = (lines.select("_metadata.file_path", F.monotonically_increasing_id().alias("line"), "value")
             .groupBy("file_path").agg(F.min_by("value", "line").alias("header")))
    headers = first.groupBy("header").agg(F.min("file_path").alias("path")).collect()
    columns = {r.header: tuple(next(csv.reader([r.header.removeprefix("\ufeff")]), [])) for r in headers}
    _refuse([Row(path=r.path, missing=gone) for r in headers
             if (gone := [c for c in required if c not in columns[r.header]])])
    if len(headers) == 1:
        return {columns[headers[0].header]: [path]}
    groups = first.groupBy("header").agg(F.collect_list("file_path").alias("paths")).collect()
    return {columns[g.header]: g.paths for g in groups}


def _checked_cast(name: str, target) -> Column:
    """Cast ``name``; a non-null value that cannot be cast fails the task."""
    col = F.col(f"`{name}`")
    cast = col.try_cast(target)
    bad = col.isNotNull() & cast.isNull()
    if isinstance(target, DecimalType):
        # Money must not be rounded on the way in.
        exact = col.try_cast(DecimalType(38, 18))
        bad = bad | (col.isNotNull() & cast.isNotNull() & (exact != cast))
    message = F.concat(F.lit(f"value of {name} cannot be cast to {target.simpleString()}: "),
                       col.cast("string"))
    return F.when(bad, F.raise_error(message)).otherwise(cast).alias(name)


def _readable(records: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of a text file; a record that Spark could not read whole fails the task."""
    message = F.concat(F.lit("record cannot be read: "), F.substring(UNREADABLE, 1, 200))
    return records.select(*[F.when(F.col(UNREADABLE).isNotNull(), F.raise_error(message))
                            .otherwise(F.col(f"`{c}`")).alias(c) for c in columns])


def _text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in [*columns, UNREADABLE]])


def _read_raw(spark: SparkSession, path: str, fmt: str, schema: StructType, options: dict) -> DataFrame:
    required = schema.fieldNames()
    if fmt == "parquet":
        return _read_parquet(spark, path, schema, options)
    options = {"columnNameOfCorruptRecord": UNREADABLE, **options}
    if fmt == "json":
        _check_keys(spark, path, required)
        return _readable(spark.read.options(**options).schema(_text_schema(required)).json(path), required)
    # CSV: each group of files is read by its own header, so files may order
    # their columns differently or carry extra ones.
    out = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in required]))
    for header, paths in _headers(spark, path, required).items():
        reader = spark.read.options(**{**CSV_OPTIONS, **options}).schema(_text_schema(list(header)))
        out = out.unionByName(_readable(reader.csv(paths), required))
    return out


def load_typed(spark: SparkSession, path: str, fmt: str, schema: StructType,
               output_path: str, **options) -> DataFrame:
    """Check, cast and write one table; return the written table read back.

    ``options`` go to Spark's reader: ``multiLine=True`` allows line breaks
    inside quotes, at the price that a file is then read by one task, and
    ``escape="\\\\"`` reads quotes that are marked with a backslash.
    """
    if fmt not in FORMATS:
        raise ValueError(f"fmt must be one of {FORMATS}")
    raw = _read_raw(spark, path, fmt, schema, options)
    typed = raw.select(*[_checked_cast(f.name, f.dataType) for f in schema.fields])
    existed = storage.exists(spark, output_path)
    try:
        typed.write.mode("errorifexists").parquet(output_path)
    except Exception as exc:
        if not existed:
            storage.remove_created(spark, output_path)
        raise LoadError(f"loading {path} failed: {exc}") from exc
    return spark.read.schema(schema).parquet(output_path)


def members_load(spark, path, fmt, output_path, **options):
    """Typed members table: member_id, member_name, enrolled_on, withdrawn_on."""
    return load_typed(spark, path, fmt, MEMBERS, output_path, **options)


def catalog_load(spark, path, fmt, output_path, **options):
    """Typed holdings table: item_id, title, item_type."""
    return load_typed(spark, path, fmt, HOLDINGS, output_path, **options)


def loans_load(spark, path, fmt, output_path, **options):
    """Typed loans table with due and return dates."""
    return load_typed(spark, path, fmt, LOANS, output_path, **options)


def repayments_load(spark, path, fmt, output_path, **options):
    """Typed repayments table; amounts exact to the cent, received_at in UTC."""
    return load_typed(spark, path, fmt, REPAYMENTS, output_path, **options)
