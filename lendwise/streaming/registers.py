"""The member register and the loan table, kept current by their change feeds.

Both are :class:`~lendwise.streaming.tables.StreamTable`: a micro-batch is upserted into
the stored table, and the result is the same however the streams were split or restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType

from lendwise.schemas import LOAN_COLUMNS, LOANS, MEMBER_COLUMNS, MEMBERS
from lendwise.streaming.tables import StreamTable, run

_REGISTER = StructType([*MEMBERS.fields, StructField("change_seq", LongType())])
_CIRCULATION = StructType([*LOANS.fields, StructField("extracted", BooleanType()),
                           StructField("scanned_on", DateType())])


def _newest(rows: DataFrame) -> DataFrame:
    """Each member's record with the highest change_seq; one without ranks lowest."""
    values = [c for c in MEMBER_COLUMNS if c != "member_id"]
    newest = rows.groupBy("member_id").agg(F.max(F.struct("change_seq", *values)).alias("r"))
    return newest.select("member_id", *[F.col(f"r.{c}").alias(c) for c in [*values, "change_seq"]])


def member_register(root: str) -> StreamTable:
    return StreamTable(root, _REGISTER, _newest)


def run_member_changes(members: DataFrame, changes: DataFrame, checkpoint: str, root: str,
                       until_done: bool = True):
    """Upsert a stream of changes into the register that starts as ``members``."""
    table = member_register(root)
    table.start(members.withColumn("change_seq", F.lit(None).cast("long")))
    return run(changes.writeStream.option("checkpointLocation", checkpoint)
               .foreachBatch(lambda batch, number: table.upsert(_newest(batch), number)), until_done)


def current_register(spark: SparkSession, root: str) -> DataFrame:
    """The register with every change so far; an older change never wins."""
    return member_register(root).read(spark).select(*MEMBER_COLUMNS)


def _first_scans(rows: DataFrame) -> DataFrame:
    """Distinct loan rows, and one row per scanned loan_id with its earliest scan."""
    return rows.groupBy(*LOAN_COLUMNS, "extracted").agg(F.min("scanned_on").alias("scanned_on"))


def loan_table(root: str) -> StreamTable:
    return StreamTable(root, _CIRCULATION, _first_scans)


def _rows(df: DataFrame, **values) -> DataFrame:
    """``df`` with the loan table's columns; what it lacks comes from ``values`` or is null."""
    return df.select(*[values[f.name].cast(f.dataType).alias(f.name) if f.name in values
                       else F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in _CIRCULATION.fields])


def run_circulation(loans: DataFrame, checkouts: DataFrame, returns: DataFrame, checkpoint: str,
                    root: str, until_done: bool = True):
    """Upsert streams of checkouts and return scans into the table that starts as ``loans``.

    Both feeds are one stream with one checkpoint.  A scan is stored beside the loans, as
    it may come before its checkout or before an earlier scan of the same loan.
    """
    table = loan_table(root)
    table.start(_rows(loans, extracted=F.lit(True)))
    feed = _rows(checkouts, extracted=F.lit(False)).union(
        _rows(returns, returned_on=F.lit(None), scanned_on=F.col("returned_on")))
    return run(feed.writeStream.option("checkpointLocation", checkpoint)
               .foreachBatch(lambda batch, number: table.upsert(_first_scans(batch), number)), until_done)


def current_loans(spark: SparkSession, root: str) -> DataFrame:
    """The loan table with every checkout and scan so far.

    A checkout whose loan_id was in the starting table is left out, as are scans of
    unknown loans.
    """
    loan = Window.partitionBy("loan_id")
    return (loan_table(root).read(spark)
            .select("*", F.max("extracted").over(loan).alias("known"), F.min("scanned_on").over(loan).alias("scan"))
            .where(F.col("extracted") == F.col("known"))
            .withColumn("returned_on", F.coalesce("returned_on", "scan")).select(*LOAN_COLUMNS))
