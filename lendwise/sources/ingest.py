"""Recording batches of repayments in a stored table, each payment once.

The table is kept in folders by a hash of repayment_id.  A batch is compared only with the
folders that its own ids fall into, so a small batch doesn't read the whole history, and
files written before are never touched.  Keys are compared null-safely: a payment without a
date or a loan is the same payment when it comes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lendwise.operators.changes import check_repayments
from lendwise.operators.clean import distinct_payments
from lendwise.schemas import PAYMENT_KEY, REPAYMENT_COLUMNS, REPAYMENTS
from lendwise.session import ensure_checkpoint_dir
from lendwise.sources import storage

#: Folders of a payments table.  A batch writes at most one file per folder and task.
BUCKETS = 64

_STORED = StructType([*REPAYMENTS.fields, StructField("bucket", IntegerType())])


def _bucket() -> Column:
    return F.pmod(F.xxhash64("repayment_id"), F.lit(BUCKETS)).cast("int")


def _append(payments: DataFrame, path: str) -> None:
    (payments.withColumn("bucket", _bucket()).repartition("bucket")
     .write.mode("append").partitionBy("bucket").parquet(path))


def _stored(payments: DataFrame, path: str, schema: StructType = _STORED) -> DataFrame:
    """The rows at ``path`` in the folders of ``payments``."""
    spark = payments.sparkSession
    if not storage.exists(spark, f"{path}/_SUCCESS"):
        return spark.createDataFrame([], schema)
    buckets = [r.bucket for r in payments.select(_bucket().alias("bucket")).distinct().collect()]
    return spark.read.schema(schema).parquet(path).where(F.col("bucket").isin(buckets))


def _without(rows: DataFrame, others: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` whose key, nulls included, is not among ``others``."""
    renamed = others.select(*[F.col(c).alias(f"_{c}") for c in key])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    return rows.join(renamed, same, "left_anti")


def recorded_payments(spark, path: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(path).select(*REPAYMENT_COLUMNS)


def record_repayments(batch: DataFrame, path: str) -> DataFrame:
    """Append the batch's payments whose repayment_id is new; returns the recorded table.

    A batch given twice adds nothing, and two new payments that share an id are both recorded.
    """
    payments = distinct_payments(batch).select(*REPAYMENT_COLUMNS)
    _append(_without(payments, _stored(batch, path), ["repayment_id"]), path)
    return recorded_payments(batch.sparkSession, path)


def ingest_repayment_batch(batch: DataFrame, loans: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Check a batch, quarantine bad payments with their reasons, record the rest.

    A payment whose repayment_id is recorded with other content is quarantined as a
    conflicting_id.  Payments and reasons already stored are not stored again, so ingesting
    a batch twice changes neither table.  Returns the recorded table.
    """
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    # Both outputs come from these rows, so they are worked out once.
    checked = check_repayments(batch, loans).checkpoint()
    recorded = _stored(checked, path)
    fresh = _without(checked, recorded, PAYMENT_KEY)
    taken = recorded.select(F.col("repayment_id").alias("_id")).distinct()
    conflicting = (fresh.where(F.size("reasons") == 0)
                   .join(taken, F.col("repayment_id").eqNullSafe(F.col("_id")), "left_semi")
                   .withColumn("reasons", F.array(F.lit("conflicting_id"))))
    aside = (checked.where(F.size("reasons") > 0).unionByName(conflicting)
             .select(*REPAYMENT_COLUMNS, F.explode("reasons").alias("reason")))
    kept = StructType([*REPAYMENTS.fields, StructField("reason", aside.schema["reason"].dataType), _STORED["bucket"]])
    _append(_without(aside, _stored(checked, quarantine_path, kept), [*PAYMENT_KEY, "reason"]), quarantine_path)
    valid = fresh.where(F.size("reasons") == 0).select(*REPAYMENT_COLUMNS)
    _append(_without(valid, taken.withColumnRenamed("_id", "repayment_id"), ["repayment_id"]), path)
    return recorded_payments(spark, path)
