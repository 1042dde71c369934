"""Streaming jobs over the repayment feed: live monitor, exact ingest, live total."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from lendwise.operators.clean import canonical_loans, distinct_payments, spread
from lendwise.schemas import MONEY_SUM, PAYMENT_KEY, REPAYMENT_COLUMNS, REPAYMENTS
from lendwise.session import ensure_checkpoint_dir
from lendwise.streaming.tables import StreamTable, run

MONITOR_SCHEMA = StructType([StructField("member_id", LongType()),
                             StructField("paid_on", REPAYMENTS["paid_on"].dataType),
                             StructField("repayment_count", LongType()),
                             StructField("total_repaid", MONEY_SUM)])


def repayment_monitor(stream: DataFrame, loans: DataFrame, lateness_days: int) -> DataFrame:
    """Live per-member, per-day repayment totals (a streaming DataFrame, update mode).

    The watermark trails the largest paid_on seen by ``lateness_days``;
    payments older than that are dropped (one exactly that old still counts;
    Spark drops rows at the watermark itself, so it trails a second more), and deduplication state for a day
    is released once the watermark passes it.  A redelivered payment is
    dropped while its day is within the watermark, and dropped as late
    after that, so no payment is ever counted twice.  ``loans`` is the
    static side; pass :func:`loan_owners` so the cleaning aggregation is not
    redone in every micro-batch.  Micro-batches don't adapt their number of partitions,
    so the loans are dealt to a number that fits them.
    """
    owners = spread(loans.select("loan_id", "member_id"), "loan_id")
    unique = (stream.select(*PAYMENT_KEY)
              .withColumn("ts", F.col("paid_on").cast("timestamp"))
              .withWatermark("ts", f"{int(lateness_days) * 86_400 + 1} seconds")
              .dropDuplicates(PAYMENT_KEY + ["ts"]))
    return (unique.join(owners, "loan_id", "left")
            .groupBy("member_id", "ts")
            .agg(F.count(F.lit(1)).alias("repayment_count"),
                 F.sum("amount").cast(MONEY_SUM).alias("total_repaid"))
            .select("member_id", F.col("ts").cast("date").alias("paid_on"),
                    "repayment_count", "total_repaid"))


def loan_owners(loans: DataFrame) -> DataFrame:
    """loan_id -> member_id of canonical loans, computed once and checkpointed.

    The static side of a stream-static join is re-evaluated for every
    micro-batch; materializing the cleaned lookup in the shared checkpoint
    folder leaves each batch a plain scan and join.
    """
    ensure_checkpoint_dir(loans.sparkSession)
    return canonical_loans(loans).select("loan_id", "member_id").checkpoint()


def _latest_totals(rows: DataFrame) -> DataFrame:
    """For each (member_id, paid_on) the totals of its most recent upsert."""
    return (rows.groupBy("member_id", "paid_on")
            .agg(F.max(F.struct("batch_id", "repayment_count", "total_repaid")).alias("r"))
            .select("member_id", "paid_on", "r.repayment_count", "r.total_repaid", "r.batch_id"))


def monitor_table(root: str) -> StreamTable:
    return StreamTable(root, StructType([*MONITOR_SCHEMA.fields, StructField("batch_id", LongType())]),
                       _latest_totals)


def run_repayment_monitor(stream: DataFrame, loans: DataFrame, lateness_days: int,
                          checkpoint: str, root: str, until_done: bool = True):
    """Run the monitor, upserting each micro-batch's updated rows into the stored table.

    The rows of a batch carry the full current totals of the (member_id,
    paid_on) keys it changed; the latest batch's row per key is the value.
    """
    table = monitor_table(root)
    return run(repayment_monitor(stream, loan_owners(loans), lateness_days).writeStream.outputMode("update")
               .option("checkpointLocation", checkpoint).foreachBatch(
                   lambda batch, number: table.upsert(batch.withColumn("batch_id", F.lit(number)), number)),
               until_done)


def read_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Current totals per (member_id, paid_on)."""
    return monitor_table(root).read(spark).select(*MONITOR_SCHEMA.fieldNames())


def recorded_table(root: str) -> StreamTable:
    return StreamTable(root, REPAYMENTS, lambda rows: distinct_payments(rows).select(*REPAYMENT_COLUMNS))


def run_repayment_ingest(stream: DataFrame, checkpoint: str, root: str, until_done: bool = True):
    """Record each payment of the stream once, with its earliest received_at.

    Spark's state store remembers the payments, so a micro-batch never reads those recorded
    before.  A payment is written when it is new or turns out to have been received
    earlier than thought; other redeliveries add nothing.  There is no watermark: however
    late, a new payment is recorded.
    """
    table = recorded_table(root)
    seen = (stream.withColumn("batch_at", F.current_timestamp()).groupBy(*PAYMENT_KEY)
            .agg(F.min(F.struct("received_at", "batch_at")).alias("first"))
            .where(F.col("first.batch_at") == F.current_timestamp())
            .select(*PAYMENT_KEY, "first.received_at"))
    return run(seen.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
               .foreachBatch(table.upsert), until_done)


def read_recorded(spark: SparkSession, root: str) -> DataFrame:
    return recorded_table(root).read(spark)


#: What the payments of a batch add to the total, and the payments taken back from it.
_TOTALS = StructType([StructField("taken_back", BooleanType()), StructField("repayment_id", LongType()),
                      StructField("repayment_count", LongType()), StructField("total_repaid", MONEY_SUM)])


def _summed(rows: DataFrame) -> DataFrame:
    """One row of what was added, and one per payment taken back, however often it was."""
    both = ["repayment_count", "total_repaid"]
    return rows.groupBy("taken_back", "repayment_id").agg(*[
        F.when(F.col("taken_back"), F.min(c)).otherwise(F.sum(c)).cast(_TOTALS[c].dataType).alias(c) for c in both])


def total_table(root: str) -> StreamTable:
    return StreamTable(root, _TOTALS, _summed)


def run_live_total(stream: DataFrame, checkpoint: str, root: str, until_done: bool = True):
    """Keep a running total of fines repaid from the stream.

    Spark's state store keeps each repayment_id's first payment.  It is added to the total in
    the micro-batch that brings it.  Once the id also comes with other content, the
    first payment is taken back, under its id, so that it is taken back once only.
    """
    table, content = total_table(root), ["loan_id", "paid_on", "amount"]
    ids = stream.withColumn("batch_at", F.current_timestamp()).groupBy("repayment_id").agg(
        F.min(F.struct("batch_at", *content)).alias("first"),
        F.min(F.struct(*content)).alias("least"), F.max(F.struct(*content)).alias("greatest"))
    ids = ids.select("repayment_id", "first.amount", (F.col("first.batch_at") == F.current_timestamp()).alias("new"),
                     (~F.col("least").eqNullSafe(F.col("greatest"))).alias("conflict"))

    def add(batch: DataFrame, number: int) -> None:
        # One pass, as each pass over the batch would update the state again.
        rows = batch.na.fill(0, ["amount"]).selectExpr("""stack(2,
            false, CAST(NULL AS BIGINT), new, 1L, CAST(amount AS DECIMAL(28,2)),
            true, repayment_id, conflict, -1L, CAST(-amount AS DECIMAL(28,2))
        ) AS (taken_back, repayment_id, counts, repayment_count, total_repaid)""")
        table.upsert(_summed(rows.where("counts")), number)
    return run(ids.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(add),
               until_done)


def read_live_total(spark: SparkSession, root: str) -> DataFrame:
    """One row: repayment_count and total_repaid, (0, 0.00) before any payment.

    Reads one row per stored run and those of ids with differing content, which are left out.
    """
    return total_table(root).read(spark).agg(
        F.coalesce(F.sum("repayment_count"), F.lit(0)).alias("repayment_count"),
        F.coalesce(F.sum("total_repaid"), F.lit(0)).cast(MONEY_SUM).alias("total_repaid"))


# What each stream's final table holds when the whole table arrives in one
# micro-batch (nothing is late), as SQL over the raw tables.
REPAYMENT_MONITOR_SQL = """
WITH canon_loans AS (
    SELECT loan_id, any_value(member_id) AS member_id
    FROM (SELECT DISTINCT loan_id, member_id, item_id, loaned_on, due_on, returned_on FROM loans)
    GROUP BY loan_id HAVING count(*) = 1
),
payments AS (SELECT DISTINCT repayment_id, loan_id, paid_on, amount FROM repayments)
SELECT l.member_id, p.paid_on, count(*) AS repayment_count,
       CAST(sum(p.amount) AS DECIMAL(28,2)) AS total_repaid
FROM payments p LEFT JOIN canon_loans l ON l.loan_id = p.loan_id
GROUP BY l.member_id, p.paid_on
"""

REPAYMENT_STREAM_INGEST_SQL = """
SELECT repayment_id, loan_id, paid_on, amount, min(received_at) AS received_at
FROM repayments GROUP BY repayment_id, loan_id, paid_on, amount
"""

LIVE_TOTAL_REPAID_SQL = """
WITH ids AS (
    SELECT repayment_id, any_value(amount) AS amount
    FROM (SELECT DISTINCT repayment_id, loan_id, paid_on, amount FROM repayments)
    GROUP BY repayment_id HAVING count(*) = 1
)
SELECT count(*) AS repayment_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_repaid
FROM ids
"""
