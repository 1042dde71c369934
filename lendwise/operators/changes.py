"""Applying change feeds in bulk: member register, loan history, repayments.

Parquet tables are immutable, so every operator returns the table's next
version as a DataFrame; :mod:`lendwise.sources.storage` writes it to a new
folder.  Each is idempotent: applying the same feed to its own output
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.operators.clean import distinct_payments
from lendwise.schemas import LOAN_COLUMNS, MEMBER_COLUMNS, REPAYMENT_COLUMNS

_MEMBER_VALUES = [c for c in MEMBER_COLUMNS if c != "member_id"]


def latest_changes(changes: DataFrame) -> DataFrame:
    """member_id plus the full record of its change with the highest change_seq.

    A max over a struct led by change_seq is a plain aggregation, combined
    map-side, so a member with many changes never gathers them in one task.
    Exact repeats of a change carry the same change_seq and collapse.
    """
    latest = changes.groupBy("member_id").agg(
        F.max(F.struct("change_seq", *_MEMBER_VALUES)).alias("_c"))
    return latest.select("member_id", F.col("_c.change_seq").alias("change_seq"),
                         *[F.col(f"_c.{c}").alias(c) for c in _MEMBER_VALUES])


def members_apply_changes(members: DataFrame, changes: DataFrame) -> DataFrame:
    """The register after applying every change: the latest change wins, nulls included.

    A member_id found only in the changes is a new enrollment; members
    without changes keep their row.  changed_at plays no part, so changes
    that arrive late still win by change_seq.
    """
    latest = latest_changes(changes).withColumn("_changed", F.lit(True))
    joined = members.select(*MEMBER_COLUMNS).alias("m").join(
        latest.alias("c"), F.col("m.member_id") == F.col("c.member_id"), "full_outer")
    changed = F.col("c._changed").isNotNull()
    return joined.select(
        F.coalesce(F.col("c.member_id"), F.col("m.member_id")).alias("member_id"),
        *[F.when(changed, F.col(f"c.{c}")).otherwise(F.col(f"m.{c}")).alias(c)
          for c in _MEMBER_VALUES])


def members_register_at(members: DataFrame, changes: DataFrame, instant) -> DataFrame:
    """The register as it stood at ``instant``: only changes arrived by then apply."""
    arrived = changes.where(F.col("changed_at") <= F.lit(instant).cast("timestamp"))
    return members_apply_changes(members, arrived)


def loans_apply_transactions(loans: DataFrame, checkouts: DataFrame,
                             returns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add new checkouts, close open loans from return scans.

    Returns ``(loans, quarantine)``.  New checkouts are those whose loan_id
    is not yet in the loan table; every unreturned row takes the earliest
    scan of its loan_id; rows already returned keep their date, and rows that
    are equal after that count once, so a rerun changes nothing.  Scans of
    loan ids found nowhere go to the quarantine.

    Loans and checkouts are brought together by loan_id once; every later step finds
    them there, so the history is shuffled a single time.
    """
    rows = (loans.select(*LOAN_COLUMNS, F.lit(True).alias("_loan"))
            .unionByName(checkouts.withColumns({"returned_on": F.lit(None).cast("date"), "_loan": F.lit(False)})
                         .select(*LOAN_COLUMNS, "_loan")))
    known = F.max("_loan").over(Window.partitionBy("loan_id"))
    first_scan = returns.groupBy("loan_id").agg(F.min("returned_on").alias("_scan"))
    applied = (rows.withColumn("_known", known).where("_loan = _known OR loan_id IS NULL")
               .join(first_scan, "loan_id", "left")
               .withColumn("returned_on", F.coalesce(F.col("returned_on"), F.col("_scan")))
               .select(*LOAN_COLUMNS).distinct())
    # Ids of the new table are the ids of the loans and of all checkouts (a
    # checkout whose id is already a loan adds no new id), read from the raw
    # feeds so the quarantine does not rebuild the table.
    known = loans.select("loan_id").unionByName(checkouts.select("loan_id"))
    quarantine = (returns.select("loan_id", "returned_on").distinct()
                  .join(known, "loan_id", "left_anti"))
    return applied, quarantine


def unrecorded_payments(recorded: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch's payments whose repayment_id is not recorded yet."""
    return (distinct_payments(batch)
            .join(recorded.select("repayment_id").distinct(), "repayment_id", "left_anti")
            .select(*REPAYMENT_COLUMNS))


def repayments_record(recorded: DataFrame, batch: DataFrame) -> DataFrame:
    """Recorded payments plus the batch's payments whose repayment_id is new.

    Rows equal in (repayment_id, loan_id, paid_on, amount) are one payment
    carrying its earliest received_at.  A redelivered payment, or any batch
    payment whose id is already recorded, adds nothing; two new payments
    sharing an id are both kept for the integrity check to report.
    """
    return (distinct_payments(recorded).select(*REPAYMENT_COLUMNS)
            .unionByName(unrecorded_payments(recorded, batch)))


def split_by_arrival(repayments: DataFrame, instant) -> tuple[DataFrame, DataFrame]:
    """(rows received before ``instant``, rows received from it on)."""
    t = F.lit(instant).cast("timestamp")
    return (repayments.where(F.col("received_at") < t),
            repayments.where(F.col("received_at") >= t))


def check_repayments(batch: DataFrame, loans: DataFrame) -> DataFrame:
    """The batch's distinct payments with the ``reasons`` to quarantine them, if any.

    A payment is quarantined if its loan is unknown, its amount is not
    positive, it was paid before every version of its loan began, or its
    repayment_id also names a payment with different content.
    """
    payments = distinct_payments(batch)
    loan_start = loans.groupBy("loan_id").agg(F.min("loaned_on").alias("_first_loaned"))
    versions = (payments.groupBy(F.col("repayment_id").alias("_id")).agg(F.count(F.lit(1)).alias("_versions"))
                .where("_versions > 1"))
    checked = (payments.join(loan_start.withColumn("_known", F.lit(True)), "loan_id", "left")
               .join(versions, F.col("repayment_id").eqNullSafe(F.col("_id")) & (F.col("_versions") > 1), "left"))
    reasons = F.filter(F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_loan")),
        F.when(F.col("amount") <= 0, F.lit("non_positive_amount")),
        F.when(F.col("paid_on") < F.col("_first_loaned"), F.lit("paid_before_loaned")),
        F.when(F.col("_versions").isNotNull(), F.lit("conflicting_id"))), lambda r: r.isNotNull())
    return checked.select(*REPAYMENT_COLUMNS, reasons.alias("reasons"))


# SQL statements of the same operators over the raw tables.
MEMBERS_APPLY_CHANGES_SQL = """
WITH latest AS (
    SELECT member_id, member_name, enrolled_on, withdrawn_on
    FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY change_seq DESC) AS rn
          FROM member_changes {change_filter})
    WHERE rn = 1
)
SELECT member_id, member_name, enrolled_on, withdrawn_on FROM latest
UNION ALL
SELECT member_id, member_name, enrolled_on, withdrawn_on FROM members
WHERE member_id NOT IN (SELECT member_id FROM latest)
"""

LOANS_APPLY_TRANSACTIONS_SQL = """
WITH base AS (SELECT DISTINCT loan_id, member_id, item_id, loaned_on, due_on, returned_on FROM loans),
fresh AS (
    SELECT DISTINCT loan_id, member_id, item_id, loaned_on, due_on, CAST(NULL AS DATE) AS returned_on
    FROM checkouts WHERE loan_id NOT IN (SELECT loan_id FROM base)
),
scans AS (SELECT loan_id, min(returned_on) AS first_scan FROM loan_returns GROUP BY loan_id),
all_rows AS (SELECT * FROM base UNION ALL SELECT * FROM fresh)
SELECT {distinct} a.loan_id, a.member_id, a.item_id, a.loaned_on, a.due_on,
       coalesce(a.returned_on, s.first_scan) AS returned_on
FROM all_rows a LEFT JOIN scans s ON s.loan_id = a.loan_id
"""

REPAYMENTS_RECORD_SQL = """
WITH payments AS (
    SELECT repayment_id, loan_id, paid_on, amount, min(received_at) AS received_at
    FROM repayments
    WHERE received_at < TIMESTAMPTZ '{instant}'
    GROUP BY repayment_id, loan_id, paid_on, amount
),
batch AS (
    SELECT repayment_id, loan_id, paid_on, amount, min(received_at) AS received_at
    FROM repayments WHERE received_at >= TIMESTAMPTZ '{instant}'
    GROUP BY repayment_id, loan_id, paid_on, amount
)
SELECT repayment_id, loan_id, paid_on, amount, received_at FROM payments
UNION ALL
SELECT repayment_id, loan_id, paid_on, amount, received_at FROM batch
WHERE repayment_id NOT IN (SELECT repayment_id FROM payments)
"""

REPAYMENT_BATCH_INGEST_SQL = """
WITH payments AS (
    SELECT repayment_id, loan_id, paid_on, amount, min(received_at) AS received_at
    FROM repayments GROUP BY repayment_id, loan_id, paid_on, amount
),
starts AS (SELECT loan_id, min(loaned_on) AS first_loaned FROM loans GROUP BY loan_id),
ids AS (SELECT repayment_id, count(*) AS versions FROM payments GROUP BY repayment_id)
SELECT p.repayment_id, p.loan_id, p.paid_on, p.amount, p.received_at
FROM payments p
JOIN starts s ON s.loan_id = p.loan_id
JOIN ids i ON i.repayment_id = p.repayment_id
WHERE p.amount > 0 AND NOT (p.paid_on < s.first_loaned) AND i.versions = 1
"""

LOANS_CLEAN_SQL = """
SELECT loan_id, any_value(member_id) AS member_id, any_value(item_id) AS item_id,
       any_value(loaned_on) AS loaned_on, any_value(due_on) AS due_on,
       any_value(returned_on) AS returned_on
FROM (SELECT DISTINCT loan_id, member_id, item_id, loaned_on, due_on, returned_on FROM loans)
GROUP BY loan_id HAVING count(*) = 1
"""
