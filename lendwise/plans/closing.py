"""Jobs that write dated outputs: fines snapshots, their backfill, the daily close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.dates import as_date

from lendwise.operators.balances import loan_balances_of, loan_ledger, member_balances_of
from lendwise.operators.clean import canonical_loans
from lendwise.operators.integrity import integrity_violations
from lendwise.operators.status import fines_of
from lendwise.schemas import FINES
from lendwise.sources import snapshots


def fines_snapshot(loans: DataFrame, root: str, as_of, daily_rate) -> DataFrame:
    """Compute the fines owed on as_of, store them as that date's snapshot, read them back."""
    spark = loans.sparkSession
    fines = fines_of(canonical_loans(loans), as_of, daily_rate)
    snapshots.write_dated(fines, root, as_of)
    return snapshots.read_dated(spark, root, as_of, FINES)


def fines_snapshot_backfill(loans: DataFrame, root: str, first_month, last_month,
                            daily_rate) -> DataFrame:
    """Write the month-end snapshots from first_month to last_month, skipping done dates.

    The canonical loans are computed once and checkpointed to the shared
    checkpoint folder, so every pending date is a scan of that table rather
    than another shuffle of the loans.  A date counts as done only once its
    marker is written after the data, so a run stopped midway redoes just
    the unfinished dates.
    """
    spark = loans.sparkSession
    dates = snapshots.month_ends(first_month, last_month)
    pending = [d for d in dates if not snapshots.is_done(spark, root, d)]
    if pending:
        clean = canonical_loans(loans).checkpoint()
        for as_of in pending:
            snapshots.write_dated(fines_of(clean, as_of, daily_rate), root, as_of)
    return snapshots.read_fines(spark, root, dates)


def daily_fines_close(members: DataFrame, holdings: DataFrame, loans: DataFrame,
                      repayments: DataFrame, as_of, daily_rate, root: str) -> DataFrame:
    """Close one day: integrity report, fines snapshot, loan and member balances.

    Each output goes to ``<root>/<output>/as_of=<date>``; a rerun replaces
    that date only.  Member balances are summed from the loan balances just
    written, so the ledger is computed once.  Returns the member balances.
    """
    spark = loans.sparkSession
    snapshots.write_dated(integrity_violations(members, holdings, loans, repayments),
                          f"{root}/integrity", as_of)
    clean = canonical_loans(loans).checkpoint()
    snapshots.write_dated(fines_of(clean, as_of, daily_rate), f"{root}/fines", as_of)
    ledger = loan_ledger(loans, repayments, as_of, daily_rate, clean_loans=clean)
    snapshots.write_dated(loan_balances_of(ledger), f"{root}/loan_balances", as_of)
    balances = spark.read.parquet(snapshots.date_dir(f"{root}/loan_balances", as_of))
    snapshots.write_dated(member_balances_of(members, balances), f"{root}/member_balances", as_of)
    written = spark.read.parquet(snapshots.date_dir(f"{root}/member_balances", as_of))
    return written.select(F.lit(as_date(as_of)).alias("as_of"), "member_id", "fined", "repaid",
                          "outstanding", "credit")


# SQL statements of the same outputs, run after ``CANONICAL_SQL``.
FINES_SNAPSHOT_SQL = """
SELECT DATE '{as_of}' AS as_of, loan_id, member_id, overdue_days, fine_amount FROM fines
"""

FINES_SNAPSHOT_BACKFILL_SQL = """
, ends AS (
    SELECT last_day(CAST(g.m AS DATE)) AS as_of
    FROM generate_series(TIMESTAMP '{first_month}', TIMESTAMP '{last_month}', INTERVAL 1 MONTH) AS g(m)
),
days AS (
    SELECT e.as_of, l.loan_id, l.member_id,
           CAST(CASE WHEN l.due_on IS NULL THEN 0 ELSE greatest(0, date_diff('day', l.due_on,
                coalesce(CASE WHEN l.returned_on <= e.as_of THEN l.returned_on END, e.as_of))) END
                AS INTEGER) AS overdue_days
    FROM canon_loans l JOIN ends e ON l.loaned_on <= e.as_of
)
SELECT as_of, loan_id, member_id, overdue_days,
       CAST(overdue_days * CAST({rate} AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS fine_amount
FROM days WHERE overdue_days > 0
"""
