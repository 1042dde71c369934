"""Canonical loans and payments: the cleaning every report starts from.

Loans: exact repeated rows count once, and a loan_id that carries two or
more different rows is ambiguous and left out.  Payments: rows equal in
(repayment_id, loan_id, paid_on, amount) are one payment whatever their
received_at, and a repayment_id with differing content is left out.

Rows are brought together by id first and aggregated there: most ids have a
single row, so aggregating before the shuffle would hold every row of a file
in memory and save nothing.  Every row of an id is the same exactly when the
smallest equals the largest, so one shuffle both removes repeats and finds
conflicts.  The output stays hash-partitioned by the id, which later joins
and aggregations on that id reuse.  A large table is dealt to more tasks, so
that each holds a bounded number of ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.dates import date_lit
from lendwise.schemas import LOAN_COLUMNS
from lendwise.sources.tables import shuffle_partitions


#: Rows that one task sorts or groups, which take about 100 MB.
TASK_ROWS = 1_000_000


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the rows of each key in one task, and more tasks the more rows there are.

    A large table gets at least the session's number of shuffle partitions.  Rows of a table in
    Parquet files are counted from the files' footers.
    """
    parts = -(-df.count() // TASK_ROWS)
    if parts <= 1:
        return df.repartition(key)
    return df.repartition(max(parts, shuffle_partitions(df.sparkSession)), key)


def _versions(df: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """The smallest and the largest version of each key, as structs ``low`` and ``high``.

    Structs are aggregated in sorted order, which holds one key at a time and
    lets the sort go to disk.
    """
    version = F.struct(*value_cols)
    return (spread(df.select(key, *value_cols), key).groupBy(key)
            .agg(F.min(version).alias("low"), F.max(version).alias("high")))


def _single_version(df: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """One row per key whose rows are all identical over value_cols."""
    return _versions(df, key, value_cols).where("low <=> high").select(key, "low.*")


def canonical_loans(loans: DataFrame) -> DataFrame:
    """One row per unambiguous loan_id, exact repeats collapsed."""
    return _single_version(loans, "loan_id", [c for c in LOAN_COLUMNS if c != "loan_id"])


def canonical_payments(repayments: DataFrame) -> DataFrame:
    """One row per unambiguous repayment_id: (repayment_id, loan_id, paid_on, amount)."""
    return _single_version(repayments, "repayment_id", ["loan_id", "paid_on", "amount"])


def counted_payments(repayments: DataFrame, as_of) -> DataFrame:
    """Canonical payments made on or before as_of.

    Ambiguity is decided over the whole table, so the date filter runs after
    the aggregation.
    """
    return canonical_payments(repayments).where(F.col("paid_on") <= date_lit(as_of))


def distinct_payments(repayments: DataFrame) -> DataFrame:
    """One row per payment (the four identifying columns), earliest received_at.

    Unlike :func:`canonical_payments`, two payments sharing a repayment_id
    with different content are both kept.
    """
    return (repayments.groupBy("repayment_id", "loan_id", "paid_on", "amount")
            .agg(F.min("received_at").alias("received_at")))


def loans_clean(loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the loan history into clean rows and quarantined conflicts.

    Returns ``(clean, quarantine)``: clean has one row per loan_id with a
    single distinct version (values unchanged, odd dates and unknown keys
    kept); quarantine has each distinct row of every loan_id with two or
    more versions.

    Quarantined rows are found where the shuffle by loan_id has already put
    all versions of an id, so neither part shuffles the history twice.
    """
    values = [c for c in LOAN_COLUMNS if c != "loan_id"]
    conflicting = _versions(loans, "loan_id", values).where("NOT low <=> high").select("loan_id")
    quarantine = (spread(loans.select("loan_id", *values), "loan_id")
                  .join(conflicting, "loan_id", "left_semi").select(*LOAN_COLUMNS)
                  .repartition(*LOAN_COLUMNS).distinct())
    return canonical_loans(loans), quarantine


#: The cleaning rules above written as SQL common table expressions, for
#: checking the DataFrame code against an independent SQL engine.  Reports
#: append their own SELECT; ``{as_of}`` is the reporting date.
CANONICAL_SQL = """
WITH canon_loans AS (
    SELECT loan_id, any_value(member_id) AS member_id, any_value(item_id) AS item_id,
           any_value(loaned_on) AS loaned_on, any_value(due_on) AS due_on,
           any_value(returned_on) AS returned_on
    FROM (SELECT DISTINCT loan_id, member_id, item_id, loaned_on, due_on, returned_on FROM loans)
    GROUP BY loan_id
    HAVING count(*) = 1
),
loan_days AS (
    SELECT loan_id, member_id, item_id, loaned_on, due_on, returned_on,
           CAST(CASE WHEN due_on IS NULL THEN 0
                     ELSE greatest(0, date_diff('day', due_on,
                                                coalesce(returned_on, DATE '{as_of}')))
                END AS INTEGER) AS overdue_days
    FROM (SELECT loan_id, member_id, item_id, loaned_on, due_on,
                 CASE WHEN returned_on <= DATE '{as_of}' THEN returned_on END AS returned_on
          FROM canon_loans WHERE loaned_on <= DATE '{as_of}')
),
canon_pay AS (
    SELECT repayment_id, any_value(loan_id) AS loan_id, any_value(paid_on) AS paid_on,
           any_value(amount) AS amount
    FROM (SELECT DISTINCT repayment_id, loan_id, paid_on, amount FROM repayments)
    GROUP BY repayment_id
    HAVING count(*) = 1
),
pay AS (SELECT * FROM canon_pay WHERE paid_on <= DATE '{as_of}'),
fines AS (
    SELECT loan_id, member_id, overdue_days,
           CAST(overdue_days * CAST({rate} AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS fine_amount
    FROM loan_days WHERE overdue_days > 0
),
repaid AS (
    SELECT loan_id, CAST(sum(amount) AS DECIMAL(28,2)) AS repaid, min(paid_on) AS first_paid_on
    FROM pay GROUP BY loan_id
),
ledger AS (
    SELECT coalesce(l.loan_id, r.loan_id) AS loan_id, l.member_id,
           CAST(coalesce(f.fine_amount, 0) AS DECIMAL(28,2)) AS fined,
           CAST(coalesce(r.repaid, 0) AS DECIMAL(28,2)) AS repaid,
           r.loan_id IS NOT NULL AS paid, r.first_paid_on,
           CAST(greatest(coalesce(f.fine_amount, 0) - coalesce(r.repaid, 0), 0) AS DECIMAL(28,2))
               AS outstanding,
           CAST(greatest(coalesce(r.repaid, 0) - coalesce(f.fine_amount, 0), 0) AS DECIMAL(28,2))
               AS credit,
           coalesce(d.overdue_days, 0) AS overdue_days, d.returned_on, l.due_on,
           d.loan_id IS NOT NULL AS visible
    FROM canon_loans l
    LEFT JOIN loan_days d ON d.loan_id = l.loan_id
    LEFT JOIN fines f ON f.loan_id = l.loan_id
    FULL OUTER JOIN repaid r ON r.loan_id = l.loan_id
)
"""
