"""Repayment reports: members' repayment activity and the total fines repaid.

All of them count a payment once (redeliveries collapse on the identifying
columns), leave out repayment ids whose content conflicts, and count only
payments made on or before the reporting date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.operators.balances import zero, loan_ledger
from lendwise.operators.clean import canonical_loans, counted_payments
from lendwise.operators.sequences import running_sum_within
from lendwise.schemas import MONEY_SUM

GRAINS = ("day", "month", "year")


def _totals():
    return [F.count(F.lit(1)).alias("repayment_count"),
            F.coalesce(F.sum("amount"), zero()).cast(MONEY_SUM).alias("total_repaid")]


def member_repayment_activity(members: DataFrame, loans: DataFrame, repayments: DataFrame,
                              as_of) -> DataFrame:
    """Per paying member: payments, loans paid, amount and first and last payment day.

    Payments are first summed per loan: that shuffle on loan_id lines them
    up with the canonical loans (also keyed by loan_id), so the member lookup
    joins without moving the loans again, and the final per-member
    aggregation only sees one row per paid loan.  A busy member's rows are
    combined map-side before they reach the member's reducer.  Payments of
    unknown or ambiguous loans fall under a null member_id.
    """
    per_loan = counted_payments(repayments, as_of).groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"),
        F.min("paid_on").alias("first"), F.max("paid_on").alias("last"))
    owners = canonical_loans(loans).select("loan_id", "member_id")
    per_member = (per_loan.join(owners, "loan_id", "left")
                  .groupBy("member_id").agg(
                      F.sum("n").alias("repayment_count"),
                      F.count(F.lit(1)).alias("loan_count"),
                      F.sum("s").cast(MONEY_SUM).alias("total_repaid"),
                      F.min("first").alias("first_paid_on"),
                      F.max("last").alias("last_paid_on")))
    names = members.select("member_id", "member_name")
    return per_member.join(names, "member_id", "left").select(
        "member_id", "member_name", F.col("repayment_count").cast("bigint"),
        F.col("loan_count").cast("bigint"), "total_repaid", "first_paid_on", "last_paid_on")


def total_fines_repaid(repayments: DataFrame, as_of) -> DataFrame:
    """Exactly one row: number of counted payments and their sum, (0, 0.00) when none."""
    return counted_payments(repayments, as_of).agg(*_totals())


def fines_repaid_by_period(repayments: DataFrame, as_of, grain: str = "month") -> DataFrame:
    """The total report per day, month or year of paid_on; empty periods omitted."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    period = F.col("paid_on") if grain == "day" else F.trunc("paid_on", grain)
    return (counted_payments(repayments, as_of).groupBy(period.alias("period_start"))
            .agg(*_totals()))


def fines_repaid_rollup(repayments: DataFrame, as_of) -> DataFrame:
    """Repaid by (year, month), with year subtotals and a grand total row.

    Payments are aggregated once per month (a calendar-bounded table); the
    rollup and the grand total are computed from that.  The grand total is a
    global aggregate, so it exists even when nothing was paid.
    """
    monthly = (counted_payments(repayments, as_of)
               .groupBy(F.year("paid_on").alias("year"), F.month("paid_on").alias("month"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    parts = (monthly.rollup("year", "month")
             .agg(F.sum("n").alias("repayment_count"),
                  F.sum("s").cast(MONEY_SUM).alias("total_repaid"),
                  F.grouping_id().alias("_g"))
             .where(F.col("_g") < 3)
             .select("year", "month", "repayment_count", "total_repaid"))
    grand = monthly.agg(
        F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("repayment_count"),
        F.coalesce(F.sum("s"), zero()).cast(MONEY_SUM).alias("total_repaid"))
    return parts.unionByName(grand).select(
        F.col("year").cast("int"), F.col("month").cast("int"),
        F.col("repayment_count").cast("bigint"), "total_repaid")


def repayment_ledger(loans: DataFrame, repayments: DataFrame, as_of) -> DataFrame:
    """Each counted payment with its loan's member and the running amount repaid.

    The running sum is split by day (:func:`running_sum_within`), so a loan
    with a great many instalments does not put them all in one task.
    """
    owners = canonical_loans(loans).select("loan_id", "member_id")
    paid = counted_payments(repayments, as_of).join(owners, "loan_id", "left")
    running = running_sum_within(paid, "loan_id", "paid_on", "repayment_id", "amount",
                                 "repaid_to_date")
    return running.select("repayment_id", "loan_id", "paid_on", "amount", "member_id",
                          F.col("repaid_to_date").cast(MONEY_SUM))


def repayment_lag(loans: DataFrame, repayments: DataFrame, as_of) -> DataFrame:
    """Days from a late return to the first repayment, per paid late-returned loan."""
    rate = 0  # fines play no part here; the ledger needs a rate
    ledger = loan_ledger(loans, repayments, as_of, rate)
    return (ledger.where(F.col("visible") & F.col("paid") & F.col("returned_on").isNotNull()
                         & F.col("due_on").isNotNull()
                         & (F.col("returned_on") > F.col("due_on")))
            .select("loan_id", "member_id", "returned_on", "first_paid_on",
                    F.datediff("first_paid_on", "returned_on").cast("int").alias("lag_days")))


# SQL statements of the same reports, run after ``CANONICAL_SQL``.
MEMBER_REPAYMENT_ACTIVITY_SQL = """
SELECT l.member_id, any_value(m.member_name) AS member_name, count(*) AS repayment_count,
       count(DISTINCT p.loan_id) AS loan_count, CAST(sum(p.amount) AS DECIMAL(28,2)) AS total_repaid,
       min(p.paid_on) AS first_paid_on, max(p.paid_on) AS last_paid_on
FROM pay p
LEFT JOIN canon_loans l ON l.loan_id = p.loan_id
LEFT JOIN members m ON m.member_id = l.member_id
GROUP BY l.member_id
"""

TOTAL_FINES_REPAID_SQL = """
SELECT count(*) AS repayment_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_repaid
FROM pay
"""

FINES_REPAID_BY_PERIOD_SQL = """
SELECT date_trunc('{grain}', paid_on)::DATE AS period_start, count(*) AS repayment_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_repaid
FROM pay GROUP BY 1
"""

FINES_REPAID_ROLLUP_SQL = """
SELECT CAST(year(paid_on) AS INTEGER) AS year, CAST(month(paid_on) AS INTEGER) AS month,
       count(*) AS repayment_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_repaid
FROM pay GROUP BY 1, 2
UNION ALL
SELECT CAST(year(paid_on) AS INTEGER), CAST(NULL AS INTEGER), count(*),
       CAST(sum(amount) AS DECIMAL(28,2))
FROM pay GROUP BY 1
UNION ALL
SELECT CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), count(*),
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2))
FROM pay
"""

REPAYMENT_LEDGER_SQL = """
SELECT p.repayment_id, p.loan_id, p.paid_on, p.amount, l.member_id,
       CAST(sum(p.amount) OVER (PARTITION BY p.loan_id ORDER BY p.paid_on, p.repayment_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(28,2)) AS repaid_to_date
FROM pay p LEFT JOIN canon_loans l ON l.loan_id = p.loan_id
"""

REPAYMENT_LAG_SQL = """
SELECT d.loan_id, d.member_id, d.returned_on, r.first_paid_on,
       CAST(date_diff('day', d.returned_on, r.first_paid_on) AS INTEGER) AS lag_days
FROM loan_days d JOIN repaid r ON r.loan_id = d.loan_id
WHERE d.returned_on IS NOT NULL AND d.due_on IS NOT NULL AND d.returned_on > d.due_on
"""
