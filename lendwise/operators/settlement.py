"""Settling members' accounts: fines at each category's rate, paid by overpayments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.dates import date_lit
from lendwise.operators.clean import canonical_loans, counted_payments
from lendwise.operators.membership import category_periods
from lendwise.operators.sequences import running_sum_within
from lendwise.schemas import MONEY_SUM
from lendwise.session import ensure_checkpoint_dir


def category_fines(loans: DataFrame, memberships: DataFrame, categories: DataFrame, as_of) -> DataFrame:
    """loan_id and its fine, each overdue day at the rate of the member's category that day.

    ``loans`` holds each loan once.  Days without a category or rate cost nothing,
    and loans without a fine may be missing.  A loan meets each period of its
    member's categories once, not every single day.
    """
    last = F.least("returned_on", date_lit(as_of))
    late = (loans.select("loan_id", "member_id", F.date_add("due_on", 1).alias("first"), last.alias("last"))
            .where("first <= last"))
    rates = (category_periods(memberships).join(categories.select("category_id", "daily_rate"), "category_id")
             .where("daily_rate != 0").drop("category_id").withColumnRenamed("member_id", "holder"))
    charged = late.join(rates, (F.col("member_id") == F.col("holder")) & (F.col("since") <= F.col("last"))
                        & (F.col("until").isNull() | (F.col("until") > F.col("first"))))
    days = F.datediff(F.least(F.date_add("last", 1), "until"), F.greatest("first", "since"))
    return charged.groupBy("loan_id").agg(F.sum(days * F.col("daily_rate")).cast(MONEY_SUM).alias("fined"))


def member_accounts_settle(loans: DataFrame, repayments: DataFrame, memberships: DataFrame,
                           categories: DataFrame, as_of) -> DataFrame:
    """What each underpaid loan still owes once its member's overpayments are used.

    Overpayments on some loans pay the member's other loans, the earliest due
    first (without a due date last, then by loan_id), until they are used up.
    Payments on unknown or ambiguous loans belong to no member and pay nothing.
    """
    made = canonical_loans(loans).where(F.col("loaned_on") <= date_lit(as_of))
    paid = counted_payments(repayments, as_of).groupBy("loan_id").agg(F.sum("amount").alias("repaid"))
    zero = F.lit(0).cast(MONEY_SUM)
    ensure_checkpoint_dir(loans.sparkSession)
    accounts = (made.select("loan_id", "member_id", "due_on")
                .join(category_fines(made, memberships, categories, as_of), "loan_id", "left")
                .join(paid, "loan_id", "left")
                .withColumns({c: F.coalesce(F.col(c).cast(MONEY_SUM), zero) for c in ("fined", "repaid")})
                .where("fined != repaid").checkpoint())
    spare = (accounts.where("repaid > fined").groupBy("member_id")
             .agg(F.sum(F.col("repaid") - F.col("fined")).alias("spare")))
    owing = (accounts.where("fined > repaid").withColumn("debt", F.col("fined") - F.col("repaid"))
             .withColumn("due_day", F.coalesce(F.unix_date("due_on"), F.lit(2 ** 31 - 1))))
    queued = running_sum_within(owing, "member_id", "due_day", "loan_id", "debt", "debts")
    left = F.coalesce("spare", zero) - (F.col("debts") - F.col("debt"))
    return (queued.join(spare, "member_id", "left")
            .withColumn("covered", F.greatest(zero, F.least("debt", left)))
            .select("loan_id", "member_id", "fined", "repaid", F.col("covered").cast(MONEY_SUM).alias("covered"),
                    (F.col("debt") - F.col("covered")).cast(MONEY_SUM).alias("owed")))


MEMBER_ACCOUNTS_SETTLE_SQL = """
, entries AS (
    SELECT member_id, starts_on, arg_max(category_id, membership_id) AS category_id
    FROM (SELECT member_id, starts_on, membership_id, coalesce(category_id, -1) AS category_id FROM memberships)
    GROUP BY member_id, starts_on
),
late_days AS (
    SELECT loan_id, member_id, CAST(unnest(generate_series(
        due_on + INTERVAL 1 DAY, least(returned_on, DATE '{as_of}'), INTERVAL 1 DAY)) AS DATE) AS day
    FROM canon_loans WHERE loaned_on <= DATE '{as_of}' AND due_on < least(returned_on, DATE '{as_of}')
),
charged AS (
    SELECT d.loan_id, sum(c.daily_rate) AS fined
    FROM late_days d ASOF JOIN entries e ON e.member_id = d.member_id AND d.day >= e.starts_on
    JOIN categories c ON c.category_id = e.category_id
    GROUP BY d.loan_id
),
accounts AS (
    SELECT l.loan_id, l.member_id, l.due_on, coalesce(c.fined, 0) AS fined, coalesce(r.repaid, 0) AS repaid
    FROM canon_loans l LEFT JOIN charged c USING (loan_id) LEFT JOIN repaid r USING (loan_id)
    WHERE l.loaned_on <= DATE '{as_of}'
),
queued AS (
    SELECT *, fined - repaid AS debt, coalesce(sum(fined - repaid) OVER (
               PARTITION BY member_id ORDER BY due_on NULLS LAST, loan_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier,
           coalesce((SELECT sum(o.repaid - o.fined) FROM accounts o
                     WHERE o.member_id = a.member_id AND o.repaid > o.fined), 0) AS spare
    FROM accounts a WHERE fined > repaid
)
SELECT loan_id, member_id, CAST(fined AS DECIMAL(28,2)) AS fined, CAST(repaid AS DECIMAL(28,2)) AS repaid,
       CAST(greatest(0, least(debt, spare - earlier)) AS DECIMAL(28,2)) AS covered,
       CAST(debt - greatest(0, least(debt, spare - earlier)) AS DECIMAL(28,2)) AS owed
FROM queued
"""
