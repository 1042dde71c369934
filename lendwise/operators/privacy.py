"""Forgetting who borrowed what."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.dates import date_lit, fine_amount
from lendwise.operators.clean import counted_payments, loans_clean
from lendwise.schemas import LOAN_COLUMNS


def loan_history_anonymize(loans: DataFrame, repayments: DataFrame, as_of, days: int,
                           daily_rate) -> DataFrame:
    """The distinct loans, without the member of those settled.

    A loan is settled when it came back at least ``days`` days before as_of
    and its payments by as_of cover its fine.  A loan_id with differing rows
    keeps its members.  Anonymizing the result again changes nothing.
    """
    clean, ambiguous = loans_clean(loans)
    repaid = counted_payments(repayments, as_of).groupBy("loan_id").agg(F.sum("amount").alias("repaid"))
    late = F.greatest(F.coalesce(F.datediff("returned_on", "due_on"), F.lit(0)), F.lit(0))
    settled = ((F.col("returned_on") <= F.date_sub(date_lit(as_of), days))
               & (F.coalesce(F.col("repaid"), F.lit(0)) >= fine_amount(late, daily_rate)))
    return (clean.join(repaid, "loan_id", "left")
            .withColumn("member_id", F.when(~F.coalesce(settled, F.lit(False)), F.col("member_id")))
            .select(*LOAN_COLUMNS).unionByName(ambiguous.select(*LOAN_COLUMNS)))


LOAN_HISTORY_ANONYMIZE_SQL = """
SELECT l.loan_id,
       CASE WHEN c.loan_id IS NOT NULL AND l.returned_on <= DATE '{as_of}' - {days}
                 AND coalesce(r.repaid, 0) >= greatest(0, coalesce(date_diff('day', l.due_on, l.returned_on), 0))
                                              * CAST({rate} AS DECIMAL(18,2))
            THEN NULL ELSE l.member_id END AS member_id,
       l.item_id, l.loaned_on, l.due_on, l.returned_on
FROM (SELECT DISTINCT loan_id, member_id, item_id, loaned_on, due_on, returned_on FROM loans) l
LEFT JOIN canon_loans c ON c.loan_id = l.loan_id
LEFT JOIN repaid r ON r.loan_id = l.loan_id
"""
