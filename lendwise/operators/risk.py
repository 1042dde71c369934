"""How likely loans are to come back late, for reminders sent in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.dates import date_lit
from lendwise.operators.clean import canonical_loans


def late_shares(loans: DataFrame, as_of) -> DataFrame:
    """Per number of days before the due date: loans then still out, and how many came late.

    Learned from loans due before ``as_of``, whose outcome is known by then.
    A loan was still out over a range of days before it was due, so loans
    are counted per range first and only the distinct ranges are spread over their days.
    """
    late = F.col("returned_on").isNull() | (F.col("returned_on") > F.col("due_on"))
    back = F.when(late, 0).otherwise(F.datediff("due_on", "returned_on"))
    ranges = (loans.where(F.col("due_on") < date_lit(as_of))
              .groupBy((back + 1).alias("first"), F.datediff("due_on", "loaned_on").alias("last"))
              .agg(F.count(F.lit(1)).alias("loans"), F.count_if(late).alias("late")).where("first <= last"))
    return (ranges.select(F.explode(F.sequence("first", "last")).alias("days_left"), "loans", "late")
            .groupBy("days_left").agg(F.sum("loans").alias("loans"), F.sum("late").alias("late")))


def late_return_risk(loans: DataFrame, as_of) -> DataFrame:
    """Every loan out and not yet due on ``as_of``, with its risk of coming back late.

    The risk is the share of late returns among earlier loans that were still
    out as many days before they were due.  One loan late and one in time are added
    to each share, which matters only where there are few; without any
    earlier loan the risk is a half.
    """
    day = date_lit(as_of)
    known = canonical_loans(loans).where(F.col("loaned_on") <= day)
    out = (known.where((F.col("due_on") > day) & (F.col("returned_on").isNull() | (F.col("returned_on") > day)))
           .withColumn("days_left", F.datediff("due_on", day)))
    shares = late_shares(known, as_of).select("days_left", ((F.col("late") + 1) / (F.col("loans") + 2)).alias("risk"))
    return (out.join(shares, "days_left", "left")
            .select("loan_id", "member_id", "item_id", "due_on", F.coalesce("risk", F.lit(0.5)).alias("risk")))


LATE_RETURN_RISK_SQL = """
, pending AS (
    SELECT *, CAST(date_diff('day', DATE '{as_of}', due_on) AS INTEGER) AS days_left FROM canon_loans
    WHERE loaned_on <= DATE '{as_of}' AND due_on > DATE '{as_of}'
      AND (returned_on IS NULL OR returned_on > DATE '{as_of}')
),
shares AS (
    SELECT d.days_left,
           (count(*) FILTER (WHERE p.returned_on IS NULL OR p.returned_on > p.due_on) + 1) / (count(*) + 2) AS risk
    FROM (SELECT DISTINCT days_left FROM pending) d
    JOIN canon_loans p ON p.due_on < DATE '{as_of}' AND p.loaned_on <= least(p.due_on - d.days_left, DATE '{as_of}')
     AND (p.returned_on IS NULL OR p.returned_on > p.due_on - d.days_left)
    GROUP BY d.days_left
)
SELECT loan_id, member_id, item_id, due_on, coalesce(risk, 0.5) AS risk FROM pending LEFT JOIN shares USING (days_left)
"""
