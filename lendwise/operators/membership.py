"""Members by category and by year of enrollment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.dates import date_lit
from lendwise.operators.clean import canonical_loans


def category_periods(memberships: DataFrame) -> DataFrame:
    """member_id, category_id and the days it holds: from ``since`` until before ``until``.

    A member's entry holds until its next one begins, the last one without end
    (``until`` is null).  Of entries that begin on one day the highest membership_id counts.
    """
    entries = (memberships.groupBy("member_id", "starts_on")
               .agg(F.max(F.struct("membership_id", "category_id")).alias("entry")))
    following = F.lead("starts_on").over(Window.partitionBy("member_id").orderBy("starts_on"))
    return entries.select("member_id", "entry.category_id", F.col("starts_on").alias("since"),
                          following.alias("until"))


def member_borrowing_limits(members: DataFrame, loans: DataFrame, memberships: DataFrame,
                            categories: DataFrame, as_of) -> DataFrame:
    """Members holding more distinct items on as_of than their category allows.

    A member's category is that of its latest entry begun by as_of, ties going
    to the highest membership_id.  Members without an entry, or whose entry
    names no known category, have no limit, and neither has a category whose
    borrowing_limit is null.
    """
    d = date_lit(as_of)
    held = (canonical_loans(loans)
            .where((F.col("loaned_on") <= d) & (F.col("returned_on").isNull() | (F.col("returned_on") > d)))
            .groupBy("member_id").agg(F.count_distinct("item_id").alias("items_held")))
    current = (memberships.where(F.col("starts_on") <= d).groupBy("member_id")
               .agg(F.max(F.struct("starts_on", "membership_id", "category_id")).alias("entry"))
               .select("member_id", "entry.category_id"))
    over = (held.join(current, "member_id").join(categories, "category_id")
            .where(F.col("items_held") > F.col("borrowing_limit")))
    return (over.join(members.select("member_id", "member_name"), "member_id", "left")
            .select("member_id", "member_name", "category_name", "borrowing_limit", "items_held",
                    (F.col("items_held") - F.col("borrowing_limit")).alias("excess")))


def member_retention_by_cohort(members: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    """Share of each year's new members who borrow in each later year, up to as_of.

    Only loans made since the member's enrollment count.  A member borrowed in
    a year since enrolling exactly if its last loan of that year is not before
    the enrollment, so loans shrink to one row per member and year first.
    """
    d = date_lit(as_of)
    enrolled = (members.where(F.col("enrolled_on") <= d)
                .select("member_id", "enrolled_on", F.year("enrolled_on").alias("cohort_year")))
    sizes = enrolled.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("members"))
    last_loans = (canonical_loans(loans).where(F.col("loaned_on") <= d)
                  .groupBy("member_id", F.year("loaned_on").alias("loan_year"))
                  .agg(F.max("loaned_on").alias("last_loan")))
    borrowers = (last_loans.join(enrolled, "member_id").where("last_loan >= enrolled_on")
                 .groupBy("cohort_year", "loan_year").agg(F.count(F.lit(1)).alias("borrowers")))
    return (borrowers.join(sizes, "cohort_year")
            .select("cohort_year", "loan_year", "members", "borrowers",
                    (F.col("borrowers") / F.col("members")).alias("retention")))


MEMBER_BORROWING_LIMITS_SQL = """
, held AS (
    SELECT member_id, count(DISTINCT item_id) AS items_held FROM canon_loans
    WHERE loaned_on <= DATE '{as_of}' AND (returned_on IS NULL OR returned_on > DATE '{as_of}')
    GROUP BY member_id
),
entries AS (
    SELECT member_id, category_id,
           row_number() OVER (PARTITION BY member_id ORDER BY starts_on DESC, membership_id DESC) AS place
    FROM (SELECT DISTINCT * FROM memberships) WHERE starts_on <= DATE '{as_of}'
)
SELECT h.member_id, m.member_name, c.category_name, c.borrowing_limit, h.items_held,
       h.items_held - c.borrowing_limit AS excess
FROM held h
JOIN entries e ON e.member_id = h.member_id AND e.place = 1
JOIN categories c ON c.category_id = e.category_id
LEFT JOIN members m ON m.member_id = h.member_id
WHERE h.items_held > c.borrowing_limit
"""

MEMBER_RETENTION_BY_COHORT_SQL = """
, cohorts AS (
    SELECT member_id, enrolled_on, CAST(year(enrolled_on) AS INTEGER) AS cohort_year
    FROM members WHERE enrolled_on <= DATE '{as_of}'
),
sizes AS (SELECT cohort_year, count(*) AS members FROM cohorts GROUP BY cohort_year),
years AS (
    SELECT c.cohort_year, CAST(year(l.loaned_on) AS INTEGER) AS loan_year,
           count(DISTINCT l.member_id) AS borrowers
    FROM cohorts c JOIN canon_loans l ON l.member_id = c.member_id
    WHERE l.loaned_on BETWEEN c.enrolled_on AND DATE '{as_of}'
    GROUP BY 1, 2
)
SELECT cohort_year, loan_year, members, borrowers, borrowers / members AS retention
FROM years JOIN sizes USING (cohort_year)
"""
