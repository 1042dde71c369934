"""The library's yearly statistics, as reported to its funders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.operators.clean import canonical_loans, canonical_payments
from lendwise.operators.membership import category_periods
from lendwise.schemas import MONEY_SUM


def _label(name: str) -> Column:
    """The column trimmed of white space and lower-cased; 'unknown' if null or empty."""
    text = F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))
    return F.when(text != "", text).otherwise("unknown")


def annual_lending_statistics(holdings: DataFrame, loans: DataFrame, repayments: DataFrame,
                              memberships: DataFrame, categories: DataFrame) -> DataFrame:
    """Loans, borrowers, copies lent and fines repaid per year, item type and category.

    The category is the member's on the day of the loan.  Subtotals over all
    item types or all categories have null in that column.  Payments count
    towards the year of their loan.

    Borrowers and copies are counted without repeats in every subtotal, so
    loans first shrink to one row per year, type, category and borrower or
    copy, and only these rows are copied to the subtotals.
    """
    paid = canonical_payments(repayments).groupBy("loan_id").agg(F.sum("amount").alias("repaid"))
    named = categories.select("category_id", _label("category_name").alias("category"))
    periods = (category_periods(memberships).join(named, "category_id", "left")
               .select(F.col("member_id").alias("holder"), "category", "since", "until"))
    types = holdings.select("item_id", _label("item_type").alias("item_type"))
    lent = (canonical_loans(loans).join(paid, "loan_id", "left")
            .join(periods, (F.col("member_id") == F.col("holder")) & (F.col("loaned_on") >= F.col("since"))
                  & (F.col("until").isNull() | (F.col("loaned_on") < F.col("until"))), "left")
            .join(types, "item_id", "left"))
    unknown = F.lit("unknown")
    parties = (lent.select(F.year("loaned_on").alias("year"), F.coalesce("item_type", unknown).alias("item_type"),
                           F.coalesce("category", unknown).alias("category"), "repaid",
                           F.explode(F.array(F.struct(F.lit(True).alias("borrows"), F.col("member_id").alias("id")),
                                             F.struct(F.lit(False).alias("borrows"), F.col("item_id").alias("id"))))
                           .alias("party"))
               .groupBy("year", "item_type", "category", "party.borrows", "party.id")
               .agg(F.count(F.lit(1)).alias("loans"), F.sum("repaid").alias("repaid")))
    keys = ["year", "item_type", "category", "borrows", "id"]
    subtotals = [[k for k in keys if k not in left_out]
                 for left_out in ((), ("item_type",), ("category",), ("item_type", "category"))]
    once = parties.groupingSets(subtotals, *keys).agg(F.sum("loans").alias("loans"), F.sum("repaid").alias("repaid"))
    return once.groupBy("year", "item_type", "category").agg(
        F.sum(F.when(F.col("borrows"), F.col("loans"))).alias("loans"),
        F.count_if("borrows").alias("borrowers"), F.count_if(~F.col("borrows")).alias("copies"),
        F.coalesce(F.sum(F.when(F.col("borrows"), F.col("repaid"))), F.lit(0)).cast(MONEY_SUM).alias("repaid"))


ANNUAL_LENDING_STATISTICS_SQL = """
, entries AS (
    SELECT member_id, starts_on, arg_max(category_id, membership_id) AS category_id
    FROM (SELECT member_id, starts_on, membership_id, coalesce(category_id, -1) AS category_id FROM memberships)
    GROUP BY member_id, starts_on
),
paid AS (SELECT loan_id, sum(amount) AS repaid FROM canon_pay GROUP BY loan_id),
lent AS (
    SELECT CAST(year(l.loaned_on) AS INTEGER) AS year, l.member_id, l.item_id, p.repaid,
           coalesce(nullif(lower(regexp_replace(h.item_type, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') AS item_type,
           coalesce(nullif(lower(regexp_replace(c.category_name, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') AS category
    FROM canon_loans l
    ASOF LEFT JOIN entries e ON e.member_id = l.member_id AND l.loaned_on >= e.starts_on
    LEFT JOIN categories c ON c.category_id = e.category_id
    LEFT JOIN holdings h ON h.item_id = l.item_id
    LEFT JOIN paid p ON p.loan_id = l.loan_id
)
SELECT year, item_type, category, count(*) AS loans, count(DISTINCT member_id) AS borrowers,
       count(DISTINCT item_id) AS copies, CAST(coalesce(sum(repaid), 0) AS DECIMAL(28,2)) AS repaid
FROM lent
GROUP BY GROUPING SETS ((year, item_type, category), (year, item_type), (year, category), (year))
"""
