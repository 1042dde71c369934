"""Integrity rules standing in for database constraints.

One row per distinct (rule, table_name, row_key), where row_key is the id
of the offending row in table_name.  Rules whose compared columns are null
do not fire.  A member holding a large share of the loans makes the loans
side of the member lookup skewed; adaptive execution splits skewed
partitions of the left side of a left outer join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.operators.clean import spread


def _rules(df: DataFrame, table: str, key: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """One pass over ``df``: an array of the rules each row breaks, exploded."""
    broken = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]),
                      lambda r: r.isNotNull())
    return (df.select(F.col(key).cast("bigint").alias("row_key"), broken.alias("_rules"))
            .where(F.size("_rules") > 0)
            .select(F.explode("_rules").alias("rule"), F.lit(table).alias("table_name"),
                    "row_key"))


def _duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
    dup = spread(df.select(key), key).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return dup.select(F.lit("duplicate_key").alias("rule"), F.lit(table).alias("table_name"),
                      F.col(key).cast("bigint").alias("row_key"))


def integrity_violations(members: DataFrame, holdings: DataFrame, loans: DataFrame,
                         repayments: DataFrame) -> DataFrame:
    """Every breach of the key, link, date and money rules.

    Each table is read once for its row rules: loans are joined to members
    and holdings (left joins carrying a "found" flag) and every rule of a
    loan is evaluated on that joined row, so the loans are shuffled for the
    member and item lookups once, not once per rule.
    """
    c = F.col
    member_rows = _rules(members, "members", "member_id", [
        ("missing_required", c("member_name").isNull() | c("enrolled_on").isNull()),
        ("withdrawn_before_enrolled", c("withdrawn_on") < c("enrolled_on")),
    ])
    holding_rows = _rules(holdings, "holdings", "item_id", [
        ("missing_required", c("title").isNull()),
    ])
    spans = members.select("member_id", c("enrolled_on").alias("_enrolled"),
                           c("withdrawn_on").alias("_withdrawn"), F.lit(True).alias("_member"))
    items = holdings.select("item_id", F.lit(True).alias("_item")).distinct()
    linked = loans.join(spans, "member_id", "left").join(items, "item_id", "left")
    loan_rows = _rules(linked, "loans", "loan_id", [
        ("missing_required", c("due_on").isNull()),
        ("unknown_member", c("member_id").isNotNull() & c("_member").isNull()),
        ("unknown_item", c("item_id").isNotNull() & c("_item").isNull()),
        ("due_before_loaned", c("due_on") < c("loaned_on")),
        ("returned_before_loaned", c("returned_on") < c("loaned_on")),
        ("loan_outside_membership", c("_member") & c("_enrolled").isNotNull()
         & ((c("loaned_on") < c("_enrolled")) | (c("loaned_on") >= c("_withdrawn")))),
    ])
    starts = (spread(loans.select("loan_id", "loaned_on"), "loan_id").groupBy("loan_id")
              .agg(F.max("loaned_on").alias("_latest_start"), F.lit(True).alias("_loan")))
    paid = repayments.join(starts, "loan_id", "left")
    repayment_rows = _rules(paid, "repayments", "repayment_id", [
        ("unknown_loan", c("loan_id").isNotNull() & c("_loan").isNull()),
        ("paid_before_loaned", c("paid_on") < c("_latest_start")),
        ("non_positive_amount", c("amount") <= 0),
    ])
    parts = [member_rows, holding_rows, loan_rows, repayment_rows,
             _duplicates(members, "members", "member_id"),
             _duplicates(holdings, "holdings", "item_id"),
             _duplicates(loans, "loans", "loan_id"),
             _duplicates(repayments, "repayments", "repayment_id")]
    return reduce(DataFrame.unionByName, parts).distinct()


INTEGRITY_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
    SELECT 'missing_required' AS rule, 'members' AS table_name, member_id AS row_key FROM members
        WHERE member_name IS NULL OR enrolled_on IS NULL
    UNION ALL SELECT 'missing_required', 'holdings', item_id FROM holdings WHERE title IS NULL
    UNION ALL SELECT 'missing_required', 'loans', loan_id FROM loans WHERE due_on IS NULL
    UNION ALL SELECT 'duplicate_key', 'members', member_id FROM members GROUP BY 3 HAVING count(*) > 1
    UNION ALL SELECT 'duplicate_key', 'holdings', item_id FROM holdings GROUP BY 3 HAVING count(*) > 1
    UNION ALL SELECT 'duplicate_key', 'loans', loan_id FROM loans GROUP BY 3 HAVING count(*) > 1
    UNION ALL SELECT 'duplicate_key', 'repayments', repayment_id FROM repayments
        GROUP BY 3 HAVING count(*) > 1
    UNION ALL SELECT 'unknown_member', 'loans', loan_id FROM loans
        WHERE member_id NOT IN (SELECT member_id FROM members)
    UNION ALL SELECT 'unknown_item', 'loans', loan_id FROM loans
        WHERE item_id NOT IN (SELECT item_id FROM holdings)
    UNION ALL SELECT 'unknown_loan', 'repayments', repayment_id FROM repayments
        WHERE loan_id NOT IN (SELECT loan_id FROM loans)
    UNION ALL SELECT 'withdrawn_before_enrolled', 'members', member_id FROM members
        WHERE withdrawn_on < enrolled_on
    UNION ALL SELECT 'due_before_loaned', 'loans', loan_id FROM loans WHERE due_on < loaned_on
    UNION ALL SELECT 'returned_before_loaned', 'loans', loan_id FROM loans WHERE returned_on < loaned_on
    UNION ALL SELECT 'paid_before_loaned', 'repayments', r.repayment_id FROM repayments r
        WHERE EXISTS (SELECT 1 FROM loans l WHERE l.loan_id = r.loan_id AND r.paid_on < l.loaned_on)
    UNION ALL SELECT 'loan_outside_membership', 'loans', l.loan_id FROM loans l
        JOIN members m ON m.member_id = l.member_id
        WHERE m.enrolled_on IS NOT NULL
          AND (l.loaned_on < m.enrolled_on OR l.loaned_on >= m.withdrawn_on)
    UNION ALL SELECT 'non_positive_amount', 'repayments', repayment_id FROM repayments WHERE amount <= 0
)
"""
