"""Reconciling fines against repayments, per loan and per member.

Repayments are summed per loan *before* they meet the fines: joining fines
to raw instalments would count a fine once per instalment.  Both sides are
then partitioned by loan_id (canonical loans come out of an aggregation on
loan_id, the repaid sums out of one too), so the full outer join between
them adds no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.dates import date_lit, fine_amount, overdue_days, visible_return
from lendwise.operators.clean import canonical_loans, counted_payments
from lendwise.operators.status import active_member_filter
from lendwise.schemas import MONEY_SUM


def zero() -> F.Column:
    """0.00 as DECIMAL(28,2)."""
    return F.lit(0).cast(MONEY_SUM)

#: Overdue-day buckets for ageing outstanding fines: (name, first day, last day).
AGING_BUCKETS = [("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90),
                 ("91-180", 91, 180), ("181-365", 181, 365), ("366+", 366, None)]


def repaid_per_loan(repayments: DataFrame, as_of) -> DataFrame:
    """loan_id, repaid: sum of counted payments per loan (zero and negative included)."""
    return (counted_payments(repayments, as_of).groupBy("loan_id")
            .agg(F.sum("amount").cast(MONEY_SUM).alias("repaid"),
                 F.min("paid_on").alias("first_paid_on")))


def loan_ledger(loans: DataFrame, repayments: DataFrame, as_of, daily_rate,
                clean_loans: DataFrame | None = None) -> DataFrame:
    """One row per canonical loan and per loan_id with counted payments.

    Columns: loan_id, member_id (null for unknown or ambiguous loans), item_id,
    loaned_on, due_on, returned_on (hidden after as_of), visible, overdue_days,
    fined, repaid, paid (whether any counted payment exists), first_paid_on,
    outstanding, credit.  ``clean_loans`` may pass canonical loans already
    computed (and checkpointed) by the caller.
    """
    d = date_lit(as_of)
    clean = clean_loans if clean_loans is not None else canonical_loans(loans)
    visible = F.col("loaned_on") <= d
    per_loan = (clean
                .withColumn("returned_on", visible_return(as_of))
                .withColumn("visible", visible)
                .withColumn("overdue_days",
                            F.when(visible, overdue_days(as_of)).otherwise(F.lit(0)))
                .withColumn("fined", fine_amount(F.col("overdue_days"), daily_rate)
                            .cast(MONEY_SUM)))
    joined = per_loan.join(repaid_per_loan(repayments, as_of), "loan_id", "full_outer")
    fined = F.coalesce(F.col("fined"), zero())
    repaid = F.coalesce(F.col("repaid"), zero())
    return joined.select(
        "loan_id", "member_id", "item_id", "loaned_on", "due_on", "returned_on",
        F.coalesce(F.col("visible"), F.lit(False)).alias("visible"),
        F.coalesce(F.col("overdue_days"), F.lit(0)).alias("overdue_days"),
        fined.alias("fined"), repaid.alias("repaid"),
        F.col("repaid").isNotNull().alias("paid"), "first_paid_on",
        F.greatest(fined - repaid, zero()).cast(MONEY_SUM).alias("outstanding"),
        F.greatest(repaid - fined, zero()).cast(MONEY_SUM).alias("credit"))


def loan_balances_of(ledger: DataFrame) -> DataFrame:
    settlement = (F.when(F.col("repaid") > F.col("fined"), "overpaid")
                  .when(F.col("repaid") == F.col("fined"), "paid")
                  .when(F.col("repaid") == 0, "unpaid")
                  .otherwise("partial"))
    return (ledger.where((F.col("fined") > 0) | F.col("paid"))
            .select("loan_id", "member_id", "fined", "repaid", "outstanding", "credit",
                    settlement.alias("settlement")))


def loan_balances(loans: DataFrame, repayments: DataFrame, as_of, daily_rate) -> DataFrame:
    """Per loan with a fine or a counted payment: fined, repaid, outstanding, credit, settlement."""
    return loan_balances_of(loan_ledger(loans, repayments, as_of, daily_rate))


def member_totals(loan_rows: DataFrame) -> DataFrame:
    """Sum fined, repaid, outstanding and credit per member_id (null group kept)."""
    return loan_rows.groupBy("member_id").agg(
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("fined", "repaid", "outstanding", "credit")])


def member_balances_of(members: DataFrame, balances: DataFrame) -> DataFrame:
    totals = member_totals(balances)
    ids = members.select("member_id").distinct()
    joined = ids.join(totals, "member_id", "full_outer")
    return joined.select("member_id", *[F.coalesce(F.col(c), zero()).alias(c)
                                        for c in ("fined", "repaid", "outstanding", "credit")])


def member_balances(members: DataFrame, loans: DataFrame, repayments: DataFrame,
                    as_of, daily_rate) -> DataFrame:
    """Every member's fined, repaid, outstanding and credit; zeros without activity.

    Unknown member_ids with activity get their own rows; payments of unknown
    or ambiguous loans form one null member_id row.  Credit on one loan
    never offsets another.
    """
    return member_balances_of(members, loan_balances(loans, repayments, as_of, daily_rate))


def fines_owed(members: DataFrame, loans: DataFrame, repayments: DataFrame, as_of, daily_rate) -> DataFrame:
    """Loans whose fine is not repaid in full, with the member's name as stored."""
    owed = loan_ledger(loans, repayments, as_of, daily_rate).where((F.col("fined") > 0) & (F.col("fined") > F.col("repaid")))
    return (owed.join(members.select("member_id", "member_name"), "member_id", "left")
            .select("loan_id", "member_id", "member_name", "fined", "repaid",
                    (F.col("fined") - F.col("repaid")).cast(MONEY_SUM).alias("owed")))


def credits_due(members: DataFrame, loans: DataFrame, repayments: DataFrame,
                as_of, daily_rate) -> DataFrame:
    """Loans whose counted repayments exceed their fine, with the credit owed back."""
    over = (loan_ledger(loans, repayments, as_of, daily_rate)
            .where(F.col("paid") & (F.col("repaid") > F.col("fined"))))
    names = members.select("member_id", "member_name")
    return (over.join(names, "member_id", "left")
            .select("loan_id", "member_id", "member_name", "fined", "repaid",
                    (F.col("repaid") - F.col("fined")).cast(MONEY_SUM).alias("credit")))


def fines_aging(loans: DataFrame, repayments: DataFrame, as_of, daily_rate) -> DataFrame:
    """Outstanding fines on as_of aged into overdue-day buckets."""
    bucket = None
    for name, first, last in AGING_BUCKETS:
        cond = F.col("overdue_days") >= first
        if last is not None:
            cond = cond & (F.col("overdue_days") <= last)
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    owing = (loan_ledger(loans, repayments, as_of, daily_rate)
             .where((F.col("outstanding") > 0) & (F.col("overdue_days") > 0))
             .withColumn("bucket", bucket))
    return owing.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("outstanding").cast(MONEY_SUM).alias("outstanding"))


def member_outstanding(ledger: DataFrame) -> DataFrame:
    """member_id, outstanding (sum over the member's loans), open and overdue counts."""
    return ledger.groupBy("member_id").agg(
        F.sum("outstanding").cast(MONEY_SUM).alias("outstanding"),
        F.count(F.when(F.col("visible") & F.col("returned_on").isNull(), 1)).alias("open_loans"),
        F.count(F.when(F.col("visible") & F.col("returned_on").isNull()
                       & (F.col("overdue_days") > 0), 1)).alias("overdue_loans"))


def member_debt_top_k(members: DataFrame, loans: DataFrame, repayments: DataFrame,
                      as_of, daily_rate, k: int) -> DataFrame:
    """The k members owing the most on as_of; ties go to the smaller member_id.

    The ranking is a TakeOrderedAndProject: each task keeps its own k best
    and only those reach the final merge, so no task sees every member.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    owing = (member_outstanding(loan_ledger(loans, repayments, as_of, daily_rate))
             .where((F.col("outstanding") > 0) & F.col("member_id").isNotNull())
             .orderBy(F.col("outstanding").desc(), F.col("member_id").asc())
             .limit(k))
    names = members.select("member_id", "member_name")
    ranked = owing.join(names, "member_id", "left")
    from pyspark.sql import Window
    order = Window.orderBy(F.col("outstanding").desc(), F.col("member_id").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"),
                         "member_id", "member_name", "outstanding")


def borrowing_blocks(members: DataFrame, loans: DataFrame, repayments: DataFrame,
                     as_of, daily_rate, threshold) -> DataFrame:
    """Active members whose outstanding fines reach the threshold on as_of."""
    from decimal import Decimal
    limit = F.lit(Decimal(str(threshold))).cast(MONEY_SUM)
    d = date_lit(as_of)
    ledger = loan_ledger(loans, repayments, as_of, daily_rate)
    per_member = ledger.groupBy("member_id").agg(
        F.sum("outstanding").cast(MONEY_SUM).alias("outstanding"),
        F.count(F.when(F.col("visible") & F.col("returned_on").isNull()
                       & F.col("due_on").isNotNull() & (F.col("due_on") < d), 1))
        .alias("overdue_loans"))
    active = members.where(active_member_filter(as_of)).select("member_id", "member_name")
    owed = F.coalesce("outstanding", F.lit(0).cast(MONEY_SUM))
    return (active.join(per_member, "member_id", "left").where(owed >= limit)
            .select("member_id", "member_name", owed.alias("outstanding"),
                    F.coalesce("overdue_loans", F.lit(0)).alias("overdue_loans")))


def withdrawn_members_with_debt(members: DataFrame, loans: DataFrame, repayments: DataFrame,
                                as_of, daily_rate) -> DataFrame:
    """Members withdrawn by as_of who still owe fines or still hold items."""
    d = date_lit(as_of)
    per_member = member_outstanding(loan_ledger(loans, repayments, as_of, daily_rate))
    withdrawn = (members.where(F.col("withdrawn_on").isNotNull() & (F.col("withdrawn_on") <= d))
                 .select("member_id", "member_name", "withdrawn_on"))
    return (withdrawn.join(per_member, "member_id")
            .where((F.col("outstanding") > 0) | (F.col("open_loans") > 0))
            .select("member_id", "member_name", "withdrawn_on", "outstanding", "open_loans"))


def fine_collection_by_due_month(loans: DataFrame, repayments: DataFrame,
                                 as_of, daily_rate) -> DataFrame:
    """Per due-month cohort of fined loans: fines, repayments and the collection rate."""
    fined = (loan_ledger(loans, repayments, as_of, daily_rate).where(F.col("fined") > 0)
             .withColumn("due_month", F.trunc("due_on", "month")))
    agg = fined.groupBy("due_month").agg(
        F.count(F.lit(1)).alias("fined_loans"),
        F.sum("fined").cast(MONEY_SUM).alias("fined"),
        F.sum("repaid").cast(MONEY_SUM).alias("repaid"))
    return agg.withColumn("collection_rate",
                          F.col("repaid").cast("double") / F.col("fined").cast("double"))


def outstanding_by_item_type(holdings: DataFrame, loans: DataFrame, repayments: DataFrame,
                             as_of, daily_rate) -> DataFrame:
    """Per normalized item type: fined loans, fines, repayments and what is still owed.

    Shows which kinds of material leave unpaid debt behind.  Item types are
    trimmed and lower-cased ('unknown' when empty, 'unknown_item' when the
    item is not catalogued).  Only loans with a fine count; payments on
    loans without a fine (or on unknown loans) play no part.
    """
    from lendwise.operators.circulation import normalized_item_type
    fined = loan_ledger(loans, repayments, as_of, daily_rate).where(F.col("fined") > 0)
    types = normalized_item_type(holdings).withColumn("_known", F.lit(True))
    typed = (fined.join(types, "item_id", "left")
             .withColumn("item_type", F.when(F.col("_known").isNull(), "unknown_item")
                         .otherwise(F.col("item_type"))))
    return typed.groupBy("item_type").agg(
        F.count(F.lit(1)).alias("fined_loans"),
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("fined", "repaid", "outstanding")])


def fines_written_off(members: DataFrame, loans: DataFrame, repayments: DataFrame,
                      as_of, daily_rate, cutoff) -> DataFrame:
    """Outstanding fines of members withdrawn on or before cutoff, to be written off.

    One result with three levels: a row per such member owing something on
    as_of (``level`` 'member'), a subtotal per year of withdrawal ('year')
    and a grand total ('total', zeros when nothing is owed).  ``loans``
    counts the loans still owing; ``members`` the members in the row.

    Amounts are summed per member before the rollup, so the rollup expands
    members, not loans.  Everything is one pass: a seed row with no member
    joins the rollup input so that the grand total exists even over no
    members, and the seed's own member and year groups are dropped.
    """
    c = date_lit(cutoff)
    owing = (loan_ledger(loans, repayments, as_of, daily_rate)
             .where(F.col("outstanding") > 0)
             .groupBy("member_id")
             .agg(F.count(F.lit(1)).alias("loans"),
                  F.sum("outstanding").cast(MONEY_SUM).alias("outstanding")))
    gone = (members.where(F.col("withdrawn_on").isNotNull() & (F.col("withdrawn_on") <= c))
            .select("member_id", "member_name",
                    F.year("withdrawn_on").alias("withdrawn_year")))
    per_member = gone.join(owing, "member_id")
    seed = members.sparkSession.range(1).select(
        F.lit(None).cast("bigint").alias("member_id"),
        F.lit(None).cast("string").alias("member_name"),
        F.lit(None).cast("int").alias("withdrawn_year"),
        F.lit(None).cast("bigint").alias("loans"),
        F.lit(None).cast(MONEY_SUM).alias("outstanding"))
    rolled = (per_member.unionByName(seed)
              .rollup("withdrawn_year", F.struct("member_id", "member_name").alias("who"))
              .agg(F.grouping_id().alias("_gid"),
                   F.count("loans").alias("members"),
                   F.coalesce(F.sum("loans"), F.lit(0)).alias("loans"),
                   F.coalesce(F.sum("outstanding"), zero()).alias("outstanding")))
    kept = (((F.col("_gid") == 0) & F.col("who.member_id").isNotNull())
            | ((F.col("_gid") == 1) & F.col("withdrawn_year").isNotNull())
            | (F.col("_gid") == 3))
    level = (F.when(F.col("_gid") == 0, "member").when(F.col("_gid") == 1, "year")
             .otherwise("total"))
    return rolled.where(kept).select(
        level.alias("level"), F.col("withdrawn_year").cast("int"),
        F.col("who.member_id").alias("member_id"), F.col("who.member_name").alias("member_name"),
        F.col("members").cast("bigint"), F.col("loans").cast("bigint"),
        F.col("outstanding").cast(MONEY_SUM))


# SQL statements of the same reports, run after ``CANONICAL_SQL``.
FINES_OWED_SQL = """
SELECT l.loan_id, l.member_id, m.member_name, l.fined, l.repaid, CAST(l.fined - l.repaid AS DECIMAL(28,2)) AS owed
FROM ledger l LEFT JOIN members m ON m.member_id = l.member_id
WHERE l.fined > 0 AND l.fined > l.repaid
"""

LOAN_BALANCES_SQL = """
SELECT loan_id, member_id, fined, repaid, outstanding, credit,
       CASE WHEN repaid > fined THEN 'overpaid' WHEN repaid = fined THEN 'paid'
            WHEN repaid = 0 THEN 'unpaid' ELSE 'partial' END AS settlement
FROM ledger WHERE fined > 0 OR paid
"""

MEMBER_BALANCES_SQL = """
, per_member AS (
    SELECT member_id, sum(fined) AS fined, sum(repaid) AS repaid,
           sum(outstanding) AS outstanding, sum(credit) AS credit
    FROM ledger WHERE fined > 0 OR paid GROUP BY member_id
)
SELECT coalesce(m.member_id, p.member_id) AS member_id,
       CAST(coalesce(p.fined, 0) AS DECIMAL(28,2)) AS fined,
       CAST(coalesce(p.repaid, 0) AS DECIMAL(28,2)) AS repaid,
       CAST(coalesce(p.outstanding, 0) AS DECIMAL(28,2)) AS outstanding,
       CAST(coalesce(p.credit, 0) AS DECIMAL(28,2)) AS credit
FROM (SELECT DISTINCT member_id FROM members) m
FULL OUTER JOIN per_member p ON p.member_id = m.member_id
"""

CREDITS_DUE_SQL = """
SELECT l.loan_id, l.member_id, m.member_name, l.fined, l.repaid,
       CAST(l.repaid - l.fined AS DECIMAL(28,2)) AS credit
FROM ledger l LEFT JOIN members m ON m.member_id = l.member_id
WHERE l.paid AND l.repaid > l.fined
"""

FINES_AGING_SQL = """
SELECT CASE WHEN overdue_days <= 30 THEN '1-30' WHEN overdue_days <= 60 THEN '31-60'
            WHEN overdue_days <= 90 THEN '61-90' WHEN overdue_days <= 180 THEN '91-180'
            WHEN overdue_days <= 365 THEN '181-365' ELSE '366+' END AS bucket,
       count(*) AS loans, CAST(sum(outstanding) AS DECIMAL(28,2)) AS outstanding
FROM ledger WHERE outstanding > 0 GROUP BY 1
"""

MEMBER_DEBT_TOP_K_SQL = """
, owing AS (
    SELECT member_id, CAST(sum(outstanding) AS DECIMAL(28,2)) AS outstanding
    FROM ledger GROUP BY member_id HAVING sum(outstanding) > 0
)
SELECT CAST(row_number() OVER (ORDER BY o.outstanding DESC, o.member_id) AS INTEGER) AS rank,
       o.member_id, m.member_name, o.outstanding
FROM owing o LEFT JOIN members m ON m.member_id = o.member_id
ORDER BY o.outstanding DESC, o.member_id
LIMIT {k}
"""

BORROWING_BLOCKS_SQL = """
, per_member AS (
    SELECT member_id, CAST(sum(outstanding) AS DECIMAL(28,2)) AS outstanding,
           count(*) FILTER (WHERE visible AND returned_on IS NULL AND due_on IS NOT NULL
                            AND due_on < DATE '{as_of}') AS overdue_loans
    FROM ledger GROUP BY member_id
)
SELECT m.member_id, m.member_name, p.outstanding, p.overdue_loans
FROM members m JOIN per_member p ON p.member_id = m.member_id
WHERE m.enrolled_on <= DATE '{as_of}'
  AND (m.withdrawn_on IS NULL OR m.withdrawn_on > DATE '{as_of}')
  AND p.outstanding >= {threshold}
"""

WITHDRAWN_MEMBERS_WITH_DEBT_SQL = """
, per_member AS (
    SELECT member_id, CAST(sum(outstanding) AS DECIMAL(28,2)) AS outstanding,
           count(*) FILTER (WHERE visible AND returned_on IS NULL) AS open_loans
    FROM ledger GROUP BY member_id
)
SELECT m.member_id, m.member_name, m.withdrawn_on, p.outstanding, p.open_loans
FROM members m JOIN per_member p ON p.member_id = m.member_id
WHERE m.withdrawn_on IS NOT NULL AND m.withdrawn_on <= DATE '{as_of}'
  AND (p.outstanding > 0 OR p.open_loans > 0)
"""

FINE_COLLECTION_BY_DUE_MONTH_SQL = """
SELECT date_trunc('month', l.due_on)::DATE AS due_month, count(*) AS fined_loans,
       CAST(sum(g.fined) AS DECIMAL(28,2)) AS fined, CAST(sum(g.repaid) AS DECIMAL(28,2)) AS repaid,
       CAST(sum(g.repaid) AS DOUBLE) / CAST(sum(g.fined) AS DOUBLE) AS collection_rate
FROM ledger g JOIN canon_loans l ON l.loan_id = g.loan_id
WHERE g.fined > 0 GROUP BY 1
"""

OUTSTANDING_BY_ITEM_TYPE_SQL = """
SELECT CASE WHEN h.item_id IS NULL THEN 'unknown_item'
            WHEN coalesce(lower(regexp_replace(h.item_type, '^\\s+|\\s+$', '', 'g')), '') = ''
                THEN 'unknown'
            ELSE lower(regexp_replace(h.item_type, '^\\s+|\\s+$', '', 'g')) END AS item_type,
       count(*) AS fined_loans, CAST(sum(g.fined) AS DECIMAL(28,2)) AS fined,
       CAST(sum(g.repaid) AS DECIMAL(28,2)) AS repaid,
       CAST(sum(g.outstanding) AS DECIMAL(28,2)) AS outstanding
FROM ledger g JOIN canon_loans l ON l.loan_id = g.loan_id
LEFT JOIN holdings h ON h.item_id = l.item_id
WHERE g.fined > 0
GROUP BY 1
"""

FINES_WRITTEN_OFF_SQL = """
, owing AS (
    SELECT member_id, count(*) AS loans, sum(outstanding) AS outstanding
    FROM ledger WHERE outstanding > 0 GROUP BY member_id
),
per_member AS (
    SELECT m.member_id, m.member_name, year(m.withdrawn_on) AS withdrawn_year,
           o.loans, o.outstanding
    FROM members m JOIN owing o ON o.member_id = m.member_id
    WHERE m.withdrawn_on IS NOT NULL AND m.withdrawn_on <= DATE '{cutoff}'
)
SELECT 'member' AS level, CAST(withdrawn_year AS INTEGER) AS withdrawn_year, member_id,
       member_name, CAST(1 AS BIGINT) AS members, loans,
       CAST(outstanding AS DECIMAL(28,2)) AS outstanding
FROM per_member
UNION ALL
SELECT 'year', CAST(withdrawn_year AS INTEGER), NULL, NULL, count(*), sum(loans),
       CAST(sum(outstanding) AS DECIMAL(28,2))
FROM per_member GROUP BY withdrawn_year
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), coalesce(sum(loans), 0),
       CAST(coalesce(sum(outstanding), 0) AS DECIMAL(28,2))
FROM per_member
"""
