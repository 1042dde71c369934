"""Estimates that stay cheap at scale: quantiles, distinct borrowers, busiest items.

Quantiles use ``percentile_approx`` (a mergeable sketch, so each group is
combined map-side and no group is ever sorted whole); distinct borrowers
use HyperLogLog++ (``approx_count_distinct``).  The busiest items are found
from per-item counts, which partial aggregation builds in the same single
scan of the loans.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.dates import date_lit
from lendwise.operators.circulation import normalized_item_type
from lendwise.operators.clean import canonical_loans
from lendwise.operators.status import visible_loans

#: percentile_approx accuracy: rank error is at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
#: Relative standard deviation asked of HyperLogLog++.
DISTINCT_RSD = 0.01


def _quantiles(col: str, qs):
    return F.percentile_approx(F.col(col), list(qs), QUANTILE_ACCURACY)


def loan_duration_quantiles(holdings: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    """Median, 90th and 99th percentile of loan duration in days per item type."""
    d = date_lit(as_of)
    done = (canonical_loans(loans)
            .where((F.col("returned_on") <= d) & (F.col("returned_on") >= F.col("loaned_on")))
            .select("item_id", F.datediff("returned_on", "loaned_on").alias("duration")))
    types = normalized_item_type(holdings).withColumn("_known", F.lit(True))
    typed = (done.join(types, "item_id", "left")
             .withColumn("item_type", F.when(F.col("_known").isNull(), "unknown_item")
                         .otherwise(F.col("item_type"))))
    agg = typed.groupBy("item_type").agg(F.count(F.lit(1)).alias("loans"),
                                         _quantiles("duration", (0.5, 0.9, 0.99)).alias("q"))
    return agg.select("item_type", "loans", *[F.col("q")[i].cast("int").alias(n)
                                              for i, n in enumerate(("p50", "p90", "p99"))])


def overdue_days_quantiles(loans: DataFrame, as_of) -> DataFrame:
    """Median and 90th percentile of days overdue of late loans per due month."""
    late = visible_loans(canonical_loans(loans), as_of).where(F.col("overdue_days") > 0)
    agg = late.groupBy(F.trunc("due_on", "month").alias("due_month")).agg(
        F.count(F.lit(1)).alias("late_loans"), _quantiles("overdue_days", (0.5, 0.9)).alias("q"))
    return agg.select("due_month", "late_loans", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"))


def approx_distinct_borrowers_by_month(loans: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Per month: exact number of distinct loan rows and estimated distinct borrowers.

    Loans and checkouts form one set of loan rows (a checkout is a loan row
    without a return).
    """
    rows = loans.select("loan_id", "member_id", "item_id", "loaned_on", "due_on", "returned_on") \
        .unionByName(checkouts.select("loan_id", "member_id", "item_id", "loaned_on", "due_on",
                                      F.lit(None).cast("date").alias("returned_on"))) \
        .distinct()
    return rows.groupBy(F.trunc("loaned_on", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.greatest(F.approx_count_distinct("member_id", DISTINCT_RSD), F.lit(1))
        .cast("bigint").alias("borrowers"))


def approx_top_items(loans: DataFrame, as_of, share: float) -> DataFrame:
    """Items holding at least ``share`` of the visible loans, with their loan counts.

    Counts per item come from one scan with map-side partial aggregation;
    the total N is the sum of those counts, so the loans are not scanned
    again.  Counts are exact, which is within any error bound.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    d = date_lit(as_of)
    counts = (canonical_loans(loans).where(F.col("loaned_on") <= d)
              .groupBy("item_id").agg(F.count(F.lit(1)).alias("loans")))
    # A global aggregate is exactly one row, so broadcasting it is bounded.
    total = counts.agg(F.sum("loans").alias("_n")).withColumn("_k", F.lit(1))
    return (counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .where(F.col("loans") >= F.lit(Decimal(str(share))) * F.col("_n"))
            .select("item_id", F.col("loans").cast("bigint")))


APPROX_TOP_ITEMS_SQL = """
, counts AS (SELECT item_id, count(*) AS loans FROM canon_loans
             WHERE loaned_on <= DATE '{as_of}' GROUP BY item_id)
SELECT item_id, loans FROM counts
WHERE loans >= {share} * (SELECT sum(loans) FROM counts)
"""
