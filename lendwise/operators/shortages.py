"""Titles whose copies were all out at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.dates import date_lit
from lendwise.functions.names import normalized_name
from lendwise.operators.clean import canonical_loans


def title_shortages(holdings: DataFrame, loans: DataFrame, first_day, last_day) -> DataFrame:
    """Titles with no copy left at the end of some day in the range, both ends included.

    Returns title (normalized), copies, days_short and loans made in the range.
    A loan matters on the two days on which its copy leaves and comes back, so
    the work does not grow with the length of the range.  A copy with
    overlapping loans is out once, and a loan without loaned_on never took place.  Windows hold one row per day of one copy or title.
    """
    first, after = date_lit(first_day), F.date_add(date_lit(last_day), 1)
    begin = F.greatest(F.col("loaned_on"), first)
    end = F.least(F.coalesce(F.col("returned_on"), after), after)
    away = F.when(begin < end, 1).otherwise(0)
    made = F.when((F.col("loaned_on") >= first) & (F.col("loaned_on") < after), 1).otherwise(0)
    moves = (canonical_loans(loans).where(F.col("loaned_on").isNotNull() & ((away > 0) | (made > 0)))
             .select("item_id", F.explode(F.array(
                 F.struct(begin.alias("day"), away.alias("change"), made.alias("loans")),
                 F.struct(end.alias("day"), (-away).alias("change"), F.lit(0).alias("loans")))).alias("move"))
             .groupBy("item_id", "move.day")
             .agg(F.sum("move.change").alias("change"), F.sum("move.loans").alias("loans")))
    by_item = Window.partitionBy("item_id").orderBy("day")
    out = F.when(F.sum("change").over(by_item) > 0, 1).otherwise(0)
    moves = (moves.withColumn("out", out)
             .withColumn("change", F.col("out") - F.lag("out", 1, 0).over(by_item)))
    copies = (holdings.select("item_id", normalized_name(F.col("title"), swap_comma=False).alias("title"))
              .where("title IS NOT NULL"))
    by_title = Window.partitionBy("title").orderBy("day")
    levels = (moves.join(copies, "item_id").groupBy("title", "day")
              .agg(F.sum("change").alias("change"), F.sum("loans").alias("loans"))
              .withColumn("out", F.sum("change").over(by_title))
              .withColumn("days", F.datediff(F.lead("day").over(by_title), "day")))
    sizes = copies.groupBy("title").agg(F.count(F.lit(1)).alias("copies"))
    return (levels.join(sizes, "title").groupBy("title", "copies")
            .agg(F.sum(F.when(F.col("out") == F.col("copies"), F.col("days")).otherwise(0)).alias("days_short"),
                 F.sum("loans").alias("loans"))
            .where("days_short > 0"))


TITLE_SHORTAGES_SQL = """
, copies AS (
    SELECT item_id, nullif(lower(trim(regexp_replace(title, '\\s+', ' ', 'g'))), '') AS title FROM holdings
),
days AS (
    SELECT CAST(d AS DATE) AS d
    FROM generate_series(DATE '{first_day}', DATE '{last_day}', INTERVAL 1 DAY) AS t(d)
),
out_on AS (
    SELECT c.title, days.d, count(DISTINCT l.item_id) AS n
    FROM canon_loans l
    JOIN days ON l.loaned_on <= days.d AND (l.returned_on IS NULL OR l.returned_on > days.d)
    JOIN copies c ON c.item_id = l.item_id
    GROUP BY 1, 2
),
sizes AS (SELECT title, count(*) AS copies FROM copies WHERE title IS NOT NULL GROUP BY title),
made AS (
    SELECT c.title, count(*) AS loans FROM canon_loans l JOIN copies c ON c.item_id = l.item_id
    WHERE l.loaned_on BETWEEN DATE '{first_day}' AND DATE '{last_day}' GROUP BY 1
)
SELECT s.title, s.copies, count(*) AS days_short, coalesce(any_value(m.loans), 0) AS loans
FROM out_on o JOIN sizes s ON s.title = o.title AND s.copies = o.n
LEFT JOIN made m ON m.title = s.title
GROUP BY s.title, s.copies
"""
