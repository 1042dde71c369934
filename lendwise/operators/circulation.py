"""Circulation reports: what is out, what runs late, and who borrows.

Everything works on canonical loans (exact repeats collapsed, conflicting
loan ids left out).  Reports over calendar days or months aggregate first
and only then run a window over the calendar, which has a few thousand
rows however many loans there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.dates import date_lit, fine_amount
from lendwise.operators.clean import canonical_loans
from lendwise.operators.sequences import ordinal_within, running_level
from lendwise.operators.status import loan_states, overdue_of, visible_loans
from lendwise.schemas import MONEY_SUM


def normalized_item_type(holdings: DataFrame) -> DataFrame:
    """item_id, item_type trimmed of white space and lower-cased; 'unknown' if empty."""
    t = F.lower(F.regexp_replace(F.col("item_type"), r"^\s+|\s+$", ""))
    return holdings.select("item_id", F.when(t.isNull() | (t == ""), "unknown")
                           .otherwise(t).alias("item_type"))


def _with_item_type(loans: DataFrame, holdings: DataFrame) -> DataFrame:
    types = normalized_item_type(holdings)
    return (loans.join(types.withColumn("_known", F.lit(True)), "item_id", "left")
            .withColumn("item_type", F.when(F.col("_known").isNull(), "unknown_item")
                        .otherwise(F.col("item_type")))
            .drop("_known"))


def item_circulation_stats(holdings: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    """Per catalog item (and unknown item with loans): loans, borrowers, late and open loans."""
    vis = loan_states(canonical_loans(loans), as_of)
    per_item = vis.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.countDistinct("member_id").alias("borrower_count"),
        F.count(F.when(F.col("overdue_days") > 0, 1)).alias("late_count"),
        F.count(F.when(F.col("returned_on").isNull(), 1)).alias("open_count"))
    joined = holdings.select("item_id", "title").join(per_item, "item_id", "full_outer")
    return joined.select("item_id", "title", *[
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
        for c in ("loan_count", "borrower_count", "late_count", "open_count")])


def item_type_late_rates(holdings: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    """Per normalized item type: loans, late loans, late rate and mean days late."""
    vis = _with_item_type(visible_loans(canonical_loans(loans), as_of), holdings)
    late = F.col("overdue_days") > 0
    return (vis.groupBy("item_type").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(late, 1)).alias("late_loans"),
        F.avg(F.when(late, F.col("overdue_days").cast("double"))).alias("avg_overdue_days"))
        .select("item_type", "loans", "late_loans",
                (F.col("late_loans") / F.col("loans")).cast("double").alias("late_rate"),
                "avg_overdue_days"))


def monthly_circulation(loans: DataFrame, as_of) -> DataFrame:
    """Per month: visible loans made and loans returned on or before as_of."""
    d = date_lit(as_of)
    clean = canonical_loans(loans)
    events = clean.select(F.explode(F.array(
        F.struct(F.when(F.col("loaned_on") <= d, F.trunc("loaned_on", "month")).alias("m"),
                 F.lit(1).alias("made"), F.lit(0).alias("ret")),
        F.struct(F.when(F.col("returned_on") <= d, F.trunc("returned_on", "month")).alias("m"),
                 F.lit(0).alias("made"), F.lit(1).alias("ret")))).alias("e"))
    return (events.where(F.col("e.m").isNotNull())
            .groupBy(F.col("e.m").alias("month_start"))
            .agg(F.sum("e.made").cast("bigint").alias("loans_made"),
                 F.sum("e.ret").cast("bigint").alias("loans_returned")))


def _first_of_month(value):
    from lendwise.functions.dates import as_date
    return as_date(value).replace(day=1)


def _calendar(spark, first, last, unit: str, name: str) -> DataFrame:
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    return spark.range(1).select(
        F.explode(F.sequence(date_lit(first), date_lit(last), step)).alias(name))


def active_members_by_month(members: DataFrame, first_month, last_month) -> DataFrame:
    """Per month in range: members active at month end, enrolled and withdrawn in the month.

    Membership [enrolled_on, withdrawn_on) becomes +1/-1 events, summed per
    month over all history; a running sum over the (calendar-bounded)
    months gives the active count without pairing members with months.
    """
    spark = members.sparkSession
    months = _calendar(spark, _first_of_month(first_month), _first_of_month(last_month),
                       "month", "month_start")
    span_ok = F.col("enrolled_on").isNotNull() & (
        F.col("withdrawn_on").isNull() | (F.col("withdrawn_on") > F.col("enrolled_on")))
    events = members.select(F.explode(F.array(
        F.struct(F.when(span_ok, F.trunc("enrolled_on", "month")).alias("m"),
                 F.lit(1).alias("delta"), F.lit(0).alias("enr"), F.lit(0).alias("wd")),
        F.struct(F.when(span_ok & F.col("withdrawn_on").isNotNull(),
                        F.trunc("withdrawn_on", "month")).alias("m"),
                 F.lit(-1).alias("delta"), F.lit(0).alias("enr"), F.lit(0).alias("wd")),
        F.struct(F.trunc("enrolled_on", "month").alias("m"),
                 F.lit(0).alias("delta"), F.lit(1).alias("enr"), F.lit(0).alias("wd")),
        F.struct(F.trunc("withdrawn_on", "month").alias("m"),
                 F.lit(0).alias("delta"), F.lit(0).alias("enr"), F.lit(1).alias("wd")),
    )).alias("e")).where(F.col("e.m").isNotNull()).select("e.*")
    zeros = months.select(F.col("month_start").alias("m"), F.lit(0).alias("delta"),
                          F.lit(0).alias("enr"), F.lit(0).alias("wd"))
    per_month = (events.unionByName(zeros).groupBy("m")
                 .agg(F.sum("delta").alias("delta"), F.sum("enr").alias("enrolled"),
                      F.sum("wd").alias("withdrawn")))
    # One row per calendar month: a single ordered window is small here.
    running = per_month.withColumn("active", F.sum("delta").over(
        Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (running.join(months, running["m"] == months["month_start"])
            .select(F.last_day("month_start").alias("month_end"),
                    F.col("active").cast("bigint"), F.col("enrolled").cast("bigint"),
                    F.col("withdrawn").cast("bigint")))


def items_out_on_date(holdings: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    """Items out on loan on as_of, with the number of open loans and days out."""
    d = date_lit(as_of)
    out = canonical_loans(loans).where(
        (F.col("loaned_on") <= d) & (F.col("returned_on").isNull() | (F.col("returned_on") > d)))
    per_item = out.groupBy("item_id").agg(F.count(F.lit(1)).alias("open_loans"),
                                          F.min("loaned_on").alias("earliest_loaned_on"))
    return (per_item.join(holdings.select("item_id", "title"), "item_id", "left")
            .select("item_id", "title", "open_loans", "earliest_loaned_on",
                    F.datediff(d, F.col("earliest_loaned_on")).cast("int").alias("days_out")))


def normalized_title(col) -> F.Column:
    """Title key for grouping copies: white space collapsed and trimmed, lower case.

    Null when the title is null or blank, so uncatalogued titles form one group.
    """
    key = F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))
    return F.when(key != "", key)


def title_availability(holdings: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    """Per normalized title: copies catalogued, copies out on loan on as_of and
    copies on the shelf.

    A copy is out when a canonical loan of it was made by as_of and not
    returned by then.  Open loans are first reduced to one row per item
    (an aggregation on item_id), so the join to the catalog meets at most one
    row per copy; titles shared by many copies are then counted with
    map-side partial aggregation.  Loans of uncatalogued items are not copies
    and play no part.
    """
    d = date_lit(as_of)
    out_items = (canonical_loans(loans)
                 .where((F.col("loaned_on") <= d)
                        & (F.col("returned_on").isNull() | (F.col("returned_on") > d)))
                 .groupBy("item_id").agg(F.lit(True).alias("is_out")))
    copies = holdings.select("item_id", normalized_title(F.col("title")).alias("title_key"))
    per_title = (copies.join(out_items, "item_id", "left")
                 .groupBy("title_key")
                 .agg(F.count(F.lit(1)).alias("copies"),
                      F.count("is_out").alias("copies_out")))
    return per_title.select("title_key", "copies", "copies_out",
                            (F.col("copies") - F.col("copies_out")).alias("copies_available"))


def daily_items_out(loans: DataFrame, first_day, last_day) -> DataFrame:
    """For every day in range: loans out and members with a loan out at day end,
    loans made and loans returned that day.

    A loan is out on [loaned_on, returned_on).  Each canonical loan becomes
    a checkout event and a return event (one scan); per member, loans out
    are a running level over the member's own days (one row per day, so a
    member with a huge share of loans is still a small window), and a
    member is out while that level is positive.  Level changes are then
    summed per day and run over the calendar.
    """
    spark = loans.sparkSession
    holds = F.col("returned_on").isNull() | (F.col("returned_on") > F.col("loaned_on"))
    events = (canonical_loans(loans).select("member_id", F.explode(F.array(
        F.struct(F.col("loaned_on").alias("day"), F.when(holds, 1).otherwise(0).alias("delta"),
                 F.lit(1).alias("made"), F.lit(0).alias("ret")),
        F.struct(F.col("returned_on").alias("day"), F.when(holds, -1).otherwise(0).alias("delta"),
                 F.lit(0).alias("made"), F.lit(1).alias("ret")))).alias("e"))
        .where(F.col("e.day").isNotNull()).select("member_id", "e.*"))
    per_member_day = (events.groupBy("member_id", "day")
                      .agg(F.sum("delta").alias("delta"), F.sum("made").alias("made"),
                           F.sum("ret").alias("ret")))
    by_day = Window.partitionBy("member_id").orderBy("day")
    level = F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    leveled = per_member_day.withColumn("level", level)
    prev = F.lag("level", 1, 0).over(by_day)
    changes = leveled.select(
        "day", "delta", "made", "ret",
        F.when((F.col("level") > 0) & (prev <= 0), 1)
        .when((F.col("level") <= 0) & (prev > 0), -1).otherwise(0).alias("member_delta"))
    days = _calendar(spark, first_day, last_day, "day", "day")
    zeros = days.select("day", *[F.lit(0).cast("bigint").alias(c)
                                 for c in ("delta", "made", "ret", "member_delta")])
    per_day = (changes.select("day", *[F.col(c).cast("bigint") for c in
                                       ("delta", "made", "ret", "member_delta")])
               .unionByName(zeros).groupBy("day")
               .agg(*[F.sum(c).alias(c) for c in ("delta", "made", "ret", "member_delta")]))
    # One row per calendar day: a single ordered window is small here.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.select("day", F.sum("delta").over(upto).alias("loans_out"),
                             F.sum("member_delta").over(upto).alias("members_out"),
                             "made", "ret")
    return (running.join(days, "day")
            .select("day", F.col("loans_out").cast("bigint"), F.col("members_out").cast("bigint"),
                    F.col("made").cast("bigint"), F.col("ret").cast("bigint").alias("returned")))


def member_peak_concurrent_loans(loans: DataFrame, as_of) -> DataFrame:
    """Per member: the most loans held on one day up to as_of, and the first such day."""
    vis = visible_loans(canonical_loans(loans), as_of)
    holds = F.col("returned_on").isNull() | (F.col("returned_on") > F.col("loaned_on"))
    events = vis.where(holds).select("member_id", F.explode(F.array(
        F.struct(F.col("loaned_on").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.col("returned_on").alias("day"), F.lit(-1).alias("delta")))).alias("e")
    ).where(F.col("e.day").isNotNull()).select("member_id", "e.day", "e.delta")
    levels = running_level(events, "member_id", "day", "delta", "held")
    best = levels.groupBy("member_id").agg(
        F.max(F.struct(F.col("held"), (-F.unix_date("day")).alias("neg"))).alias("b"))
    return (best.where(F.col("b.held") > 0)
            .select("member_id", F.col("b.held").cast("bigint").alias("peak_loans"),
                    F.date_from_unix_date(-F.col("b.neg")).alias("first_peak_on")))


def top_items_by_month(holdings: DataFrame, loans: DataFrame, as_of, k: int) -> DataFrame:
    """The k most borrowed items of each month, ties to the smaller item_id.

    The ``row_number() <= k`` filter lets Spark limit each group to k rows
    map-side (a partial window group limit) before the shuffle.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    d = date_lit(as_of)
    counts = (canonical_loans(loans).where(F.col("loaned_on") <= d)
              .groupBy(F.trunc("loaned_on", "month").alias("month_start"), "item_id")
              .agg(F.count(F.lit(1)).alias("loans")))
    order = Window.partitionBy("month_start").orderBy(F.col("loans").desc(), F.col("item_id"))
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return (top.join(holdings.select("item_id", "title"), "item_id", "left")
            .select("month_start", F.col("rank").cast("int"), "item_id", "title",
                    F.col("loans").cast("bigint")))


def overdue_notices(members: DataFrame, loans: DataFrame, as_of, daily_rate) -> DataFrame:
    """Members to notify on as_of about their overdue loans."""
    over = overdue_of(canonical_loans(loans), as_of)
    per_member = over.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("overdue_loans"), F.min("due_on").alias("oldest_due_on"),
        F.max("overdue_days").alias("max_overdue_days"),
        F.sum(fine_amount(F.col("overdue_days"), daily_rate)).cast(MONEY_SUM).alias("accrued_fine"))
    return (per_member.join(members.select("member_id", "member_name"), "member_id", "left")
            .select("member_id", "member_name", "overdue_loans", "oldest_due_on",
                    F.col("max_overdue_days").cast("int"), "accrued_fine"))


def repeat_late_borrowers(members: DataFrame, loans: DataFrame, as_of, n: int) -> DataFrame:
    """Members with at least n late returns in the 365 days ending on as_of."""
    d = date_lit(as_of)
    late = canonical_loans(loans).where(
        (F.col("returned_on") >= F.date_sub(d, 364)) & (F.col("returned_on") <= d)
        & F.col("due_on").isNotNull() & (F.col("returned_on") > F.col("due_on")))
    per_member = (late.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("late_returns"),
        F.sum(F.datediff("returned_on", "due_on")).cast("bigint").alias("total_late_days"))
        .where(F.col("late_returns") >= n))
    return (per_member.join(members.select("member_id", "member_name"), "member_id", "left")
            .select("member_id", "member_name", "late_returns", "total_late_days"))


#: Summary of some consecutive loans: how many, the run of late ones at their beginning and at
#: their end, and the first of the longest runs.  Two neighbouring summaries make one.
_RUN = "struct<length: bigint, loan_id: bigint>"
_RUNS = f"struct<loans: bigint, head: {_RUN}, tail: {_RUN}, longest: {_RUN}>"


def _joined_runs(a: Column, b: Column) -> Column:
    """The summary of the loans of ``a`` followed by those of ``b``."""
    def run(x: Column, y: Column) -> Column:
        return F.struct((x["length"] + y["length"]).alias("length"),
                        F.when(x["length"] > 0, x["loan_id"]).otherwise(y["loan_id"]).alias("loan_id"))
    across = run(a["tail"], b["head"])
    longest = F.when((a["longest"]["length"] >= across["length"])
                     & (a["longest"]["length"] >= b["longest"]["length"]), a["longest"]) \
        .when(across["length"] >= b["longest"]["length"], across).otherwise(b["longest"])
    return F.struct(
        (a["loans"] + b["loans"]).alias("loans"),
        F.when(a["head"]["length"] == a["loans"], run(a["head"], b["head"])).otherwise(a["head"]).alias("head"),
        F.when(b["tail"]["length"] == b["loans"], run(a["tail"], b["tail"])).otherwise(b["tail"]).alias("tail"),
        longest.alias("longest")).cast(_RUNS)


def _summed_runs(order: str, runs: Column) -> Column:
    """One summary of the group's rows in ascending ``order``."""
    none = F.struct(F.lit(0), F.lit(None))
    return F.aggregate(F.array_sort(F.collect_list(F.struct(F.col(order), runs.alias("runs")))),
                       F.struct(F.lit(0), none, none, none).cast(_RUNS), lambda done, x: _joined_runs(done, x["runs"]))


def late_return_streaks(loans: DataFrame, as_of) -> DataFrame:
    """Each member's longest run of consecutive late returns, and where it starts.

    The runs of each member's loans of one day are summed up first, and then those of its
    days, so even a member with a third of all loans gathers only a day's loans or one
    summary per day.
    """
    d = date_lit(as_of)
    late = F.coalesce(F.col("returned_on") > F.col("due_on"), F.lit(False)).cast("bigint")
    one = F.struct(late, F.col("loan_id"))
    days = (canonical_loans(loans).where(F.col("returned_on") <= d)
            .groupBy("member_id", "loaned_on")
            .agg(_summed_runs("loan_id", F.struct(F.lit(1), one, one, one).cast(_RUNS)).alias("runs")))
    return (days.groupBy("member_id").agg(_summed_runs("loaned_on", F.col("runs"))["longest"].alias("longest"))
            .where("longest.length > 0")
            .select("member_id", F.col("longest.length").alias("longest_streak"),
                    F.col("longest.loan_id").alias("streak_start_loan_id")))


def member_loan_history(members: DataFrame, holdings: DataFrame, loans: DataFrame,
                        as_of) -> DataFrame:
    """Each visible loan with status, member name, title and its place in the
    member's sequence (by loaned_on, then loan_id).

    The status is worked out last, so that no shuffle carries it.
    """
    visible = canonical_loans(loans).where(F.col("loaned_on") <= date_lit(as_of))
    seq = ordinal_within(visible, "member_id", "loaned_on", "loan_id", "loan_seq")
    named = (seq.join(members.select("member_id", "member_name"), "member_id", "left")
             .join(holdings.select("item_id", "title"), "item_id", "left"))
    return (loan_states(named, as_of)
            .select("loan_id", "member_id", "item_id", "loaned_on", "due_on", "returned_on",
                    "overdue_days", "status", "member_name", "title", "loan_seq"))


# SQL statements of the same reports, run after ``CANONICAL_SQL``.
ITEM_CIRCULATION_STATS_SQL = """
, per_item AS (
    SELECT item_id, count(*) AS loan_count, count(DISTINCT member_id) AS borrower_count,
           count(*) FILTER (WHERE overdue_days > 0) AS late_count,
           count(*) FILTER (WHERE returned_on IS NULL) AS open_count
    FROM loan_days GROUP BY item_id
)
SELECT coalesce(h.item_id, p.item_id) AS item_id, h.title,
       coalesce(p.loan_count, 0) AS loan_count, coalesce(p.borrower_count, 0) AS borrower_count,
       coalesce(p.late_count, 0) AS late_count, coalesce(p.open_count, 0) AS open_count
FROM holdings h FULL OUTER JOIN per_item p ON p.item_id = h.item_id
"""

ITEM_TYPE_LATE_RATES_SQL = """
, typed AS (
    SELECT d.overdue_days,
           CASE WHEN h.item_id IS NULL THEN 'unknown_item'
                WHEN lower(regexp_replace(h.item_type, '^\\s+|\\s+$', '', 'g')) IS NULL
                  OR lower(regexp_replace(h.item_type, '^\\s+|\\s+$', '', 'g')) = '' THEN 'unknown'
                ELSE lower(regexp_replace(h.item_type, '^\\s+|\\s+$', '', 'g')) END AS item_type
    FROM loan_days d LEFT JOIN holdings h ON h.item_id = d.item_id
)
SELECT item_type, count(*) AS loans, count(*) FILTER (WHERE overdue_days > 0) AS late_loans,
       CAST(count(*) FILTER (WHERE overdue_days > 0) AS DOUBLE) / count(*) AS late_rate,
       avg(CAST(overdue_days AS DOUBLE)) FILTER (WHERE overdue_days > 0) AS avg_overdue_days
FROM typed GROUP BY item_type
"""

MONTHLY_CIRCULATION_SQL = """
, ev AS (
    SELECT date_trunc('month', loaned_on)::DATE AS m, 1 AS made, 0 AS ret
    FROM canon_loans WHERE loaned_on <= DATE '{as_of}'
    UNION ALL
    SELECT date_trunc('month', returned_on)::DATE, 0, 1
    FROM canon_loans WHERE returned_on <= DATE '{as_of}'
)
SELECT m AS month_start, CAST(sum(made) AS BIGINT) AS loans_made,
       CAST(sum(ret) AS BIGINT) AS loans_returned
FROM ev GROUP BY m
"""

ACTIVE_MEMBERS_BY_MONTH_SQL = """
, months AS (
    SELECT CAST(g.m AS DATE) AS month_start, last_day(CAST(g.m AS DATE)) AS month_end
    FROM generate_series(TIMESTAMP '{first_month}', TIMESTAMP '{last_month}', INTERVAL 1 MONTH) AS g(m)
)
SELECT mo.month_end,
       (SELECT count(*) FROM members WHERE enrolled_on <= mo.month_end
            AND (withdrawn_on IS NULL OR withdrawn_on > mo.month_end)) AS active,
       (SELECT count(*) FROM members WHERE enrolled_on BETWEEN mo.month_start AND mo.month_end)
           AS enrolled,
       (SELECT count(*) FROM members WHERE withdrawn_on BETWEEN mo.month_start AND mo.month_end)
           AS withdrawn
FROM months mo
"""

ITEMS_OUT_ON_DATE_SQL = """
, out_now AS (
    SELECT item_id, count(*) AS open_loans, min(loaned_on) AS earliest_loaned_on
    FROM canon_loans
    WHERE loaned_on <= DATE '{as_of}' AND (returned_on IS NULL OR returned_on > DATE '{as_of}')
    GROUP BY item_id
)
SELECT o.item_id, h.title, o.open_loans, o.earliest_loaned_on,
       CAST(date_diff('day', o.earliest_loaned_on, DATE '{as_of}') AS INTEGER) AS days_out
FROM out_now o LEFT JOIN holdings h ON h.item_id = o.item_id
"""

TITLE_AVAILABILITY_SQL = """
, out_items AS (
    SELECT DISTINCT item_id FROM canon_loans
    WHERE loaned_on <= DATE '{as_of}' AND (returned_on IS NULL OR returned_on > DATE '{as_of}')
)
SELECT nullif(lower(trim(regexp_replace(h.title, '\\s+', ' ', 'g'))), '') AS title_key,
       count(*) AS copies, count(o.item_id) AS copies_out,
       count(*) - count(o.item_id) AS copies_available
FROM holdings h LEFT JOIN out_items o ON o.item_id = h.item_id
GROUP BY 1
"""

DAILY_ITEMS_OUT_SQL = """
, days AS (
    SELECT CAST(g.d AS DATE) AS day
    FROM generate_series(TIMESTAMP '{first_day}', TIMESTAMP '{last_day}', INTERVAL 1 DAY) AS g(d)
)
SELECT day,
       (SELECT count(*) FROM canon_loans WHERE loaned_on <= day
            AND (returned_on IS NULL OR returned_on > day)) AS loans_out,
       (SELECT count(DISTINCT member_id) FROM canon_loans WHERE loaned_on <= day
            AND (returned_on IS NULL OR returned_on > day)) AS members_out,
       (SELECT count(*) FROM canon_loans WHERE loaned_on = day) AS made,
       (SELECT count(*) FROM canon_loans WHERE returned_on = day) AS returned
FROM days
"""

MEMBER_PEAK_CONCURRENT_LOANS_SQL = """
, held AS (
    SELECT member_id,
           CAST(unnest(generate_series(CAST(loaned_on AS TIMESTAMP),
                CAST(CASE WHEN returned_on IS NULL THEN DATE '{as_of}'
                          ELSE returned_on - 1 END AS TIMESTAMP),
                INTERVAL 1 DAY)) AS DATE) AS day
    FROM loan_days WHERE returned_on IS NULL OR returned_on > loaned_on
),
per_day AS (SELECT member_id, day, count(*) AS n FROM held GROUP BY member_id, day)
SELECT member_id, n AS peak_loans, day AS first_peak_on
FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY n DESC, day) AS rn
      FROM per_day)
WHERE rn = 1
"""

TOP_ITEMS_BY_MONTH_SQL = """
, counts AS (
    SELECT date_trunc('month', loaned_on)::DATE AS month_start, item_id, count(*) AS loans
    FROM canon_loans WHERE loaned_on <= DATE '{as_of}' GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY loans DESC, item_id) AS rank
    FROM counts
)
SELECT r.month_start, CAST(r.rank AS INTEGER) AS rank, r.item_id, h.title, r.loans
FROM ranked r LEFT JOIN holdings h ON h.item_id = r.item_id
WHERE r.rank <= {k}
"""

OVERDUE_NOTICES_SQL = """
, over AS (
    SELECT member_id, due_on, date_diff('day', due_on, DATE '{as_of}') AS days
    FROM loan_days
    WHERE returned_on IS NULL AND due_on IS NOT NULL AND due_on < DATE '{as_of}'
)
SELECT o.member_id, any_value(m.member_name) AS member_name, count(*) AS overdue_loans,
       min(o.due_on) AS oldest_due_on, CAST(max(o.days) AS INTEGER) AS max_overdue_days,
       CAST(sum(o.days * CAST({rate} AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS accrued_fine
FROM over o LEFT JOIN members m ON m.member_id = o.member_id
GROUP BY o.member_id
"""

REPEAT_LATE_BORROWERS_SQL = """
, late AS (
    SELECT member_id, date_diff('day', due_on, returned_on) AS days
    FROM canon_loans
    WHERE returned_on BETWEEN DATE '{as_of}' - 364 AND DATE '{as_of}'
      AND due_on IS NOT NULL AND returned_on > due_on
)
SELECT l.member_id, any_value(m.member_name) AS member_name, count(*) AS late_returns,
       CAST(sum(l.days) AS BIGINT) AS total_late_days
FROM late l LEFT JOIN members m ON m.member_id = l.member_id
GROUP BY l.member_id HAVING count(*) >= {n}
"""

LATE_RETURN_STREAKS_SQL = """
, r AS (
    SELECT member_id, loan_id, due_on IS NOT NULL AND returned_on > due_on AS late,
           row_number() OVER (PARTITION BY member_id ORDER BY loaned_on, loan_id) AS s,
           loaned_on
    FROM canon_loans WHERE returned_on <= DATE '{as_of}'
),
l AS (
    SELECT *, s - row_number() OVER (PARTITION BY member_id ORDER BY loaned_on, loan_id) AS grp
    FROM r WHERE late
),
runs AS (
    SELECT member_id, grp, count(*) AS len, min(s) AS start, arg_min(loan_id, s) AS first_loan
    FROM l GROUP BY member_id, grp
)
SELECT member_id, CAST(len AS BIGINT) AS longest_streak, first_loan AS streak_start_loan_id
FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY len DESC, start) AS rn FROM runs)
WHERE rn = 1
"""

MEMBER_LOAN_HISTORY_SQL = """
SELECT d.loan_id, d.member_id, d.item_id, d.loaned_on, d.due_on, d.returned_on, d.overdue_days,
       CASE WHEN d.returned_on IS NOT NULL AND d.overdue_days = 0 THEN 'returned_on_time'
            WHEN d.returned_on IS NOT NULL THEN 'returned_late'
            WHEN d.overdue_days > 0 THEN 'overdue'
            ELSE 'on_loan' END AS status,
       m.member_name, h.title,
       row_number() OVER (PARTITION BY d.member_id ORDER BY d.loaned_on, d.loan_id) AS loan_seq
FROM loan_days d
LEFT JOIN members m ON m.member_id = d.member_id
LEFT JOIN holdings h ON h.item_id = d.item_id
"""
