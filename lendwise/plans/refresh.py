"""Bringing the library's stored tables up to date as one version.

A version is a folder ``v<N>`` with the tables members, catalog, loans, fines_owed and
repayments, and with the rejected loans and payments and the reason of each.  It counts once its
marker exists, which is written last; a run that fails before leaves the earlier
version in place, and readers never see tables of two runs together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.functions.dates import date_lit
from lendwise.operators.balances import fines_owed, loan_ledger
from lendwise.operators.changes import loans_apply_transactions, members_apply_changes
from lendwise.operators.clean import distinct_payments
from lendwise.schemas import LOAN_COLUMNS, MONEY_SUM, REPAYMENT_COLUMNS
from lendwise.sources import storage

TABLES = ("members", "catalog", "loans", "fines_owed", "repayments")


def _reasons(*rules) -> F.Column:
    return F.filter(F.array(*[F.when(rule, reason) for reason, rule in rules]), lambda r: r.isNotNull())


def with_versions(loans: DataFrame) -> DataFrame:
    """Loan rows with the number of ``versions`` of their loan_id."""
    return loans.withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy("loan_id")))


def unknown_ids(loans: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Ids that loans name in ``key`` but ``known`` lacks."""
    return loans.select(key).distinct().join(known, key, "left_anti")


def checked_loans(loans: DataFrame, unknown_members: DataFrame, unknown_items: DataFrame) -> DataFrame:
    """Loan rows with the reasons to reject them, if any.

    ``loans`` have their ``versions``.  Few ids are unknown, so looking these up spares a
    shuffle of the whole history by member and by item.
    """
    lost = [df.select(F.col(key).alias(f"_{key}")) for df, key in
            ((unknown_members, "member_id"), (unknown_items, "item_id"))]
    return (loans.join(lost[0], F.col("member_id") == F.col("_member_id"), "left")
            .join(lost[1], F.col("item_id") == F.col("_item_id"), "left")
            .select(*LOAN_COLUMNS, _reasons(
                ("conflicting_versions", F.col("versions") > 1),
                ("unknown_member", F.col("member_id").isNull() | F.col("_member_id").isNotNull()),
                ("unknown_item", F.col("item_id").isNull() | F.col("_item_id").isNotNull())).alias("reasons")))


def checked_payments(repayments: DataFrame, stored_loans: DataFrame) -> DataFrame:
    """Payments with the reasons to reject them, if any."""
    known = stored_loans.select(F.col("loan_id").alias("_loan_id"))
    versions = F.count(F.lit(1)).over(Window.partitionBy("repayment_id"))
    return (distinct_payments(repayments).withColumn("versions", versions)
            .join(known, F.col("loan_id") == F.col("_loan_id"), "left")
            .select(*REPAYMENT_COLUMNS, _reasons(("conflicting_id", F.col("versions") > 1),
                                                 ("loan_not_stored", F.col("_loan_id").isNull())).alias("reasons")))


def refresh_library(spark: SparkSession, tables: dict[str, DataFrame], root: str, as_of, daily_rate) -> str:
    """Write the next version from the extracted tables and feeds; returns its folder."""
    version = storage.next_version(spark, root)

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{version}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{version}/{name}")

    def split(checked: DataFrame, name: str) -> DataFrame:
        store(checked.select(*checked.columns[:-1], F.explode("reasons").alias("reason")), f"{name}_quarantine")
        return store(checked.where(F.size("reasons") == 0).select(*checked.columns[:-1]), name)

    members = store(members_apply_changes(tables["members"], tables["member_changes"]), "members")
    catalog = store(tables["holdings"], "catalog")
    applied, _ = loans_apply_transactions(tables["loans"], tables["checkouts"], tables["loan_returns"])
    applied = store(with_versions(applied), "loans_applied")
    # Stored, the unknown ids have a known size, so Spark sends few of them to the loans.
    unknown = [store(unknown_ids(applied, known, key), f"unknown_{name}") for known, key, name in
               ((members, "member_id", "members"), (catalog, "item_id", "items"))]
    loans = split(checked_loans(applied, *unknown), "loans")
    repayments = split(store(checked_payments(tables["repayments"], loans), "repayments_checked"), "repayments")
    store(fines_owed(members, loans, repayments, as_of, daily_rate), "fines_owed")
    storage.touch(spark, f"{version}/_SUCCESS")
    return version


def current_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five tables of the latest complete version."""
    version = storage.latest_version(spark, root)
    return {name: spark.read.parquet(f"{version}/{name}") for name in TABLES}


def member_accounts(tables: dict[str, DataFrame], as_of, daily_rate) -> DataFrame:
    """Each stored member's loans, fines and repayments on a date."""
    out = F.col("returned_on").isNull()
    accounts = (loan_ledger(tables["loans"], tables["repayments"], as_of, daily_rate).where("visible")
                .groupBy("member_id").agg(
                    F.count_if(out).alias("open_loans"), F.count_if(out & (F.col("due_on") < date_lit(as_of))).alias("overdue_loans"),
                    *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("fined", "repaid", "outstanding")]))
    return (tables["members"].select("member_id", "member_name").join(accounts, "member_id", "left")
            .na.fill(0, accounts.columns[1:]))


LIBRARY_DATABASE_REFRESH_SQL = """
WITH register AS ({register}), applied AS ({applied}),
kept_loans AS (
    SELECT * FROM applied WHERE loan_id IN (SELECT loan_id FROM applied GROUP BY loan_id HAVING count(*) = 1)
      AND member_id IN (SELECT member_id FROM register) AND item_id IN (SELECT item_id FROM holdings)
),
per_loan AS (
    SELECT l.loan_id, l.member_id, l.due_on, l.returned_on IS NULL OR l.returned_on > DATE '{as_of}' AS is_out,
           coalesce(greatest(0, date_diff('day', l.due_on, CASE WHEN l.returned_on <= DATE '{as_of}'
               THEN l.returned_on ELSE DATE '{as_of}' END)), 0) * CAST({rate} AS DECIMAL(18,2)) AS fined,
           coalesce((SELECT sum(p.amount) FROM (
               SELECT repayment_id, any_value(loan_id) AS loan_id, any_value(paid_on) AS paid_on, any_value(amount) AS amount
               FROM (SELECT DISTINCT repayment_id, loan_id, paid_on, amount FROM repayments)
               GROUP BY repayment_id HAVING count(*) = 1) p
             WHERE p.loan_id = l.loan_id AND p.paid_on <= DATE '{as_of}'), 0) AS repaid
    FROM kept_loans l WHERE l.loaned_on <= DATE '{as_of}'
)
SELECT r.member_id, r.member_name, count(*) FILTER (WHERE l.is_out) AS open_loans,
       count(*) FILTER (WHERE l.is_out AND l.due_on < DATE '{as_of}') AS overdue_loans,
       CAST(coalesce(sum(l.fined), 0) AS DECIMAL(28,2)) AS fined, CAST(coalesce(sum(l.repaid), 0) AS DECIMAL(28,2)) AS repaid,
       CAST(coalesce(sum(greatest(l.fined - l.repaid, 0)), 0) AS DECIMAL(28,2)) AS outstanding
FROM register r LEFT JOIN per_loan l ON l.member_id = r.member_id
GROUP BY r.member_id, r.member_name
"""
