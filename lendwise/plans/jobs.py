"""End-to-end jobs: read the lending tables from a folder and run one report.

Each job takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults in :mod:`lendwise.plans.params`, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators import (annual, balances, circulation, estimates, identity, integrity, membership,
                                privacy, recommendations, register, reports, risk, settlement, shortages,
                                statements, status)
from lendwise.operators import changes as changes_ops
from lendwise.operators import clean as clean_ops
from lendwise.session import ensure_checkpoint_dir, new_work_dir
from lendwise.sources import ingest, loaders, publish, storage
from lendwise.plans import closing, merging, refresh
from lendwise.plans import params as P
from lendwise.sources.tables import fit_shuffles, read_table, table_path


def _t(spark, tables_dir, *names):
    fit_shuffles(spark, tables_dir, *names)
    return [read_table(spark, tables_dir, n) for n in names]


def member_repayment_activity(spark: SparkSession, tables_dir: str, as_of=P.AS_OF) -> DataFrame:
    members, loans, repayments = _t(spark, tables_dir, "members", "loans", "repayments")
    return reports.member_repayment_activity(members, loans, repayments, as_of)


def total_fines_repaid(spark, tables_dir, as_of=P.AS_OF):
    (repayments,) = _t(spark, tables_dir, "repayments")
    return reports.total_fines_repaid(repayments, as_of)


def fines_repaid_by_period(spark, tables_dir, as_of=P.AS_OF, grain="month"):
    (repayments,) = _t(spark, tables_dir, "repayments")
    return reports.fines_repaid_by_period(repayments, as_of, grain)


def fines_repaid_rollup(spark, tables_dir, as_of=P.AS_OF):
    (repayments,) = _t(spark, tables_dir, "repayments")
    return reports.fines_repaid_rollup(repayments, as_of)


def repayment_ledger(spark, tables_dir, as_of=P.AS_OF):
    loans, repayments = _t(spark, tables_dir, "loans", "repayments")
    return reports.repayment_ledger(loans, repayments, as_of)


def repayment_lag(spark, tables_dir, as_of=P.AS_OF):
    loans, repayments = _t(spark, tables_dir, "loans", "repayments")
    return reports.repayment_lag(loans, repayments, as_of)


def member_status(spark, tables_dir, as_of=P.AS_OF):
    (members,) = _t(spark, tables_dir, "members")
    return status.member_status(members, as_of)


def loan_status(spark, tables_dir, as_of=P.AS_OF):
    (loans,) = _t(spark, tables_dir, "loans")
    return status.loan_status(loans, as_of)


def overdue_loans(spark, tables_dir, as_of=P.AS_OF):
    (loans,) = _t(spark, tables_dir, "loans")
    return status.overdue_loans(loans, as_of)


def fine_accrual(spark, tables_dir, as_of=P.AS_OF, daily_rate=P.DAILY_RATE):
    (loans,) = _t(spark, tables_dir, "loans")
    return status.fine_accrual(loans, as_of, daily_rate)


def member_fines(spark, tables_dir, as_of=P.AS_OF, daily_rate=P.DAILY_RATE):
    (loans,) = _t(spark, tables_dir, "loans")
    return status.member_fines(loans, as_of, daily_rate)


def loan_balances(spark, tables_dir, as_of=P.AS_OF, daily_rate=P.DAILY_RATE):
    loans, repayments = _t(spark, tables_dir, "loans", "repayments")
    return balances.loan_balances(loans, repayments, as_of, daily_rate)


def member_balances(spark, tables_dir, as_of=P.AS_OF, daily_rate=P.DAILY_RATE):
    members, loans, repayments = _t(spark, tables_dir, "members", "loans", "repayments")
    return balances.member_balances(members, loans, repayments, as_of, daily_rate)


def credits_due(spark, tables_dir, as_of=P.AS_OF, daily_rate=P.DAILY_RATE):
    members, loans, repayments = _t(spark, tables_dir, "members", "loans", "repayments")
    return balances.credits_due(members, loans, repayments, as_of, daily_rate)


def fines_aging(spark, tables_dir, as_of=P.AS_OF, daily_rate=P.DAILY_RATE):
    loans, repayments = _t(spark, tables_dir, "loans", "repayments")
    return balances.fines_aging(loans, repayments, as_of, daily_rate)


def member_debt_top_k(spark, tables_dir, as_of=P.AS_OF, daily_rate=P.DAILY_RATE, k=P.TOP_K):
    members, loans, repayments = _t(spark, tables_dir, "members", "loans", "repayments")
    return balances.member_debt_top_k(members, loans, repayments, as_of, daily_rate, k)


def borrowing_blocks(spark, tables_dir, as_of=P.AS_OF, daily_rate=P.DAILY_RATE,
                     threshold=P.BLOCK_THRESHOLD):
    members, loans, repayments = _t(spark, tables_dir, "members", "loans", "repayments")
    return balances.borrowing_blocks(members, loans, repayments, as_of, daily_rate, threshold)


def withdrawn_members_with_debt(spark, tables_dir, as_of=P.AS_OF, daily_rate=P.DAILY_RATE):
    members, loans, repayments = _t(spark, tables_dir, "members", "loans", "repayments")
    return balances.withdrawn_members_with_debt(members, loans, repayments, as_of, daily_rate)


def fine_collection_by_due_month(spark, tables_dir, as_of=P.AS_OF, daily_rate=P.DAILY_RATE):
    loans, repayments = _t(spark, tables_dir, "loans", "repayments")
    return balances.fine_collection_by_due_month(loans, repayments, as_of, daily_rate)


def item_circulation_stats(spark, tables_dir, as_of=P.AS_OF):
    holdings, loans = _t(spark, tables_dir, "holdings", "loans")
    return circulation.item_circulation_stats(holdings, loans, as_of)


def item_type_late_rates(spark, tables_dir, as_of=P.AS_OF):
    holdings, loans = _t(spark, tables_dir, "holdings", "loans")
    return circulation.item_type_late_rates(holdings, loans, as_of)


def monthly_circulation(spark, tables_dir, as_of=P.AS_OF):
    (loans,) = _t(spark, tables_dir, "loans")
    return circulation.monthly_circulation(loans, as_of)


def active_members_by_month(spark, tables_dir, first_month=P.FIRST_MONTH,
                            last_month=P.LAST_MONTH):
    (members,) = _t(spark, tables_dir, "members")
    return circulation.active_members_by_month(members, first_month, last_month)


def items_out_on_date(spark, tables_dir, as_of=P.AS_OF):
    holdings, loans = _t(spark, tables_dir, "holdings", "loans")
    return circulation.items_out_on_date(holdings, loans, as_of)


def title_availability(spark, tables_dir, as_of=P.AS_OF):
    holdings, loans = _t(spark, tables_dir, "holdings", "loans")
    return circulation.title_availability(holdings, loans, as_of)


def daily_items_out(spark, tables_dir, first_day=P.FIRST_DAY, last_day=P.LAST_DAY):
    (loans,) = _t(spark, tables_dir, "loans")
    return circulation.daily_items_out(loans, first_day, last_day)


def member_peak_concurrent_loans(spark, tables_dir, as_of=P.AS_OF):
    (loans,) = _t(spark, tables_dir, "loans")
    return circulation.member_peak_concurrent_loans(loans, as_of)


def top_items_by_month(spark, tables_dir, as_of=P.AS_OF, k=P.TOP_K):
    holdings, loans = _t(spark, tables_dir, "holdings", "loans")
    return circulation.top_items_by_month(holdings, loans, as_of, k)


def overdue_notices(spark, tables_dir, as_of=P.AS_OF, daily_rate=P.DAILY_RATE):
    members, loans = _t(spark, tables_dir, "members", "loans")
    return circulation.overdue_notices(members, loans, as_of, daily_rate)


def repeat_late_borrowers(spark, tables_dir, as_of=P.AS_OF, n=P.REPEAT_LATE_MIN):
    members, loans = _t(spark, tables_dir, "members", "loans")
    return circulation.repeat_late_borrowers(members, loans, as_of, n)


def late_return_streaks(spark, tables_dir, as_of=P.AS_OF):
    (loans,) = _t(spark, tables_dir, "loans")
    return circulation.late_return_streaks(loans, as_of)


def member_loan_history(spark, tables_dir, as_of=P.AS_OF):
    members, holdings, loans = _t(spark, tables_dir, "members", "holdings", "loans")
    return circulation.member_loan_history(members, holdings, loans, as_of)


def _write_version_and_read(df, root):
    path = storage.write_new_version(df, root)
    return df.sparkSession.read.parquet(path)


def members_apply_changes(spark, tables_dir, output_root=None):
    """Write the register with every change applied as a new version; return it."""
    members, changes = _t(spark, tables_dir, "members", "member_changes")
    root = output_root or new_work_dir(spark, "members")
    return _write_version_and_read(changes_ops.members_apply_changes(members, changes), root)


def members_register_at(spark, tables_dir, instant=P.REGISTER_INSTANT):
    members, changes = _t(spark, tables_dir, "members", "member_changes")
    return changes_ops.members_register_at(members, changes, instant)


def loans_apply_transactions(spark, tables_dir, output_root=None):
    """Write the new loan table version and the quarantined scans; return the loans."""
    loans, checkouts, returns = _t(spark, tables_dir, "loans", "checkouts", "loan_returns")
    applied, quarantine = changes_ops.loans_apply_transactions(loans, checkouts, returns)
    root = output_root or new_work_dir(spark, "loans")
    storage.write_new_version(quarantine, f"{root}/quarantine")
    return _write_version_and_read(applied, f"{root}/loans")


def repayments_record(spark, tables_dir, instant=P.RECORD_INSTANT, output_root=None):
    """Record payments received before ``instant``, then append the later batch."""
    (repayments,) = _t(spark, tables_dir, "repayments")
    recorded, batch = changes_ops.split_by_arrival(repayments, instant)
    root = output_root or new_work_dir(spark, "repayments")
    table = f"{root}/recorded"
    ingest.record_repayments(recorded, table)
    return ingest.record_repayments(batch, table)


def repayment_batch_ingest(spark, tables_dir, output_root=None):
    """Validate the repayments as one batch; quarantine bad payments, record the rest."""
    repayments, loans = _t(spark, tables_dir, "repayments", "loans")
    root = output_root or new_work_dir(spark, "repayment-ingest")
    return ingest.ingest_repayment_batch(repayments, loans, f"{root}/recorded",
                                         f"{root}/quarantine")


def loans_clean(spark, tables_dir, output_root=None):
    """Write the clean loan table and the quarantined conflicting ids; return the clean one."""
    (loans,) = _t(spark, tables_dir, "loans")
    clean_df, quarantine = clean_ops.loans_clean(loans)
    root = output_root or new_work_dir(spark, "loans-clean")
    storage.write_new_version(quarantine, f"{root}/quarantine")
    return _write_version_and_read(clean_df, f"{root}/loans")


def integrity_violations(spark, tables_dir, output_root=None):
    """Write the violation report and return it."""
    members, holdings, loans, repayments = _t(spark, tables_dir, "members", "holdings", "loans",
                                              "repayments")
    root = output_root or new_work_dir(spark, "violations")
    report = integrity.integrity_violations(members, holdings, loans, repayments)
    return _write_version_and_read(report, root)


def loan_duration_quantiles(spark, tables_dir, as_of=P.AS_OF):
    holdings, loans = _t(spark, tables_dir, "holdings", "loans")
    return estimates.loan_duration_quantiles(holdings, loans, as_of)


def overdue_days_quantiles(spark, tables_dir, as_of=P.AS_OF):
    (loans,) = _t(spark, tables_dir, "loans")
    return estimates.overdue_days_quantiles(loans, as_of)


def approx_distinct_borrowers_by_month(spark, tables_dir):
    loans, checkouts = _t(spark, tables_dir, "loans", "checkouts")
    return estimates.approx_distinct_borrowers_by_month(loans, checkouts)


def approx_top_items(spark, tables_dir, as_of=P.AS_OF, share=P.TOP_ITEM_SHARE):
    (loans,) = _t(spark, tables_dir, "loans")
    return estimates.approx_top_items(loans, as_of, share)


def duplicate_member_candidates(spark, tables_dir):
    (members,) = _t(spark, tables_dir, "members")
    return identity.duplicate_member_candidates(members)


def member_identity_clusters(spark, tables_dir):
    members, loans = _t(spark, tables_dir, "members", "loans")
    ensure_checkpoint_dir(spark)
    return identity.member_identity_clusters(members, loans)


def member_monthly_statement(spark, tables_dir, as_of=P.AS_OF, daily_rate=P.DAILY_RATE):
    loans, repayments = _t(spark, tables_dir, "loans", "repayments")
    return statements.member_monthly_statement(loans, repayments, as_of, daily_rate)


def fines_snapshot_diff(spark, tables_dir, date_a=P.DIFF_FROM, date_b=P.AS_OF,
                        daily_rate=P.DAILY_RATE):
    (loans,) = _t(spark, tables_dir, "loans")
    return statements.fines_snapshot_diff(loans, date_a, date_b, daily_rate)


def fines_snapshot(spark, tables_dir, as_of=P.AS_OF, daily_rate=P.DAILY_RATE, output_root=None):
    (loans,) = _t(spark, tables_dir, "loans")
    root = output_root or new_work_dir(spark, "fines")
    return closing.fines_snapshot(loans, root, as_of, daily_rate)


def fines_snapshot_backfill(spark, tables_dir, first_month=P.FIRST_MONTH, last_month=P.LAST_MONTH,
                            daily_rate=P.DAILY_RATE, output_root=None):
    (loans,) = _t(spark, tables_dir, "loans")
    root = output_root or new_work_dir(spark, "fines-backfill")
    return closing.fines_snapshot_backfill(loans, root, first_month, last_month, daily_rate)


def daily_fines_close(spark, tables_dir, as_of=P.AS_OF, daily_rate=P.DAILY_RATE,
                      output_root=None):
    members, holdings, loans, repayments = _t(spark, tables_dir, "members", "holdings", "loans",
                                              "repayments")
    root = output_root or new_work_dir(spark, "close")
    return closing.daily_fines_close(members, holdings, loans, repayments, as_of, daily_rate, root)


def members_load(spark, tables_dir, fmt="parquet", output_path=None):
    return loaders.members_load(spark, table_path(tables_dir, "members"), fmt,
                                output_path or new_work_dir(spark, "members-typed"))


def catalog_load(spark, tables_dir, fmt="parquet", output_path=None):
    return loaders.catalog_load(spark, table_path(tables_dir, "holdings"), fmt,
                                output_path or new_work_dir(spark, "holdings-typed"))


def loans_load(spark, tables_dir, fmt="parquet", output_path=None):
    return loaders.loans_load(spark, table_path(tables_dir, "loans"), fmt,
                              output_path or new_work_dir(spark, "loans-typed"))


def repayments_load(spark, tables_dir, fmt="parquet", output_path=None):
    return loaders.repayments_load(spark, table_path(tables_dir, "repayments"), fmt,
                                   output_path or new_work_dir(spark, "repayments-typed"))


def outstanding_by_item_type(spark, tables_dir, as_of=P.AS_OF, daily_rate=P.DAILY_RATE):
    holdings, loans, repayments = _t(spark, tables_dir, "holdings", "loans", "repayments")
    return balances.outstanding_by_item_type(holdings, loans, repayments, as_of, daily_rate)


def fines_written_off(spark, tables_dir, as_of=P.AS_OF, daily_rate=P.DAILY_RATE,
                      cutoff=P.WRITE_OFF_CUTOFF):
    members, loans, repayments = _t(spark, tables_dir, "members", "loans", "repayments")
    return balances.fines_written_off(members, loans, repayments, as_of, daily_rate, cutoff)


def member_borrowing_limits(spark, tables_dir, as_of=P.AS_OF):
    tables = _t(spark, tables_dir, "members", "loans", "memberships", "categories")
    return membership.member_borrowing_limits(*tables, as_of)


def member_retention_by_cohort(spark, tables_dir, as_of=P.AS_OF):
    members, loans = _t(spark, tables_dir, "members", "loans")
    return membership.member_retention_by_cohort(members, loans, as_of)


def title_shortages(spark, tables_dir, first_day=P.FIRST_DAY, last_day=P.LAST_DAY):
    holdings, loans = _t(spark, tables_dir, "holdings", "loans")
    return shortages.title_shortages(holdings, loans, first_day, last_day)


def loan_history_anonymize(spark, tables_dir, as_of=P.AS_OF, days=P.ANONYMOUS_AFTER_DAYS,
                           daily_rate=P.DAILY_RATE, output_root=None):
    """Write the loan table without the borrowers of old, settled loans; return it."""
    loans, repayments = _t(spark, tables_dir, "loans", "repayments")
    root = output_root or new_work_dir(spark, "anonymous-loans")
    return _write_version_and_read(
        privacy.loan_history_anonymize(loans, repayments, as_of, days, daily_rate), root)


def fines_owed_publish(spark, tables_dir, url, table="fines_owed", as_of=P.AS_OF, daily_rate=P.DAILY_RATE,
                       properties=None):
    """Replace the list of fines owed in the database at ``url``; return it as stored there."""
    members, loans, repayments = _t(spark, tables_dir, "members", "loans", "repayments")
    ensure_checkpoint_dir(spark)
    owed = balances.fines_owed(members, loans, repayments, as_of, daily_rate)
    return publish.publish(owed, url, table, "loan_id", properties=properties)


def member_title_recommendations(spark, tables_dir, as_of=P.LEARN_UNTIL, k=P.TOP_K):
    holdings, loans = _t(spark, tables_dir, "holdings", "loans")
    return recommendations.member_title_recommendations(holdings, loans, as_of, k)


def library_database_refresh(spark, tables_dir, as_of=P.AS_OF, daily_rate=P.DAILY_RATE, output_root=None):
    """Write the library's tables as one new version; return every member's account from it."""
    root = output_root or new_work_dir(spark, "library")
    names = ("members", "holdings", "loans", "repayments", "member_changes", "checkouts", "loan_returns")
    refresh.refresh_library(spark, dict(zip(names, _t(spark, tables_dir, *names))), root, as_of, daily_rate)
    return refresh.member_accounts(refresh.current_tables(spark, root), as_of, daily_rate)


def annual_lending_statistics(spark, tables_dir):
    tables = _t(spark, tables_dir, "holdings", "loans", "repayments", "memberships", "categories")
    return annual.annual_lending_statistics(*tables)


def member_accounts_settle(spark, tables_dir, as_of=P.AS_OF):
    tables = _t(spark, tables_dir, "loans", "repayments", "memberships", "categories")
    return settlement.member_accounts_settle(*tables, as_of)


def member_register_history(spark, tables_dir):
    return register.member_register_history(*_t(spark, tables_dir, "members", "member_changes"))


def late_return_risk(spark, tables_dir, as_of=P.LEARN_UNTIL):
    (loans,) = _t(spark, tables_dir, "loans")
    return risk.late_return_risk(loans, as_of)


def member_records_merge(spark, tables_dir, output_root=None):
    """Write register, loans and memberships with each person's records merged; return the accounts."""
    root = output_root or new_work_dir(spark, "merged-members")
    return merging.merge_member_records(*_t(spark, tables_dir, "members", "loans", "memberships"), root)
