"""SQL statements of the packaged jobs with their default parameters filled in.

Each statement states in plain SQL what the DataFrame job computes, over
the lending tables registered as views under their own names.  The test
suite runs them on an independent SQL engine and compares results.
"""

from __future__ import annotations

from lendwise.operators import (annual, balances, changes, circulation, clean, estimates, integrity,
                                membership, privacy, register, reports, risk, settlement, shortages,
                                statements, status)
from lendwise.plans import closing, refresh
from lendwise.plans import params as P
from lendwise.streaming import repayments as repayment_streams


def _with_prefix(body: str, **extra) -> str:
    values = {"as_of": P.AS_OF.isoformat(), "rate": str(P.DAILY_RATE),
              "first_month": P.FIRST_MONTH.isoformat(), "last_month": P.LAST_MONTH.isoformat(),
              "first_day": P.FIRST_DAY.isoformat(), "last_day": P.LAST_DAY.isoformat(),
              "k": P.TOP_K, "n": P.REPEAT_LATE_MIN, **extra}
    return clean.CANONICAL_SQL.format(**values) + body.format(**values)


def _plain(body: str, **values) -> str:
    return body.format(**values)


def reference_sql() -> dict[str, str]:
    """Query name -> SQL with the defaults of :mod:`lendwise.plans.params`."""
    return {
        "member_repayment_activity": _with_prefix(reports.MEMBER_REPAYMENT_ACTIVITY_SQL),
        "total_fines_repaid": _with_prefix(reports.TOTAL_FINES_REPAID_SQL),
        "fines_repaid_by_period": _with_prefix(reports.FINES_REPAID_BY_PERIOD_SQL, grain="month"),
        "fines_repaid_rollup": _with_prefix(reports.FINES_REPAID_ROLLUP_SQL),
        "repayment_ledger": _with_prefix(reports.REPAYMENT_LEDGER_SQL),
        "repayment_lag": _with_prefix(reports.REPAYMENT_LAG_SQL),
        "member_status": _with_prefix(status.MEMBER_STATUS_SQL),
        "loan_status": _with_prefix(status.LOAN_STATUS_SQL),
        "overdue_loans": _with_prefix(status.OVERDUE_LOANS_SQL),
        "fine_accrual": _with_prefix(status.FINE_ACCRUAL_SQL),
        "member_fines": _with_prefix(status.MEMBER_FINES_SQL),
        "loan_balances": _with_prefix(balances.LOAN_BALANCES_SQL),
        "member_balances": _with_prefix(balances.MEMBER_BALANCES_SQL),
        "credits_due": _with_prefix(balances.CREDITS_DUE_SQL),
        "fines_aging": _with_prefix(balances.FINES_AGING_SQL),
        "member_debt_top_k": _with_prefix(balances.MEMBER_DEBT_TOP_K_SQL, k=P.TOP_K),
        "borrowing_blocks": _with_prefix(balances.BORROWING_BLOCKS_SQL,
                                         threshold=str(P.BLOCK_THRESHOLD)),
        "withdrawn_members_with_debt": _with_prefix(balances.WITHDRAWN_MEMBERS_WITH_DEBT_SQL),
        "fine_collection_by_due_month": _with_prefix(balances.FINE_COLLECTION_BY_DUE_MONTH_SQL),
        "item_circulation_stats": _with_prefix(circulation.ITEM_CIRCULATION_STATS_SQL),
        "item_type_late_rates": _with_prefix(circulation.ITEM_TYPE_LATE_RATES_SQL),
        "monthly_circulation": _with_prefix(circulation.MONTHLY_CIRCULATION_SQL),
        "active_members_by_month": _with_prefix(circulation.ACTIVE_MEMBERS_BY_MONTH_SQL),
        "items_out_on_date": _with_prefix(circulation.ITEMS_OUT_ON_DATE_SQL),
        "daily_items_out": _with_prefix(circulation.DAILY_ITEMS_OUT_SQL),
        "member_peak_concurrent_loans": _with_prefix(circulation.MEMBER_PEAK_CONCURRENT_LOANS_SQL),
        "top_items_by_month": _with_prefix(circulation.TOP_ITEMS_BY_MONTH_SQL),
        "overdue_notices": _with_prefix(circulation.OVERDUE_NOTICES_SQL),
        "repeat_late_borrowers": _with_prefix(circulation.REPEAT_LATE_BORROWERS_SQL),
        "late_return_streaks": _with_prefix(circulation.LATE_RETURN_STREAKS_SQL),
        "member_loan_history": _with_prefix(circulation.MEMBER_LOAN_HISTORY_SQL),
        "members_apply_changes": _plain(changes.MEMBERS_APPLY_CHANGES_SQL, change_filter=""),
        "members_register_at": _plain(
            changes.MEMBERS_APPLY_CHANGES_SQL,
            change_filter=f"WHERE changed_at <= TIMESTAMPTZ '{P.REGISTER_INSTANT.isoformat()}'"),
        "loans_apply_transactions": _plain(changes.LOANS_APPLY_TRANSACTIONS_SQL, distinct="DISTINCT"),
        "repayments_record": _plain(changes.REPAYMENTS_RECORD_SQL,
                                    instant=P.RECORD_INSTANT.isoformat()),
        "repayment_batch_ingest": _plain(changes.REPAYMENT_BATCH_INGEST_SQL),
        "loans_clean": _plain(changes.LOANS_CLEAN_SQL),
        "integrity_violations": _plain(integrity.INTEGRITY_VIOLATIONS_SQL),
        "fines_snapshot": _with_prefix(closing.FINES_SNAPSHOT_SQL),
        "fines_snapshot_backfill": _with_prefix(closing.FINES_SNAPSHOT_BACKFILL_SQL),
        "daily_fines_close": _with_prefix(
            balances.MEMBER_BALANCES_SQL.replace(
                "SELECT coalesce(m.member_id", "SELECT DATE '{as_of}' AS as_of, coalesce(m.member_id")),
        "members_load": "SELECT member_id, member_name, enrolled_on, withdrawn_on FROM members",
        "catalog_load": "SELECT item_id, title, item_type FROM holdings",
        "loans_load": "SELECT loan_id, member_id, item_id, loaned_on, due_on, returned_on FROM loans",
        "repayments_load": "SELECT repayment_id, loan_id, paid_on, amount, received_at FROM repayments",
        "repayment_monitor_stream": _plain(repayment_streams.REPAYMENT_MONITOR_SQL),
        "repayment_stream_ingest": _plain(repayment_streams.REPAYMENT_STREAM_INGEST_SQL),
        "live_total_repaid_stream": _plain(repayment_streams.LIVE_TOTAL_REPAID_SQL),
        "fines_owed_publish": _with_prefix(balances.FINES_OWED_SQL),
        "library_database_refresh": _plain(
            refresh.LIBRARY_DATABASE_REFRESH_SQL, as_of=P.AS_OF.isoformat(), rate=str(P.DAILY_RATE),
            register=_plain(changes.MEMBERS_APPLY_CHANGES_SQL, change_filter=""),
            applied=_plain(changes.LOANS_APPLY_TRANSACTIONS_SQL, distinct="DISTINCT")),
        "member_changes_stream_apply": _plain(changes.MEMBERS_APPLY_CHANGES_SQL, change_filter=""),
        "circulation_stream_apply": _plain(changes.LOANS_APPLY_TRANSACTIONS_SQL, distinct=""),
        "outstanding_by_item_type": _with_prefix(balances.OUTSTANDING_BY_ITEM_TYPE_SQL),
        "fines_written_off": _with_prefix(balances.FINES_WRITTEN_OFF_SQL,
                                          cutoff=P.WRITE_OFF_CUTOFF.isoformat()),
        "title_availability": _with_prefix(circulation.TITLE_AVAILABILITY_SQL),
        "title_shortages": _with_prefix(shortages.TITLE_SHORTAGES_SQL),
        "member_borrowing_limits": _with_prefix(membership.MEMBER_BORROWING_LIMITS_SQL),
        "member_retention_by_cohort": _with_prefix(membership.MEMBER_RETENTION_BY_COHORT_SQL),
        "loan_history_anonymize": _with_prefix(privacy.LOAN_HISTORY_ANONYMIZE_SQL,
                                               days=P.ANONYMOUS_AFTER_DAYS),
        "approx_top_items": _with_prefix(estimates.APPROX_TOP_ITEMS_SQL,
                                         share=P.TOP_ITEM_SHARE),
        "annual_lending_statistics": _with_prefix(annual.ANNUAL_LENDING_STATISTICS_SQL),
        "member_accounts_settle": _with_prefix(settlement.MEMBER_ACCOUNTS_SETTLE_SQL),
        "member_register_history": _plain(register.MEMBER_REGISTER_HISTORY_SQL),
        "late_return_risk": _with_prefix(risk.LATE_RETURN_RISK_SQL, as_of=P.LEARN_UNTIL.isoformat()),
        "member_monthly_statement": _with_prefix(statements.MEMBER_MONTHLY_STATEMENT_SQL),
        "fines_snapshot_diff": _with_prefix(statements.FINES_SNAPSHOT_DIFF_SQL,
                                            date_a=P.DIFF_FROM.isoformat(),
                                            date_b=P.AS_OF.isoformat()),
    }
