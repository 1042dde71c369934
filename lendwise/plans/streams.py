"""Streaming jobs over a folder of tables, run until the available input is processed.

Each job streams its feed from the table file (all of it arrives as the
available input), keeps its checkpoint and output under a fresh folder in
the shared checkpoint location, and returns the resulting table.
"""

from __future__ import annotations

from lendwise.plans import params as P
from lendwise.session import new_work_dir
from lendwise.sources.tables import fit_shuffles, read_table
from lendwise.streaming import registers, repayments
from lendwise.streaming.sources import read_table_stream


def repayment_monitor_stream(spark, tables_dir, lateness_days=P.STREAM_LATENESS_DAYS,
                             work_dir=None):
    work = work_dir or new_work_dir(spark, "repayment-monitor")
    fit_shuffles(spark, tables_dir, "loans", "repayments")
    stream = read_table_stream(spark, tables_dir, "repayments")
    repayments.run_repayment_monitor(stream, read_table(spark, tables_dir, "loans"),
                                     lateness_days, f"{work}/checkpoint", f"{work}/table")
    return repayments.read_monitor(spark, f"{work}/table")


def repayment_stream_ingest(spark, tables_dir, work_dir=None):
    work = work_dir or new_work_dir(spark, "repayment-ingest-stream")
    stream = read_table_stream(spark, tables_dir, "repayments")
    repayments.run_repayment_ingest(stream, f"{work}/checkpoint", f"{work}/table")
    return repayments.read_recorded(spark, f"{work}/table")


def live_total_repaid_stream(spark, tables_dir, work_dir=None):
    work = work_dir or new_work_dir(spark, "live-total")
    stream = read_table_stream(spark, tables_dir, "repayments")
    repayments.run_live_total(stream, f"{work}/checkpoint", f"{work}/table")
    return repayments.read_live_total(spark, f"{work}/table")


def member_changes_stream_apply(spark, tables_dir, work_dir=None):
    work = work_dir or new_work_dir(spark, "member-changes-stream")
    registers.run_member_changes(read_table(spark, tables_dir, "members"),
                                 read_table_stream(spark, tables_dir, "member_changes"),
                                 f"{work}/checkpoint", f"{work}/register")
    return registers.current_register(spark, f"{work}/register")


def circulation_stream_apply(spark, tables_dir, work_dir=None):
    work = work_dir or new_work_dir(spark, "circulation-stream")
    fit_shuffles(spark, tables_dir, "loans", "checkouts", "loan_returns")
    registers.run_circulation(read_table(spark, tables_dir, "loans"),
                              read_table_stream(spark, tables_dir, "checkouts"),
                              read_table_stream(spark, tables_dir, "loan_returns"),
                              f"{work}/checkpoint", f"{work}/loans")
    return registers.current_loans(spark, f"{work}/loans")
