"""Laws that tie the reports together, on generated and odd data."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendwise.operators import balances, changes, reports
from lendwise.plans import params as P
from lendwise.sources.tables import read_table

DATASETS = ["sf0.001", "odd"]


def _tables(spark, root, dataset):
    d = f"{root}/{dataset}"
    return {n: read_table(spark, d, n) for n in
            ("members", "holdings", "loans", "repayments", "member_changes", "checkouts",
             "loan_returns")}


def _sum(df, col):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


@pytest.mark.parametrize("dataset", DATASETS)
def test_total_repaid_agrees_across_reports(spark, data_root, dataset):
    t = _tables(spark, data_root, dataset)
    as_of, rate = P.AS_OF, P.DAILY_RATE
    total = reports.total_fines_repaid(t["repayments"], as_of).first().total_repaid
    assert _sum(reports.member_repayment_activity(t["members"], t["loans"], t["repayments"],
                                                  as_of), "total_repaid") == total
    assert _sum(reports.repayment_ledger(t["loans"], t["repayments"], as_of), "amount") == total
    assert _sum(balances.loan_balances(t["loans"], t["repayments"], as_of, rate), "repaid") == total
    assert _sum(balances.member_balances(t["members"], t["loans"], t["repayments"], as_of, rate),
                "repaid") == total
    rollup = reports.fines_repaid_rollup(t["repayments"], as_of)
    assert rollup.where("year IS NULL").first().total_repaid == total
    assert _sum(rollup.where("month IS NOT NULL"), "total_repaid") == total
    for grain in ("day", "month", "year"):
        assert _sum(reports.fines_repaid_by_period(t["repayments"], as_of, grain),
                    "total_repaid") == total


@pytest.mark.parametrize("dataset", DATASETS)
def test_fined_minus_repaid_is_outstanding_minus_credit(spark, data_root, dataset):
    t = _tables(spark, data_root, dataset)
    bad = (balances.member_balances(t["members"], t["loans"], t["repayments"], P.AS_OF,
                                    P.DAILY_RATE)
           .where(F.col("fined") - F.col("repaid") != F.col("outstanding") - F.col("credit")))
    assert bad.count() == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_reapplying_feeds_changes_nothing(spark, data_root, dataset):
    t = _tables(spark, data_root, dataset)
    once = changes.members_apply_changes(t["members"], t["member_changes"])
    twice = changes.members_apply_changes(once, t["member_changes"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    loans1, _ = changes.loans_apply_transactions(t["loans"], t["checkouts"], t["loan_returns"])
    loans2, _ = changes.loans_apply_transactions(loans1, t["checkouts"], t["loan_returns"])
    assert loans1.exceptAll(loans2).count() == 0 and loans2.exceptAll(loans1).count() == 0
    recorded, batch = changes.split_by_arrival(t["repayments"], P.RECORD_INSTANT)
    r1 = changes.repayments_record(recorded, batch)
    r2 = changes.repayments_record(r1, batch)
    assert r1.exceptAll(r2).count() == 0 and r2.exceptAll(r1).count() == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_results_do_not_depend_on_partitioning(spark, data_root, dataset):
    t = _tables(spark, data_root, dataset)
    a = balances.loan_balances(t["loans"], t["repayments"], P.AS_OF, P.DAILY_RATE)
    b = balances.loan_balances(t["loans"].repartition(7).sortWithinPartitions(F.rand(1)),
                               t["repayments"].repartition(3), P.AS_OF, P.DAILY_RATE)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert Decimal(0) <= _sum(a, "outstanding")
