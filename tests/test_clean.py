"""Cleaning the loan history: repeats, conflicts, and what the shuffle carries."""

from datetime import date

from lendwise.operators import clean as clean_ops
from lendwise.operators.changes import loans_apply_transactions
from lendwise.operators.clean import canonical_loans, loans_clean
from lendwise.operators.integrity import _duplicates
from lendwise.schemas import CHECKOUTS, LOAN_RETURNS, LOANS

DAY, LATER = date(2024, 1, 1), date(2024, 1, 9)


def test_repeats_collapse_and_conflicts_are_set_aside(spark):
    same, open_loan = (1, 10, 100, DAY, LATER, None), (4, None, None, DAY, None, None)
    versions = [(2, 10, 100, DAY, LATER, None), (2, 10, 100, DAY, LATER, LATER)]
    rows = [same, same, open_loan, *versions, versions[0], (3, 11, 100, DAY, None, DAY)]
    clean, quarantine = loans_clean(spark.createDataFrame(rows, LOANS))
    assert sorted(map(tuple, clean.collect())) == [same, rows[-1], open_loan]
    assert sorted(map(tuple, quarantine.collect()), key=str) == sorted(versions, key=str)


def test_loans_are_shuffled_as_they_are(spark):
    """Aggregating before the shuffle would hold a file's loans in memory."""
    loans = spark.range(9).selectExpr(
        "id AS loan_id", "id AS member_id", "id AS item_id", "current_date() AS loaned_on",
        "current_date() AS due_on", "current_date() AS returned_on")
    plan = canonical_loans(loans)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Aggregate") < plan.index("Exchange")
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_large_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    """Otherwise the memory of a task grows with the loans."""
    rows = [(i, 10, 100, DAY, LATER, None) for i in range(200)]
    loans = spark.createDataFrame(rows + rows[:9], LOANS)
    monkeypatch.setattr(clean_ops, "TASK_ROWS", 10)
    cleaned = canonical_loans(loans)
    assert cleaned.rdd.getNumPartitions() == 21
    assert sorted(map(tuple, cleaned.collect())) == rows


def test_repeated_keys_are_sought_in_more_tasks(spark, monkeypatch):
    loans = spark.createDataFrame([(i % 190, 10, 100, DAY, LATER, None) for i in range(200)], LOANS)
    monkeypatch.setattr(clean_ops, "TASK_ROWS", 10)
    found = _duplicates(loans, "loans", "loan_id")
    assert found.rdd.getNumPartitions() == 20
    assert sorted(r.row_key for r in found.collect()) == list(range(10))


def test_applying_transactions_shuffles_the_history_once(spark):
    loans = spark.createDataFrame([(1, 10, 100, DAY, LATER, None), (1, 10, 100, DAY, LATER, LATER)], LOANS)
    checkouts = spark.createDataFrame([(1, 11, 101, DAY, LATER), (2, 11, 101, DAY, LATER), (2, 11, 101, DAY, LATER)],
                                      CHECKOUTS)
    scans = spark.createDataFrame([(1, LATER), (2, LATER), (2, DAY)], LOAN_RETURNS)
    applied, _ = loans_apply_transactions(loans, checkouts, scans)
    plan = applied._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # loans with checkouts, and scans
    assert sorted(map(tuple, applied.collect())) == [(1, 10, 100, DAY, LATER, LATER), (2, 11, 101, DAY, LATER, DAY)]
