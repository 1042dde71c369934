"""Yearly statistics, settled accounts, merged records, past records and return risks."""
from decimal import Decimal

import duckdb
import pytest

from lendwise import schemas
from lendwise.operators import register, risk, settlement
from lendwise.plans import jobs
from lendwise.plans import params as P
from lendwise.plans.merging import merge_member_records
from tests.hand import d, ts

ENTRIES = "membership_id long, member_id long, category_id long, starts_on date"
KINDS = "category_id long, category_name string, borrowing_limit int, daily_rate decimal(18,2)"


def test_overpayments_pay_the_earliest_debts(spark):
    # Made up: member 1 is a child (0.10) until 9 January, then an adult (0.25).
    loans = spark.createDataFrame([
        (1, 1, 10, d("2023-12-01"), d("2024-01-04"), d("2024-01-11")),  # 5 days at 0.10, 2 at 0.25: 1.00
        (2, 1, 11, d("2023-12-01"), d("2024-01-20"), d("2024-01-22")),  # 0.50
        (3, 1, 12, d("2023-12-01"), d("2024-01-31"), None),             # no fine, 1.20 paid
        (4, 2, 12, d("2023-12-01"), d("2024-01-21"), None),             # no category: no fine
        (5, 1, 12, d("2023-12-01"), None, None)], schemas.LOANS)        # refunded 0.30, so it is owed
    paid = spark.createDataFrame([
        (1, 3, d("2024-01-05"), Decimal("1.20"), ts("2024-01-05T10:00:00")),
        (2, 5, d("2024-01-05"), Decimal("-0.30"), ts("2024-01-05T10:00:00")),
        (3, 4, d("2024-01-05"), Decimal("9.00"), ts("2024-01-05T10:00:00")),
        (4, 1, d("2024-02-01"), Decimal("1.00"), ts("2024-02-01T10:00:00"))], schemas.REPAYMENTS)
    entries = spark.createDataFrame([(1, 1, 7, d("2020-01-01")), (2, 1, 7, d("2024-01-10")),
                                     (3, 1, 8, d("2024-01-10"))], ENTRIES)
    kinds = spark.createDataFrame([(7, "child", 2, Decimal("0.10")), (8, "adult", 5, Decimal("0.25"))], KINDS)
    rows = settlement.member_accounts_settle(loans, paid, entries, kinds, "2024-01-31").collect()
    money = {r.loan_id: tuple(map(str, (r.fined, r.repaid, r.covered, r.owed))) for r in rows}
    assert money == {1: ("1.00", "0.00", "1.00", "0.00"), 2: ("0.50", "0.00", "0.20", "0.30"),
                     5: ("0.00", "-0.30", "0.00", "0.30")}


def test_late_changes_and_equal_records_start_no_version(spark):
    members = spark.createDataFrame([(1, "Ann", d("2020-01-01"), None), (2, None, None, None)], schemas.MEMBERS)
    days = [ts(f"2025-01-0{i}T00:00:00") for i in range(1, 6)]
    changes = spark.createDataFrame([
        (1, 1, "Ann", d("2020-01-01"), None, days[0]),     # alters nothing
        (3, 1, "ANN", d("2020-01-01"), None, days[1]),
        (2, 1, "Anne", d("2020-01-01"), None, days[2]),    # overtaken by change 3
        (4, 1, None, d("2020-01-01"), None, days[3]),
        (5, 1, "Ann", d("2020-01-01"), None, days[3]),     # arrives together with change 4
        (5, 1, "Ann", d("2020-01-01"), None, days[3]),
        (6, 3, "Cy", None, None, days[4])], schemas.MEMBER_CHANGES)
    got = register.member_register_history(members, changes)
    rows = {(r.member_id, r.member_name, str(r.valid_from)[:10], str(r.valid_to)[:10]) for r in got.collect()}
    assert rows == {(1, "Ann", "None", "2025-01-02"), (1, "ANN", "2025-01-02", "2025-01-04"),
                    (1, "Ann", "2025-01-04", "None"), (2, None, "None", "None"), (3, "Cy", "2025-01-05", "None")}


def test_history_gives_the_register_of_any_instant(spark, data_root):
    folder = f"{data_root}/sf0.001"
    at = f"TIMESTAMP '{P.REGISTER_INSTANT:%Y-%m-%d %H:%M:%S}'"
    history = jobs.member_register_history(spark, folder).where(
        f"(valid_from IS NULL OR valid_from <= {at}) AND (valid_to IS NULL OR valid_to > {at})")
    columns = schemas.MEMBER_COLUMNS
    assert sorted(map(str, history.select(*columns).collect())) == sorted(
        map(str, jobs.members_register_at(spark, folder).select(*columns).collect()))


def test_risk_without_history_is_a_half(spark):
    loans = spark.createDataFrame([(1, 1, 1, d("2024-01-01"), d("2024-01-22"), None),
                                   (2, 1, 1, d("2024-01-01"), None, None)], schemas.LOANS)
    assert [(r.loan_id, r.risk) for r in risk.late_return_risk(loans, "2024-01-10").collect()] == [(1, 0.5)]


def test_risk_foretells_later_returns(spark, data_root):
    """Its squared error is well below that of one risk for all loans."""
    folder = f"{data_root}/sf0.1"
    rows = jobs.late_return_risk(spark, folder).toPandas()
    error, plain = duckdb.sql(f"""
        WITH seen AS (SELECT r.risk, (l.returned_on IS NULL OR l.returned_on > l.due_on)::INT AS late
                      FROM rows r JOIN (SELECT DISTINCT * FROM '{folder}/loans.parquet') l USING (loan_id))
        SELECT avg((risk - late) ** 2), avg(late) * (1 - avg(late)) FROM seen""").fetchall()[0]
    assert len(rows) > 1000 and error < 0.95 * plain, (error, plain)
