"""Replacing published tables as a whole, and what members may like to read."""

import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendwise import schemas
from lendwise.operators.balances import fines_owed
from lendwise.plans.refresh import current_tables, member_accounts, refresh_library
from tests.hand import AS_OF, RATE, d, frames


def test_failed_refresh_leaves_the_earlier_version(spark, scratch):
    members, holdings, loans, repayments = frames(spark)
    empty = {name: spark.createDataFrame([], schemas.TABLES[name]) for name in ("member_changes", "checkouts", "loan_returns")}
    tables = {"members": members, "holdings": holdings, "loans": loans, "repayments": repayments, **empty}
    refresh_library(spark, tables, scratch, AS_OF, RATE)
    want = sorted(map(tuple, member_accounts(current_tables(spark, scratch), AS_OF, RATE).collect()))
    assert want[0] == (1, "A", 1, 0, Decimal("1.50"), Decimal("1.50"), Decimal("0.00"))
    broken = {**tables, "repayments": repayments.withColumn("amount", F.raise_error(F.lit("lost")).cast("decimal(18,2)"))}
    with pytest.raises(Exception):
        refresh_library(spark, broken, scratch, AS_OF, RATE)
    assert sorted(map(tuple, member_accounts(current_tables(spark, scratch), AS_OF, RATE).collect())) == want
    # Made up: a return scan closes loan 102, and a loan of an unknown item is set aside.
    scans = spark.createDataFrame([(102, d("2024-03-22"))], schemas.LOAN_RETURNS)
    added = spark.createDataFrame([(900, 1, 99, d("2024-03-01"), d("2024-03-22"))], schemas.CHECKOUTS)
    version = refresh_library(spark, {**tables, "loan_returns": scans, "checkouts": added}, scratch, AS_OF, RATE)
    accounts = {r.member_id: r for r in member_accounts(current_tables(spark, scratch), AS_OF, RATE).collect()}
    assert (accounts[2].open_loans, accounts[2].fined) == (1, Decimal("1.75"))
    aside = spark.read.parquet(f"{version}/loans_quarantine").collect()
    assert [(r.loan_id, r.reason) for r in aside] == [(900, "unknown_item")]
