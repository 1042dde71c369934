"""Recording repayments batch by batch: files stay, reused ids are set aside."""

import os
from decimal import Decimal

from lendwise import schemas
from lendwise.sources import ingest
from tests.hand import LOANS, d, ts


def _payment(repayment_id, amount, day="2024-03-25"):
    return (repayment_id, 102, d(day), Decimal(amount), ts(f"{day}T09:00:00"))


def _files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names
            if name.startswith("part-")}


def test_later_batches_are_appended(spark, scratch):
    # Made-up payments: the second batch repeats 1, changes 2 and brings 3.
    table = f"{scratch}/recorded"
    ingest.record_repayments(
        spark.createDataFrame([_payment(1, "1.00"), _payment(2, "2.00")], schemas.REPAYMENTS), table)
    before = _files(table)
    batch = spark.createDataFrame([_payment(1, "1.00"), _payment(2, "9.00"), _payment(3, "3.00")],
                                  schemas.REPAYMENTS)
    for _ in range(2):
        got = ingest.record_repayments(batch, table)
        assert sorted((r.repayment_id, r.amount) for r in got.collect()) == [
            (1, Decimal("1.00")), (2, Decimal("2.00")), (3, Decimal("3.00"))]
    assert before <= _files(table)


def test_reused_id_of_a_later_batch_is_quarantined(spark, scratch):
    loans = spark.createDataFrame(LOANS, schemas.LOANS)
    first = spark.createDataFrame([_payment(1, "1.00"), _payment(2, "2.00")], schemas.REPAYMENTS)
    second = spark.createDataFrame([_payment(2, "9.00"), _payment(3, "3.00")], schemas.REPAYMENTS)
    paths = f"{scratch}/recorded", f"{scratch}/quarantine"
    for batch in (first, second, second, first):
        got = ingest.ingest_repayment_batch(batch, loans, *paths)
    assert sorted((r.repayment_id, r.amount) for r in got.collect()) == [
        (1, Decimal("1.00")), (2, Decimal("2.00")), (3, Decimal("3.00"))]
    aside = spark.read.parquet(paths[1]).collect()
    assert [(r.repayment_id, r.amount, r.reason) for r in aside] == [(2, Decimal("9.00"), "conflicting_id")]


def test_payments_without_a_loan_or_date_come_again(spark, scratch):
    # Made-up payments with nulls: 1 has no date, 2 no loan, 3 no date and a bad amount.
    loans = spark.createDataFrame(LOANS, schemas.LOANS)
    at = ts("2024-03-25T09:00:00")
    batch = spark.createDataFrame([(1, 102, None, Decimal("1.00"), at), (2, None, d("2024-03-25"), Decimal("1.00"), at),
                                   (3, 102, None, Decimal("-1.00"), at)], schemas.REPAYMENTS)
    for _ in range(2):
        got = ingest.ingest_repayment_batch(batch, loans, f"{scratch}/recorded", f"{scratch}/quarantine")
        assert [r.repayment_id for r in got.collect()] == [1]
        aside = spark.read.parquet(f"{scratch}/quarantine").collect()
        assert sorted((r.repayment_id, r.reason) for r in aside) == [(2, "unknown_loan"), (3, "non_positive_amount")]


def test_small_batch_reads_its_own_folders(spark, scratch):
    many = spark.createDataFrame([_payment(i, "1.00") for i in range(500)], schemas.REPAYMENTS)
    ingest.record_repayments(many, f"{scratch}/recorded")
    few = many.where("repayment_id = 7")
    files = {f.split("bucket=")[1].split("/")[0] for f in ingest._stored(few, f"{scratch}/recorded").inputFiles()}
    read = ingest._stored(few, f"{scratch}/recorded").select("bucket").distinct().count()
    assert len(files) > 60 and read == 1
    assert ingest.record_repayments(few, f"{scratch}/recorded").count() == 500
