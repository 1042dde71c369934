"""Loaders: round trips from Parquet, CSV and JSON; missing columns and bad values fail."""

import json
import os
from decimal import Decimal

import pytest

from lendwise import schemas
from lendwise.sources import loaders
from tests.hand import REPAYMENTS, frames


def _write_text(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_files_with_different_column_orders(spark, scratch):
    src = f"{scratch}/members_csv"
    # Made-up members; the second file orders columns differently and adds one.
    _write_text(src, "a.csv", "member_id,member_name,enrolled_on,withdrawn_on\n"
                              "1,  Ann  Lee ,2023-01-10,\n2,\"LEE, Bo\",2023-06-01,2024-03-31\n")
    _write_text(src, "b.csv", "extra,withdrawn_on,enrolled_on,member_name,member_id\n"
                              "x,,2024-04-05,Dee,4\n")
    got = loaders.members_load(spark, src, "csv", f"{scratch}/members_out")
    assert got.schema == schemas.MEMBERS
    rows = {r.member_id: r for r in got.collect()}
    assert rows[1].member_name == "  Ann  Lee " and rows[1].withdrawn_on is None
    assert rows[2].member_name == "LEE, Bo" and str(rows[2].withdrawn_on) == "2024-03-31"
    assert str(rows[4].enrolled_on) == "2024-04-05"


def test_json_repayments_keep_exact_amounts(spark, scratch):
    src = f"{scratch}/repay_json"
    lines = [json.dumps({"repayment_id": 1, "loan_id": 101, "paid_on": "2024-03-03",
                         "amount": "1.50", "received_at": "2024-03-03T10:00:00Z", "note": "x"}),
             json.dumps({"repayment_id": 1, "loan_id": 101, "paid_on": "2024-03-03",
                         "amount": 1.5, "received_at": "2024-03-03 10:00:00"})]
    _write_text(src, "part.json", "\n".join(lines) + "\n")
    got = loaders.repayments_load(spark, src, "json", f"{scratch}/repay_out").collect()
    assert len(got) == 2
    assert {r.amount for r in got} == {Decimal("1.50")}
    assert len({r.received_at for r in got}) == 1


def test_parquet_round_trip_keeps_rows_and_types(spark, scratch):
    _, _, loans, _ = frames(spark)
    loans.write.parquet(f"{scratch}/loans_in")
    got = loaders.loans_load(spark, f"{scratch}/loans_in", "parquet", f"{scratch}/loans_out")
    assert got.schema == schemas.LOANS
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, loans.collect()))


def test_parquet_file_without_a_column_fails(spark, scratch):
    _, _, loans, repayments = frames(spark)
    for name, rows, column in (("loans", loans, "due_on"), ("repayments", repayments, "amount")):
        rows.write.parquet(f"{scratch}/{name}")
        rows.drop(column).write.mode("append").parquet(f"{scratch}/{name}")
        with pytest.raises(loaders.LoadError, match=f"lack required columns: {column} in"):
            getattr(loaders, f"{name}_load")(spark, f"{scratch}/{name}", "parquet", f"{scratch}/out")
        assert not os.path.exists(f"{scratch}/out")


def test_files_in_a_store_that_only_spark_opens(spark, scratch):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.loads.link./in", f"file://{scratch}")
    _, holdings, _, _ = frames(spark)
    holdings.write.parquet(f"{scratch}/parquet")
    holdings.write.json(f"{scratch}/json", ignoreNullFields=False)
    holdings.write.csv(f"{scratch}/csv", header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    for fmt in loaders.FORMATS:
        got = loaders.catalog_load(spark, f"viewfs://loads/in/{fmt}", fmt, f"{scratch}/{fmt}-out")
        assert sorted(map(str, got.collect())) == sorted(map(str, holdings.collect()))


def test_missing_column_fails_and_writes_nothing(spark, scratch):
    src = f"{scratch}/holdings_csv"
    _write_text(src, "a.csv", "item_id,title,item_type\n10,X,book\n")
    _write_text(src, "b.csv", "item_id,title\n11,Y\n")
    out = f"{scratch}/holdings_out"
    with pytest.raises(loaders.LoadError, match="item_type"):
        loaders.catalog_load(spark, src, "csv", out)
    assert not os.path.exists(out)


def test_uncastable_value_fails_and_writes_nothing(spark, scratch):
    src = f"{scratch}/loans_csv"
    _write_text(src, "a.csv", "loan_id,member_id,item_id,loaned_on,due_on,returned_on\n"
                              "1,2,3,2024-01-01,2024-01-22,\n4,5,6,2024-13-45,2024-01-22,\n")
    out = f"{scratch}/loans_bad_out"
    with pytest.raises(loaders.LoadError):
        loaders.loans_load(spark, src, "csv", out)
    assert not os.path.exists(out)


HOLDINGS_HEADER = "item_id,title,item_type,shelf\n"


@pytest.mark.parametrize("fmt,text", [
    ("csv", HOLDINGS_HEADER + "10,X,book,A\n11,Y\n"),
    ("csv", HOLDINGS_HEADER + "10,X,book,A\n11,Y,book,A,B\n"),
    ("csv", HOLDINGS_HEADER + '10,"two\nlines",book,A\n'),
    ("json", '{"item_id": 10, "title": "X", "item_type": "book"}\n{"item_id": 11, "title": "Y'),
], ids=["short row", "surplus field", "line break in quotes", "truncated object"])
def test_broken_records_fail_and_write_nothing(spark, scratch, fmt, text):
    # Deliberately corrupted records, made up for the test.
    _write_text(f"{scratch}/in", f"a.{fmt}", text)
    with pytest.raises(loaders.LoadError, match="record cannot be read"):
        loaders.catalog_load(spark, f"{scratch}/in", fmt, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_csv_text_is_kept_as_it_is(spark, scratch):
    # Made-up titles: empty, missing, with quotes, a backslash and a line break.
    _write_text(f"{scratch}/in", "a.csv", HOLDINGS_HEADER + '10,"",book,\n11,,book,A\n'
                '12,"The ""Best"", vol. 1",book,A\n13,a\\b,,A\n14,"two\nlines",map,A\n')
    got = loaders.catalog_load(spark, f"{scratch}/in", "csv", f"{scratch}/out", multiLine=True)
    assert sorted(map(tuple, got.collect())) == [
        (10, "", "book"), (11, None, "book"), (12, 'The "Best", vol. 1', "book"), (13, "a\\b", None),
        (14, "two\nlines", "map")]


def test_rounding_money_is_refused(spark, scratch):
    src = f"{scratch}/repay_csv"
    _write_text(src, "a.csv", "repayment_id,loan_id,paid_on,amount,received_at\n"
                              "1,2,2024-01-01,1.234,2024-01-01T00:00:00Z\n")
    with pytest.raises(loaders.LoadError):
        loaders.repayments_load(spark, src, "csv", f"{scratch}/repay_bad_out")
