"""Streams split into several micro-batches, stopped and restarted from the checkpoint."""

import os
import re
from decimal import Decimal as D

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lendwise import schemas
from lendwise.operators import clean
from lendwise.plans.reference_sql import reference_sql
from lendwise.sources.tables import read_table, table_path
from lendwise.streaming import registers, repayments
from lendwise.streaming.sources import read_table_stream
from lendwise.streaming.tables import StreamTable
from tests.compare import assert_same, normalized
from tests.hand import AS_OF, LOANS, d, ts

SQL = reference_sql()


def _split(tables_dir, name, order_col, parts, dest):
    """Write the table as ``parts`` files in arrival order, oldest file first."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    table = con.sql(f"SELECT * FROM read_parquet('{table_path(tables_dir, name)}') "
                    f"ORDER BY {order_col}").to_arrow_table()
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        files.append(path)
    return files


def _stream(spark, folder, name):
    return read_table_stream(spark, folder, name, max_files_per_trigger=1, file_glob="part-*.parquet")


def _stage(files, dest, upto):
    os.makedirs(dest, exist_ok=True)
    for path in files[:upto]:
        target = os.path.join(dest, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)
            st = os.stat(path)
            os.utime(target, (st.st_mtime, st.st_mtime))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_ingest_and_live_total_survive_restart(spark, data_root, scratch, dataset):
    src = f"{data_root}/{dataset}"
    files = _split(src, "repayments", "received_at", 5, f"{scratch}/parts")
    feed = f"{scratch}/feed"
    for upto in (2, 5):  # stop after two files, restart with all five
        _stage(files, feed, upto)
        repayments.run_repayment_ingest(_stream(spark, feed, "repayments"),
                                        f"{scratch}/ingest-cp", f"{scratch}/ingest")
        repayments.run_live_total(_stream(spark, feed, "repayments"),
                                  f"{scratch}/total-cp", f"{scratch}/total")
    # Running again with no new input adds nothing.
    repayments.run_repayment_ingest(_stream(spark, feed, "repayments"),
                                    f"{scratch}/ingest-cp", f"{scratch}/ingest")
    assert_same(repayments.read_recorded(spark, f"{scratch}/ingest"), src,
                SQL["repayment_stream_ingest"])
    assert_same(repayments.read_live_total(spark, f"{scratch}/total"), src,
                SQL["live_total_repaid_stream"])


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_member_changes_survive_restart(spark, data_root, scratch, dataset):
    src = f"{data_root}/{dataset}"
    files = _split(src, "member_changes", "changed_at", 9, f"{scratch}/parts")
    feed = f"{scratch}/feed"
    for upto in (1, 9):
        _stage(files, feed, upto)
        registers.run_member_changes(read_table(spark, src, "members"), _stream(spark, feed, "member_changes"),
                                     f"{scratch}/cp", f"{scratch}/register")
    assert_same(registers.current_register(spark, f"{scratch}/register"), src, SQL["members_apply_changes"])


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_circulation_scans_before_checkouts(spark, data_root, scratch, dataset):
    src = f"{data_root}/{dataset}"
    co = _split(src, "checkouts", "loaned_on", 3, f"{scratch}/co-parts")
    rt = _split(src, "loan_returns", "returned_on DESC", 3, f"{scratch}/rt-parts")
    # All return scans arrive first, the latest ones leading, then the checkouts in two runs.
    _stage(rt, f"{scratch}/rt", 3)
    for upto in (0, 1, 3):
        _stage(co, f"{scratch}/co", upto)
        registers.run_circulation(read_table(spark, src, "loans"), _stream(spark, f"{scratch}/co", "checkouts"),
                                  _stream(spark, f"{scratch}/rt", "loan_returns"), f"{scratch}/cp", f"{scratch}/loans")
    assert_same(registers.current_loans(spark, f"{scratch}/loans"), src, SQL["circulation_stream_apply"])


def test_runs_hold_every_batch_once(spark, scratch):
    schema = StructType([StructField("key", LongType()), StructField("total", LongType())])
    table = StreamTable(f"{scratch}/t", schema, lambda r: r.groupBy("key").agg(F.sum("total").alias("total")), 2)
    rows = lambda n: spark.createDataFrame([(n % 3, 10 ** n), (7, 1)], schema)
    table.start(rows(0))
    table.start(rows(5))  # a restart keeps the table that was there
    want = {0: 1, 7: 1}
    for n in range(9):
        for _ in range(1 + n % 2):  # every other batch is replayed
            table.upsert(rows(n + 1), n)
        want[(n + 1) % 3] = want.get((n + 1) % 3, 0) + 10 ** (n + 1)
        want[7] += 1
        assert {r.key: r.total for r in table.read(spark).collect()} == want
    assert table.runs(spark) == [(0, 8), (9, 9)]


def test_redelivered_and_conflicting_payments(spark, scratch):
    # Made-up payments: 1 has no date and comes twice, 2 comes with another amount in a later
    # batch and again after that, 3 with two amounts at once, 4 earlier than it was first received.
    pay = lambda i, amount, hour, day="2024-03-03": (i, 101, day and d(day), D(amount), ts(f"2024-03-04T{hour}:00:00"))
    batches = [[pay(1, "1.00", "01", None), pay(2, "2.00", "01"), pay(4, "4.00", "09")],
               [pay(1, "1.00", "02", None), pay(2, "2.50", "02"), pay(3, "3.00", "02"), pay(3, "3.50", "02")],
               [pay(2, "2.50", "03"), pay(2, "2.75", "03"), pay(4, "4.00", "03"), pay(3, "3.00", "03")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.REPAYMENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        stream = spark.readStream.schema(schemas.REPAYMENTS).parquet(f"{scratch}/feed")
        repayments.run_live_total(stream, f"{scratch}/total-cp", f"{scratch}/total")
        repayments.run_repayment_ingest(stream, f"{scratch}/cp", f"{scratch}/recorded")
        total = repayments.read_live_total(spark, f"{scratch}/total").first()
        assert tuple(total) == [(3, D("7.00")), (2, D("5.00")), (2, D("5.00"))][i]
    got = {(r.repayment_id, r.amount, r.received_at.hour) for r in
           repayments.read_recorded(spark, f"{scratch}/recorded").collect()}
    assert got == {(1, D("1.00"), 1), (2, D("2.00"), 1), (2, D("2.50"), 2), (2, D("2.75"), 3),
                   (3, D("3.00"), 2), (3, D("3.50"), 2), (4, D("4.00"), 3)}


def test_monitor_watermark_and_redelivery(spark, scratch):
    # Made-up repayments for the test: four payments on time, then a second
    # run with a redelivery, an out-of-order but on-time payment and a late one.
    loans = spark.createDataFrame(LOANS, schemas.LOANS)
    first = [(1, 101, d("2024-03-03"), D("1.00"), ts("2024-03-03T10:00:00")),
             (2, 101, d("2024-03-03"), D("0.50"), ts("2024-03-03T11:00:00")),
             (3, 102, d("2024-03-25"), D("0.75"), ts("2024-03-25T09:00:00")),
             (4, 105, d("2024-01-25"), D("1.00"), ts("2024-01-25T12:00:00")),
             (5, 104, d("2024-04-10"), D("3.50"), ts("2024-04-10T12:00:00"))]
    second = [(5, 104, d("2024-04-10"), D("3.50"), ts("2024-04-11T12:00:00")),
              (6, 102, d("2024-04-09"), D("0.25"), ts("2024-04-12T12:00:00")),
              (7, 102, d("2024-03-26"), D("0.25"), ts("2024-04-12T13:00:00"))]
    feed = f"{scratch}/feed"
    for i, rows in enumerate((first + first, second)):
        spark.createDataFrame(rows, schemas.REPAYMENTS).coalesce(1).write.parquet(f"{scratch}/b{i}")
        part = [f for f in os.listdir(f"{scratch}/b{i}") if f.endswith(".parquet")][0]
        os.makedirs(feed, exist_ok=True)
        os.link(f"{scratch}/b{i}/{part}", f"{feed}/part-{i:03d}.parquet")
        os.utime(f"{feed}/part-{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))
        stream = read_table_stream(spark, feed, "repayments", max_files_per_trigger=1,
                                   file_glob="part-*.parquet")
        repayments.run_repayment_monitor(stream, loans, 7, f"{scratch}/cp", f"{scratch}/table")
    got = normalized([tuple(r) for r in repayments.read_monitor(spark, f"{scratch}/table").collect()])
    want = normalized([(1, d("2024-03-03"), 2, D("1.50")), (2, d("2024-03-25"), 1, D("0.75")),
                       (2, d("2024-01-25"), 1, D("1.00")), (2, d("2024-04-10"), 1, D("3.50")),
                       (2, d("2024-04-09"), 1, D("0.25"))])
    assert got == want
    assert AS_OF  # the hand data set's reporting date plays no part in the stream


def test_monitor_deals_large_loan_tables_to_more_tasks(spark, monkeypatch):
    """Otherwise the memory of a micro-batch's tasks grows with the loans."""
    monkeypatch.setattr(clean, "TASK_ROWS", 10)
    loans = spark.range(205).selectExpr("id AS loan_id", "id % 7 AS member_id")
    day = d("2024-01-01")
    paid = spark.createDataFrame([(i, i, day, D("1.00"), None) for i in range(14)], schemas.REPAYMENTS)
    totals = repayments.repayment_monitor(paid, loans, 7)
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(loan_id#\d+L, 21\)", plan)
    assert {tuple(r) for r in totals.collect()} == {(m, day, 2, D("2.00")) for m in range(7)}
