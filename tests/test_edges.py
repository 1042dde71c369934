"""Tables stored as folders, payments on the edge of lateness, refunds and exact thresholds."""

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from lendwise import schemas
from lendwise.operators.balances import borrowing_blocks, fines_aging, member_debt_top_k
from lendwise.operators.estimates import approx_top_items
from lendwise.plans import streams
from lendwise.plans.reference_sql import reference_sql
from lendwise.sources.tables import table_path
from lendwise.streaming import repayments
from lendwise.streaming.sources import read_table_stream
from tests.compare import LENDING_TABLES, assert_same
from tests.hand import AS_OF, RATE, d, frames, ts


@pytest.fixture(scope="module")
def folder_tables(data_root, tmp_path_factory):
    """The smallest tables, each as a folder of three part files."""
    root = tmp_path_factory.mktemp("folders")
    for name in LENDING_TABLES:
        table = pq.read_table(table_path(f"{data_root}/sf0.001", name))
        os.makedirs(table_path(str(root), name))
        step = table.num_rows // 3 + 1
        for i in range(3):
            pq.write_table(table.slice(i * step, step), f"{table_path(str(root), name)}/part-{i}.parquet")
    return str(root)


@pytest.mark.parametrize("job", ["repayment_monitor_stream", "repayment_stream_ingest", "live_total_repaid_stream",
                                 "member_changes_stream_apply", "circulation_stream_apply"])
def test_streams_read_tables_stored_as_folders(spark, data_root, folder_tables, job):
    assert_same(getattr(streams, job)(spark, folder_tables), f"{data_root}/sf0.001", reference_sql()[job])


def test_monitor_counts_payments_exactly_as_late_as_allowed(spark, scratch):
    _, _, loans, _ = frames(spark)
    feed = f"{scratch}/feed"
    for i, days in enumerate((["2024-04-10"], ["2024-04-03", "2024-04-02"])):
        rows = [(10 * i + j, 101, d(day), Decimal("1.00"), ts("2024-04-10T10:00:00")) for j, day in enumerate(days)]
        spark.createDataFrame(rows, schemas.REPAYMENTS).coalesce(1).write.mode("append").parquet(feed)
        repayments.run_repayment_monitor(read_table_stream(spark, feed, "repayments", file_glob="part-*.parquet"),
                                         loans, 7, f"{scratch}/checkpoint", f"{scratch}/monitor")
    assert {r.paid_on for r in repayments.read_monitor(spark, f"{scratch}/monitor").collect()} == \
        {d("2024-04-10"), d("2024-04-03")}


def test_refunds_without_a_fine_are_no_debt(spark):
    members, _, loans, paid = frames(spark)
    # Money returned on an unknown loan, and on one that came back in time.
    refunds = spark.createDataFrame([(90, 999, d("2024-03-01"), Decimal("-50.00"), ts("2024-03-01T10:00:00")),
                                     (91, 100, d("2024-03-01"), Decimal("-5.00"), ts("2024-03-01T10:00:00"))],
                                    schemas.REPAYMENTS)
    aging = fines_aging(loans, paid.union(refunds), AS_OF, RATE).collect()
    assert sorted(map(tuple, aging)) == sorted(map(tuple, fines_aging(loans, paid, AS_OF, RATE).collect()))
    top = member_debt_top_k(members, loans, paid.union(refunds), AS_OF, RATE, 1).collect()
    assert [r.member_id for r in top] == [1]


def test_threshold_zero_lists_members_without_loans(spark):
    members, _, loans, paid = frames(spark)
    got = borrowing_blocks(members, loans, paid, AS_OF, RATE, 0).collect()
    assert {(r.member_id, r.outstanding, r.overdue_loans) for r in got} == {(1, 0, 0), (3, 0, 0)}


def test_items_exactly_at_the_share_are_listed(spark):
    day = d("2024-01-01")
    loans = spark.createDataFrame([(i, 1, 5 if i < 7 else 100 + i, day, day, None) for i in range(100)], schemas.LOANS)
    assert [tuple(r) for r in approx_top_items(loans, AS_OF, 0.07).collect()] == [(5, 7)]
