"""Hand-computed results on a small data set with the boundary cases."""

from decimal import Decimal

from lendwise import schemas
from lendwise.operators import balances, circulation, reports
from lendwise.plans import closing
from lendwise.sources import snapshots
from tests.hand import AS_OF, RATE, d, frames, ts


def test_balances_and_totals(spark):
    members, _, loans, repayments = frames(spark)
    per_loan = {r.loan_id: (r.fined, r.repaid, r.outstanding, r.credit, r.settlement)
                for r in balances.loan_balances(loans, repayments, AS_OF, RATE).collect()}
    assert per_loan[101][4] == "paid"
    assert per_loan[102] == (Decimal("2.50"), Decimal("0.75"), Decimal("1.75"), Decimal("0"),
                             "partial")
    assert per_loan[104][4] == "unpaid"
    assert per_loan[105][3] == Decimal("0.50") and per_loan[105][4] == "overpaid"
    per_member = {r.member_id: (r.fined, r.repaid, r.outstanding, r.credit)
                  for r in balances.member_balances(members, loans, repayments, AS_OF, RATE).collect()}
    assert per_member[1] == (Decimal("1.50"), Decimal("1.50"), Decimal("0"), Decimal("0"))
    assert per_member[2] == (Decimal("4.00"), Decimal("1.75"), Decimal("2.75"), Decimal("0.50"))
    assert per_member[3] == per_member[4] == (0, 0, 0, 0)
    total = reports.total_fines_repaid(repayments, AS_OF).first()
    assert (total.repayment_count, total.total_repaid) == (4, Decimal("3.25"))
    by_month = {r.period_start.month: r.total_repaid
                for r in reports.fines_repaid_by_period(repayments, AS_OF, "month").collect()}
    assert by_month == {1: Decimal("1.00"), 3: Decimal("2.25")}


def test_empty_repayments_give_a_zero_total(spark):
    _, _, _, repayments = frames(spark)
    empty = repayments.limit(0)
    total = reports.total_fines_repaid(empty, AS_OF).collect()
    assert [(r.repayment_count, r.total_repaid) for r in total] == [(0, Decimal("0"))]
    rollup = reports.fines_repaid_rollup(empty, AS_OF).collect()
    assert [(r.year, r.month, r.repayment_count) for r in rollup] == [(None, None, 0)]


def test_running_ledger_tie_on_same_day(spark):
    _, _, loans, repayments = frames(spark)
    got = {r.repayment_id: r.repaid_to_date
           for r in reports.repayment_ledger(loans, repayments, AS_OF).collect()}
    assert got[1] == Decimal("1.00") and got[2] == Decimal("1.50")


def test_running_ledger_many_instalments_of_one_loan(spark):
    """A loan paid in many instalments over several days, some on the same day."""
    _, _, loans, _ = frames(spark)
    days = ["2024-02-27", "2024-03-01", "2024-03-01", "2024-03-01", "2024-03-05", "2024-03-31",
            "2024-04-01"]
    rows = [(50 + i, 101, d(day), Decimal("0.10") * (i + 1), ts(f"{day}T08:00:00"))
            for i, day in enumerate(days)]
    rows.append((70, 105, d("2024-01-25"), Decimal("1.00"), ts("2024-01-25T09:00:00")))
    repayments = spark.createDataFrame(rows, schemas.REPAYMENTS)
    got = sorted((r.loan_id, r.paid_on, r.repayment_id, r.repaid_to_date)
                 for r in reports.repayment_ledger(loans, repayments, AS_OF).collect())
    total, want = Decimal("0"), []
    for i, day in enumerate(days[:-1]):  # the last instalment is after the reporting date
        total += Decimal("0.10") * (i + 1)
        want.append((101, d(day), 50 + i, total))
    want.append((105, d("2024-01-25"), 70, Decimal("1.00")))
    assert got == sorted(want)


def test_loan_sequence_and_peaks(spark):
    members, holdings, loans, _ = frames(spark)
    seq = {r.loan_id: r.loan_seq
           for r in circulation.member_loan_history(members, holdings, loans, AS_OF).collect()}
    assert seq == {100: 1, 101: 2, 103: 3, 105: 1, 102: 2, 104: 3}
    peaks = {r.member_id: (r.peak_loans, str(r.first_peak_on))
             for r in circulation.member_peak_concurrent_loans(loans, AS_OF).collect()}
    assert peaks[2] == (2, "2024-03-06")


def test_snapshot_rerun_replaces_one_date(spark, scratch):
    _, _, loans, _ = frames(spark)
    root = f"{scratch}/fines"
    closing.fines_snapshot(loans, root, "2024-02-29", RATE)
    first = closing.fines_snapshot(loans, root, AS_OF, RATE)
    assert {r.loan_id for r in first.collect()} == {101, 102, 104, 105}
    import os
    other = snapshots.date_dir(root, "2024-02-29")
    before = {f: open(os.path.join(other, f), "rb").read() for f in os.listdir(other)}
    again = closing.fines_snapshot(loans.where("loan_id = 101"), root, AS_OF, RATE)
    assert {r.loan_id for r in again.collect()} == {101}
    after = {f: open(os.path.join(other, f), "rb").read() for f in os.listdir(other)}
    assert before == after
    empty = closing.fines_snapshot(loans.limit(0), root, AS_OF, RATE)
    assert empty.count() == 0
    assert snapshots.read_fines(spark, root, ["2024-02-29"]).count() == len(
        [r for r in closing.fines_snapshot(loans, f"{scratch}/check", "2024-02-29", RATE).collect()])


def test_backfill_resumes_without_redoing_dates(spark, scratch):
    _, _, loans, _ = frames(spark)
    root = f"{scratch}/backfill"
    closing.fines_snapshot_backfill(loans, root, "2024-01-01", "2024-02-01", RATE)
    done_jan = snapshots.date_dir(root, "2024-01-31")
    import os
    stamp = {f: os.path.getmtime(os.path.join(done_jan, f)) for f in os.listdir(done_jan)}
    full = closing.fines_snapshot_backfill(loans, root, "2024-01-01", "2024-04-01", RATE)
    assert {f: os.path.getmtime(os.path.join(done_jan, f)) for f in os.listdir(done_jan)} == stamp
    rows = full.collect()
    assert len(rows) == len({(r.as_of, r.loan_id) for r in rows})
    by_loan = {}
    for r in sorted(rows, key=lambda r: r.as_of):
        assert r.fine_amount >= by_loan.get(r.loan_id, 0)
        by_loan[r.loan_id] = r.fine_amount


def test_backfill_redoes_a_date_whose_overwrite_did_not_commit(spark, scratch):
    import os
    _, _, loans, _ = frames(spark)
    root = f"{scratch}/backfill"
    first = sorted(tuple(r) for r in
                   closing.fines_snapshot_backfill(loans, root, "2024-01-01", "2024-03-01",
                                                   RATE).collect())
    # A rerun stopped after the old February rows were cleared: the marker
    # stays, the folder has no committed write.
    feb = snapshots.date_dir(root, "2024-02-29")
    for name in os.listdir(feb):
        os.remove(os.path.join(feb, name))
    assert not snapshots.is_done(spark, root, "2024-02-29")
    assert snapshots.is_done(spark, root, "2024-01-31")
    again = sorted(tuple(r) for r in
                   closing.fines_snapshot_backfill(loans, root, "2024-01-01", "2024-03-01",
                                                   RATE).collect())
    assert again == first
    assert snapshots.is_done(spark, root, "2024-02-29")


def test_return_scans_of_unknown_loans_are_quarantined(spark):
    from lendwise import schemas
    from lendwise.operators.changes import loans_apply_transactions
    _, _, loans, _ = frames(spark)
    checkouts = spark.createDataFrame(
        [(200, 3, 12, AS_OF, AS_OF), (200, 3, 12, AS_OF, AS_OF), (102, 4, 11, AS_OF, AS_OF)],
        schemas.CHECKOUTS)
    import datetime as dt
    returns = spark.createDataFrame(
        [(200, dt.date(2024, 4, 20)), (200, dt.date(2024, 4, 22)), (102, dt.date(2024, 4, 1)),
         (100, dt.date(2024, 5, 1)), (999, dt.date(2024, 4, 1))], schemas.LOAN_RETURNS)
    applied, quarantine = loans_apply_transactions(loans, checkouts, returns)
    rows = {(r.loan_id, r.member_id): r.returned_on for r in applied.collect()}
    assert rows[(200, 3)] == dt.date(2024, 4, 20)      # new checkout, earliest scan
    assert (102, 4) not in rows                        # id already a loan: dropped
    assert rows[(102, 2)] == dt.date(2024, 4, 1)       # open loan closed by its scan
    assert rows[(100, 1)] == dt.date(2024, 1, 22)      # already returned: kept
    assert [r.loan_id for r in quarantine.collect()] == [999]


def test_fines_written_off_levels_and_empty_total(spark):
    import datetime as dt
    members, _, loans, repayments = frames(spark)
    got = sorted((r.level, r.withdrawn_year, r.member_id, r.member_name, r.members, r.loans,
                  r.outstanding)
                 for r in balances.fines_written_off(members, loans, repayments, AS_OF, RATE,
                                                     AS_OF).collect())
    # Member 2 owes 1.75 on loan 102 and 1.00 on loan 104; loan 105 is overpaid.
    assert got == [("member", 2024, 2, "B", 1, 2, Decimal("2.75")),
                   ("total", None, None, None, 1, 2, Decimal("2.75")),
                   ("year", 2024, None, None, 1, 2, Decimal("2.75"))]
    before = balances.fines_written_off(members, loans, repayments, AS_OF, RATE,
                                        dt.date(2024, 3, 30)).collect()
    assert [(r.level, r.members, r.loans, r.outstanding) for r in before] == \
        [("total", 0, 0, Decimal("0"))]


def test_title_availability_groups_copies_by_normalized_title(spark):
    from lendwise import schemas
    _, holdings, loans, _ = frames(spark)
    got = {r.title_key: (r.copies, r.copies_out, r.copies_available)
           for r in circulation.title_availability(holdings, loans, AS_OF).collect()}
    # Item 10 is out (loan 102); item 11 is out twice (loans 103 and 104).
    assert got == {"x": (2, 1, 1), "y": (1, 1, 0)}
    odd = spark.createDataFrame(
        [(1, "  The  Hobbit ", "book"), (2, "the hobbit", "book"), (3, None, None),
         (4, "   ", "dvd"), (5, "Dune", "book")], schemas.HOLDINGS)
    none_out = loans.where("loan_id = 100")
    got = {r.title_key: (r.copies, r.copies_out)
           for r in circulation.title_availability(odd, none_out, AS_OF).collect()}
    assert got == {"the hobbit": (2, 0), None: (2, 0), "dune": (1, 0)}


def test_link_rules_do_not_fire_on_null_keys(spark):
    from lendwise.operators.integrity import integrity_violations
    members, holdings, _, _ = frames(spark)
    loans = spark.createDataFrame(
        [(300, None, 10, d("2024-01-01"), d("2024-01-22"), None),
         (301, 1, None, d("2024-01-01"), d("2024-01-22"), None),
         (302, 99, 98, d("2024-01-01"), d("2024-01-22"), None)], schemas.LOANS)
    repayments = spark.createDataFrame(
        [(7, None, d("2024-02-01"), Decimal("1.00"), ts("2024-02-01T10:00:00")),
         (8, 555, d("2024-02-01"), Decimal("1.00"), ts("2024-02-01T10:00:00"))],
        schemas.REPAYMENTS)
    got = {(r.rule, r.table_name, r.row_key) for r in
           integrity_violations(members, holdings, loans, repayments).collect()}
    assert got == {("unknown_member", "loans", 302), ("unknown_item", "loans", 302),
                   ("unknown_loan", "repayments", 8)}
