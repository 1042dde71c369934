"""Hand-computed cases: limits, retention, shortages, anonymized loans, repayment activity."""

from decimal import Decimal

import pytest

from lendwise.operators import membership, privacy, reports, shortages
from tests.hand import AS_OF, LOANS, RATE, d, frames


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_members_over_their_limit(spark):
    members, _, loans, _ = frames(spark)
    # Made up: member 2 holds items 10 and 11, member 1 only item 11.
    entries = spark.createDataFrame(
        [(1, 1, 7, d("2023-01-01")), (2, 2, 8, d("2023-01-01")), (3, 2, 7, d("2024-01-01")),
         (3, 2, 7, d("2024-01-01")), (4, 2, 8, d("2024-04-01"))],
        "membership_id long, member_id long, category_id long, starts_on date")
    for limit, want in ((1, [(2, "B", "child", 1, 2, 1)]), (2, []), (None, [])):
        kinds = spark.createDataFrame([(7, "child", limit), (8, "adult", 5)],
                                      "category_id long, category_name string, borrowing_limit int")
        assert _rows(membership.member_borrowing_limits(members, loans, entries, kinds, AS_OF)) == want


def test_retention_counts_loans_since_enrollment(spark):
    members, _, loans, _ = frames(spark)
    # Members 1 and 2 enrolled in 2023 and borrowed in 2024; member 3 never did.
    assert _rows(membership.member_retention_by_cohort(members, loans, AS_OF)) == [(2023, 2024, 2, 2, 1.0)]


@pytest.mark.parametrize("first,last,want", [
    # Title x has items 10 and 12, y item 11 alone: out from 5 February to 2
    # March, and again from 6 March on, twice at once from 10 March.
    ("2024-02-01", "2024-03-08", [("y", 1, 30, 2)]),
    ("2024-02-01", "2024-02-29", [("y", 1, 25, 1)]),
    ("2024-03-01", "2024-03-08", [("y", 1, 5, 1)]),
    ("2024-03-03", "2024-03-05", [])])
def test_days_without_a_copy(spark, first, last, want):
    _, holdings, loans, _ = frames(spark)
    # A loan without a date, made up for the test, keeps no copy out.
    loans = loans.union(spark.createDataFrame([(500, 1, 11, None, None, None)], loans.schema))
    assert _rows(shortages.title_shortages(holdings, loans, first, last)) == want


def test_settled_loans_forget_their_member(spark):
    _, _, loans, repayments = frames(spark)
    once = privacy.loan_history_anonymize(loans, repayments, AS_OF, 28, RATE)
    # 101 and 105 are paid in full, 100 was on time; the others came back later or not at all.
    paid = {r.loan_id for r in once.collect() if r.member_id is None}
    assert paid == {100, 101, 105}
    assert once.count() == len(set(LOANS))
    assert _rows(privacy.loan_history_anonymize(once, repayments, AS_OF, 28, RATE)) == _rows(once)
    later = privacy.loan_history_anonymize(loans, repayments, AS_OF, 29, RATE)
    assert {r.loan_id for r in later.collect() if r.member_id is None} == {100, 105}


def test_repayment_activity_of_members(spark):
    members, _, loans, repayments = frames(spark)
    got = {r.member_id: r for r in reports.member_repayment_activity(members, loans, repayments, AS_OF).collect()}
    # Member 1 paid 1.00 and 0.50 on one loan; member 2 paid 0.75, delivered twice, and 1.00.
    assert [got[m]["total_repaid"] for m in (1, 2)] == [Decimal("1.50"), Decimal("1.75")]
    assert [got[m]["repayment_count"] for m in (1, 2)] == [2, 2]
