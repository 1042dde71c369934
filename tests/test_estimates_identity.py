"""Estimates checked against their error bounds, identity matching against brute force."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest
from lendwise.plans import jobs
from lendwise.plans import params as P
from tests.compare import duckdb_rows

DATASETS = ["sf0.001", "odd"]

CANON = """
WITH canon AS (
    SELECT loan_id, any_value(member_id) AS member_id, any_value(item_id) AS item_id,
           any_value(loaned_on) AS loaned_on, any_value(due_on) AS due_on,
           any_value(returned_on) AS returned_on
    FROM (SELECT DISTINCT * FROM loans) GROUP BY loan_id HAVING count(*) = 1)
"""


def _within_rank_bound(values, q, v):
    values = sorted(values)
    n = len(values)
    at_most = bisect.bisect_right(values, v)
    below = bisect.bisect_left(values, v)
    return v in values and at_most >= (q - 0.01) * n and below <= (q + 0.01) * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_loan_duration_quantiles_within_bound(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    got = jobs.loan_duration_quantiles(spark, d).collect()
    rows = duckdb_rows(d, CANON + f"""
        SELECT CASE WHEN h.item_id IS NULL THEN 'unknown_item'
                    WHEN coalesce(lower(trim(h.item_type)), '') = '' THEN 'unknown'
                    ELSE lower(trim(h.item_type)) END, date_diff('day', c.loaned_on, c.returned_on)
        FROM canon c LEFT JOIN holdings h ON h.item_id = c.item_id
        WHERE c.returned_on <= DATE '{P.AS_OF}' AND c.returned_on >= c.loaned_on""")
    by_type = defaultdict(list)
    for t, v in rows:
        by_type[t].append(v)
    assert {r.item_type for r in got} == set(by_type)
    for r in got:
        vals = by_type[r.item_type]
        assert r.loans == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank_bound(vals, q, v), (r.item_type, q, v)


@pytest.mark.parametrize("dataset", DATASETS)
def test_overdue_days_quantiles_within_bound(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    got = jobs.overdue_days_quantiles(spark, d).collect()
    rows = duckdb_rows(d, CANON + f"""
        SELECT date_trunc('month', due_on)::DATE, days FROM (
            SELECT due_on, CASE WHEN due_on IS NULL THEN 0 ELSE greatest(0, date_diff('day', due_on,
                   coalesce(CASE WHEN returned_on <= DATE '{P.AS_OF}' THEN returned_on END,
                            DATE '{P.AS_OF}'))) END AS days
            FROM canon WHERE loaned_on <= DATE '{P.AS_OF}') WHERE days > 0""")
    by_month = defaultdict(list)
    for m, v in rows:
        by_month[m].append(v)
    assert {r.due_month for r in got} == set(by_month)
    for r in got:
        vals = by_month[r.due_month]
        assert r.late_loans == len(vals)
        assert _within_rank_bound(vals, 0.5, r.p50) and _within_rank_bound(vals, 0.9, r.p90)


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_borrowers_within_five_percent(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    got = {r.month_start: r for r in jobs.approx_distinct_borrowers_by_month(spark, d).collect()}
    exact = duckdb_rows(d, """
        SELECT date_trunc('month', loaned_on)::DATE, count(*), count(DISTINCT member_id) FROM (
            SELECT DISTINCT loan_id, member_id, item_id, loaned_on, due_on, returned_on FROM loans
            UNION
            SELECT loan_id, member_id, item_id, loaned_on, due_on, NULL FROM checkouts) GROUP BY 1""")
    assert set(got) == {m for m, _, _ in exact}
    misses = 0
    for m, n, distinct in exact:
        assert got[m].loans == n
        assert got[m].borrowers > 0
        misses += abs(got[m].borrowers - distinct) > 0.05 * distinct
    assert misses <= 0.05 * len(exact)
