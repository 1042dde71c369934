"""Day-split orderings against a brute-force Python version.

The rows include one group holding most of the rows, many rows on one day,
null groups, null values and groups with a single row.
"""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType

from lendwise import schemas
from lendwise.operators.circulation import late_return_streaks

SCHEMA = StructType([
    StructField("g", LongType()), StructField("day", DateType()),
    StructField("k", LongType()), StructField("v", DecimalType(18, 2)),
])


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    base = dt.date(2024, 1, 1)
    rows = []
    for k in range(n):
        g = 1 if rnd.random() < 0.6 else rnd.choice([2, 3, 4, None])
        day = base + dt.timedelta(days=rnd.choice([0, 0, 0, 1, 2, 5, 30]))
        v = None if rnd.random() < 0.05 else Decimal(rnd.randint(-500, 500)) / 100
        rows.append((g, day, k, v))
    rows.append((9, base, 10_000, Decimal("1.00")))
    return rows


def _ordered(rows):
    by_group = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    return {g: sorted(rs, key=lambda r: (r[1], r[2])) for g, rs in by_group.items()}


def test_longest_late_runs_match_brute_force(spark):
    # Made-up loans: many on one day, returned late, in time or not at all.
    rng, rows = random.Random(5), []
    for loan_id in range(1500):
        due = dt.date(2024, 1, 10)
        back = rng.choice([due, due + dt.timedelta(1), due + dt.timedelta(2), due + dt.timedelta(3), None])
        rows.append((loan_id, rng.randrange(40) if loan_id % 3 else 0, 1, dt.date(2024, 1, rng.randrange(1, 5)),
                     rng.choice([due, due, due, None]), back))
    want = {}
    for member in {r[1] for r in rows}:
        run, best = [], []
        for loan_id, _, _, _, due, back in sorted((r for r in rows if r[1] == member and r[5]), key=lambda r: (r[3], r[0])):
            run = [*run, loan_id] if due and back > due else []
            best = run if len(run) > len(best) else best
        if best:
            want[member] = (len(best), best[0])
    got = late_return_streaks(spark.createDataFrame(rows, schemas.LOANS).repartition(5), dt.date(2024, 12, 31)).collect()
    assert {r.member_id: (r.longest_streak, r.streak_start_loan_id) for r in got} == want
