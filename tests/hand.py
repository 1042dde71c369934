"""A small hand-built lending data set with known answers.

Reporting date 2024-03-31, fine rate 0.25 per day.  Names and amounts are
made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from lendwise import schemas

AS_OF = dt.date(2024, 3, 31)
RATE = Decimal("0.25")


def d(s):
    return dt.date.fromisoformat(s) if s else None


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


MEMBERS = [
    (1, "A", d("2023-01-10"), None),
    (2, "B", d("2023-06-01"), d("2024-03-31")),
    (3, "C", d("2024-03-31"), None),
    (4, "D", d("2024-04-05"), None),
]
HOLDINGS = [(10, "X", "book"), (11, "Y", " Book"), (12, "X", "journal")]
LOANS = [
    (100, 1, 10, d("2024-01-01"), d("2024-01-22"), d("2024-01-22")),  # on time
    (101, 1, 11, d("2024-02-05"), d("2024-02-26"), d("2024-03-03")),  # 6 days, leap year
    (102, 2, 10, d("2024-02-29"), d("2024-03-21"), None),              # still out, 10 days
    (103, 1, 11, d("2024-03-10"), d("2024-03-31"), None),              # due on as_of
    (104, 2, 11, d("2024-03-06"), d("2024-03-27"), d("2024-04-10")),  # returned after as_of
    (105, 2, 11, d("2024-01-02"), d("2024-01-23"), d("2024-01-25")),  # 2 days, overpaid
    (106, 1, 10, d("2024-04-02"), d("2024-04-23"), None),              # after as_of
    (106, 1, 10, d("2024-04-02"), d("2024-04-23"), None),              # exact repeat
]
REPAYMENTS = [
    (1, 101, d("2024-03-03"), Decimal("1.00"), ts("2024-03-03T10:00:00")),
    (2, 101, d("2024-03-03"), Decimal("0.50"), ts("2024-03-03T11:00:00")),
    (3, 102, d("2024-03-25"), Decimal("0.75"), ts("2024-03-25T09:00:00")),
    (3, 102, d("2024-03-25"), Decimal("0.75"), ts("2024-03-27T09:00:00")),  # redelivery
    (4, 105, d("2024-01-25"), Decimal("1.00"), ts("2024-01-25T12:00:00")),
    (5, 104, d("2024-04-10"), Decimal("3.50"), ts("2024-04-10T12:00:00")),
]


def frames(spark):
    return (spark.createDataFrame(MEMBERS, schemas.MEMBERS),
            spark.createDataFrame(HOLDINGS, schemas.HOLDINGS),
            spark.createDataFrame(LOANS, schemas.LOANS),
            spark.createDataFrame(REPAYMENTS, schemas.REPAYMENTS))
