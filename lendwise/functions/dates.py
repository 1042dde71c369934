"""Date and fine expressions shared by the loan, fine and balance operators.

Every expression takes the reporting date ``as_of`` as a parameter: the
library never reads the wall clock, so a report can be rerun for any past
date and give the same answer.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwise.schemas import MONEY


def as_date(value) -> dt.date:
    """Accept a date or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def rate_lit(daily_rate) -> Column:
    """The daily fine rate as an exact DECIMAL(18,2) literal."""
    return F.lit(Decimal(str(daily_rate))).cast(MONEY)


def visible_return(as_of, returned_on: str = "returned_on") -> Column:
    """returned_on if the return happened by as_of, else NULL (not yet returned)."""
    return F.when(F.col(returned_on) <= date_lit(as_of), F.col(returned_on))


def overdue_days(as_of, due_on: str = "due_on", returned_on: str = "returned_on") -> Column:
    """Whole calendar days past due_on until the return, or until as_of while out.

    Zero when due_on is unknown or the loan was back in time.  The column
    passed as ``returned_on`` must already hide returns after as_of.
    """
    end = F.coalesce(F.col(returned_on), date_lit(as_of))
    return (F.when(F.col(due_on).isNull(), F.lit(0))
            .otherwise(F.greatest(F.lit(0), F.datediff(end, F.col(due_on))))
            .cast("int"))


def fine_amount(days: Column, daily_rate) -> Column:
    """days * rate, exact in decimal and kept at two places."""
    return (days.cast("decimal(10,0)") * rate_lit(daily_rate)).cast(MONEY)


def month_start(col: Column) -> Column:
    return F.trunc(col, "month")


def month_end(col: Column) -> Column:
    return F.last_day(col)
