"""Default parameters of the packaged jobs.

The tables hold loans extracted at the end of 2024-12-31, so that day is
the default reporting date.  The fine rate is 0.25 per day overdue.
"""

import datetime as dt
from decimal import Decimal

AS_OF = dt.date(2024, 12, 31)
DAILY_RATE = Decimal("0.25")
#: Outstanding fines at or above this block a member from borrowing.
BLOCK_THRESHOLD = Decimal("10.00")
TOP_K = 10
#: Share of all loans an item needs to count as a most-borrowed item.
TOP_ITEM_SHARE = 0.001
REPEAT_LATE_MIN = 3
#: Fines of members withdrawn on or before this day are written off.
WRITE_OFF_CUTOFF = dt.date(2023, 12, 31)
#: Allowed lateness of the repayment stream, in days.
STREAM_LATENESS_DAYS = 7
#: Month range of the month-end fines backfill and the membership report.
FIRST_MONTH = dt.date(2024, 1, 1)
LAST_MONTH = dt.date(2024, 12, 1)
#: Day range of the daily items-out report.
FIRST_DAY = dt.date(2024, 10, 1)
LAST_DAY = dt.date(2024, 12, 31)
#: Second date of the fines comparison (the first is AS_OF minus a quarter).
DIFF_FROM = dt.date(2024, 9, 30)
#: Instant that splits recorded repayments from the new batch, and the
#: register's point in time.
RECORD_INSTANT = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
REGISTER_INSTANT = dt.datetime(2025, 2, 15, tzinfo=dt.timezone.utc)
#: Days after its return from which a settled loan no longer names its member.
ANONYMOUS_AFTER_DAYS = 365
#: Recommendations and risks are learned from what was known on this day.
LEARN_UNTIL = dt.date(2023, 12, 31)
