"""Fixed schemas of the lending tables and change feeds."""

from pyspark.sql.types import (DateType, DecimalType, LongType, StringType, StructField,
                               StructType, TimestampType, IntegerType)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MEMBERS = _schema(("member_id", LongType()), ("member_name", StringType()),
                  ("enrolled_on", DateType()), ("withdrawn_on", DateType()))
HOLDINGS = _schema(("item_id", LongType()), ("title", StringType()),
                   ("item_type", StringType()))
LOANS = _schema(("loan_id", LongType()), ("member_id", LongType()), ("item_id", LongType()),
                ("loaned_on", DateType()), ("due_on", DateType()), ("returned_on", DateType()))
REPAYMENTS = _schema(("repayment_id", LongType()), ("loan_id", LongType()),
                     ("paid_on", DateType()), ("amount", MONEY),
                     ("received_at", TimestampType()))
MEMBER_CHANGES = _schema(("change_seq", LongType()), ("member_id", LongType()),
                         ("member_name", StringType()), ("enrolled_on", DateType()),
                         ("withdrawn_on", DateType()), ("changed_at", TimestampType()))
CHECKOUTS = _schema(("loan_id", LongType()), ("member_id", LongType()), ("item_id", LongType()),
                    ("loaned_on", DateType()), ("due_on", DateType()))
LOAN_RETURNS = _schema(("loan_id", LongType()), ("returned_on", DateType()))
FINES = _schema(("as_of", DateType()), ("loan_id", LongType()), ("member_id", LongType()),
                ("overdue_days", IntegerType()), ("fine_amount", MONEY))

TABLES = {
    "members": MEMBERS,
    "holdings": HOLDINGS,
    "loans": LOANS,
    "repayments": REPAYMENTS,
    "member_changes": MEMBER_CHANGES,
    "checkouts": CHECKOUTS,
    "loan_returns": LOAN_RETURNS,
}

LOAN_COLUMNS = [f.name for f in LOANS.fields]
MEMBER_COLUMNS = [f.name for f in MEMBERS.fields]
REPAYMENT_COLUMNS = [f.name for f in REPAYMENTS.fields]
#: Columns that identify one payment; received_at only says when it arrived.
PAYMENT_KEY = ["repayment_id", "loan_id", "paid_on", "amount"]
