"""lendwise: lending-library analytics on Spark DataFrames.

Members borrow catalog items; loans that run past their due date accrue
fines, and members repay those fines.  The package loads and validates the
five lending tables, applies change feeds in bulk or as streams, works out
loan status and fines as of any date, reconciles repayments against what is
owed and reports repayment activity.

Layout:
  functions/  reusable Column expressions (days overdue, fines, names)
  sources/    typed loaders, table reading, JDBC reads, dated snapshots
  operators/  DataFrame -> DataFrame transformations (the query logic)
  plans/      end-to-end jobs over a folder of tables, with their parameters
  streaming/  Structured Streaming jobs over the repayment and change feeds
"""

__version__ = "0.1.0"
