"""Dated fines snapshots: one folder per reporting date under a snapshot root.

``<root>/as_of=<date>/`` holds that date's rows (the as_of value lives in
the folder name, so reading one date prunes every other folder), and
``<root>/_done/as_of=<date>`` marks a date whose write committed.  A rerun
overwrites only its own date's folder; other dates are never touched, and
an empty result leaves an empty date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.dates import as_date
from pyspark.sql.types import StructType

from lendwise.schemas import FINES
from lendwise.sources import storage


def date_dir(root: str, as_of) -> str:
    return f"{root.rstrip('/')}/as_of={as_date(as_of).isoformat()}"


def done_marker(root: str, as_of) -> str:
    return f"{root.rstrip('/')}/_done/as_of={as_date(as_of).isoformat()}"


def write_dated(df: DataFrame, root: str, as_of) -> None:
    """Replace the rows of one date (the frame must not hold an as_of column)."""
    df.write.mode("overwrite").parquet(date_dir(root, as_of))
    storage.touch(df.sparkSession, done_marker(root, as_of))


def is_done(spark: SparkSession, root: str, as_of) -> bool:
    """A date is done when its marker exists and its folder holds a committed write.

    An overwrite clears the date's folder before its new write commits, so a
    rerun that stops in between leaves the old marker but no ``_SUCCESS``
    file; such a date is redone.
    """
    return (storage.exists(spark, done_marker(root, as_of))
            and storage.exists(spark, f"{date_dir(root, as_of)}/_SUCCESS"))


def read_dated(spark: SparkSession, root: str, as_of, schema) -> DataFrame:
    """Rows of one date with the as_of column put back in front."""
    fields = [f for f in schema.fields if f.name != "as_of"]
    body = spark.read.schema(StructType(fields)).parquet(date_dir(root, as_of))
    return body.select(F.lit(as_date(as_of)).alias("as_of"), *[f.name for f in fields])


def read_fines(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """All fines snapshots under root (optionally only some dates)."""
    df = (spark.read.schema(FINES).option("basePath", root).parquet(root)
          .select(*[f.name for f in FINES.fields]))
    if dates is not None:
        df = df.where(F.col("as_of").isin([as_date(d) for d in dates]))
    return df


def month_ends(first_month, last_month) -> list[dt.date]:
    """Last day of every month from first_month to last_month inclusive."""
    y, m = as_date(first_month).year, as_date(first_month).month
    last = as_date(last_month)
    out = []
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out
