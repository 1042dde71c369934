"""Merging the register records of each person, with all that belongs to them.

A version is a folder ``v<N>`` with the tables members, loans and memberships, and with
merged_ids, which tells where each merged record went.  It counts once its marker exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.operators.register import merged_register, moved_to_survivors, surviving_ids
from lendwise.schemas import MEMBER_COLUMNS
from lendwise.session import ensure_checkpoint_dir
from lendwise.sources import storage


def merge_member_records(members: DataFrame, loans: DataFrame, memberships: DataFrame, root: str) -> DataFrame:
    """Write the next version of the three tables; return each surviving member's account.

    Loans and memberships keep every row; only their member_id changes, and ids that the
    register doesn't know stay.  The account adds to the member's record the number of
    records it stands for and of its loans.
    """
    spark = members.sparkSession
    ensure_checkpoint_dir(spark)
    version = storage.next_version(spark, root)

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{version}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{version}/{name}")

    survivors = store(surviving_ids(members, loans), "merged_ids")
    register = store(merged_register(members, survivors).select(*MEMBER_COLUMNS), "members")
    lent = store(moved_to_survivors(loans, survivors), "loans")
    store(moved_to_survivors(memberships, survivors), "memberships")
    storage.touch(spark, f"{version}/_SUCCESS")
    merged = survivors.groupBy(F.col("survivor_id").alias("member_id")).agg(F.count(F.lit(1)).alias("merged"))
    borrowed = lent.groupBy("member_id").agg(F.count_distinct("loan_id").alias("loans"))
    none = F.lit(0).cast("long")
    return (register.join(merged, "member_id", "left").join(borrowed, "member_id", "left")
            .select(*MEMBER_COLUMNS, (F.coalesce("merged", none) + 1).alias("records"),
                    F.coalesce("loans", none).alias("loans")))
