"""The member register over time, and merging records of one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.operators.identity import member_identity_clusters
from lendwise.schemas import MEMBER_COLUMNS

_VALUES = [c for c in MEMBER_COLUMNS if c != "member_id"]


def member_register_history(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each member's record with the period in which it was valid.

    A change takes effect when it arrives, unless one with a higher change_seq
    came before it or with it.  Changes that alter nothing start no new
    version.  ``valid_from`` is null for records of the base register,
    ``valid_to`` (exclusive) for those still valid.
    """
    record = F.struct(*_VALUES).alias("record")
    base = members.select("member_id", F.lit(None).cast("timestamp").alias("valid_from"),
                          F.lit(None).cast("long").alias("change_seq"), record)
    arrived = (changes.where("changed_at IS NOT NULL").groupBy("member_id", F.col("changed_at").alias("valid_from"))
               .agg(F.max(F.struct("change_seq", record)).alias("newest"))
               .select("member_id", "valid_from", "newest.change_seq", "newest.record"))
    in_time = Window.partitionBy("member_id").orderBy(F.col("valid_from").asc_nulls_first())
    newest_before = F.max("change_seq").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    in_effect = (base.unionByName(arrived).withColumn("before", newest_before)
                 .where("change_seq IS NULL OR before IS NULL OR change_seq > before"))
    altered = (in_effect.withColumn("previous", F.lag("record").over(in_time))
               .where(~F.col("record").eqNullSafe(F.col("previous"))))
    return (altered.withColumn("valid_to", F.lead("valid_from").over(in_time))
            .select("member_id", *[f"record.{c}" for c in _VALUES], "valid_from", "valid_to"))


def surviving_ids(members: DataFrame, loans: DataFrame) -> DataFrame:
    """member_id and survivor_id of every record that merges into another one.

    Records with equal names that borrowed a common item are one person, and so
    are those connected over several such pairs; the smallest member_id survives.
    """
    return (member_identity_clusters(members, loans).where("member_id != cluster_id")
            .select("member_id", F.col("cluster_id").alias("survivor_id")))


def moved_to_survivors(rows: DataFrame, survivors: DataFrame) -> DataFrame:
    """The same rows, each under the member_id that survives."""
    moved = survivors.select(F.col("member_id").alias("_merged"), F.col("survivor_id").alias("_survivor"))
    return (rows.join(moved, F.col("member_id") == F.col("_merged"), "left")
            .withColumn("member_id", F.coalesce("_survivor", "member_id")).select(*rows.columns))


def merged_register(members: DataFrame, survivors: DataFrame) -> DataFrame:
    """One record per person, and the number of ``records`` it stands for.

    It keeps the survivor's name, the earliest enrollment, and the latest
    withdrawal unless one of the records was never withdrawn.
    """
    own = F.col("member_id").alias("own_id")
    grouped = moved_to_survivors(members.select("*", own), survivors).groupBy("member_id")
    return grouped.agg(
        F.max(F.when(F.col("own_id") == F.col("member_id"), F.col("member_name"))).alias("member_name"),
        F.min("enrolled_on").alias("enrolled_on"),
        F.when(F.count("withdrawn_on") == F.count(F.lit(1)), F.max("withdrawn_on")).alias("withdrawn_on"),
        F.count(F.lit(1)).alias("records"))


MEMBER_REGISTER_HISTORY_SQL = """
WITH steps AS (
    SELECT member_id, member_name, enrolled_on, withdrawn_on, NULL AS valid_from FROM members
    UNION ALL
    SELECT DISTINCT member_id, member_name, enrolled_on, withdrawn_on, changed_at FROM member_changes c
    WHERE NOT EXISTS (SELECT 1 FROM member_changes n WHERE n.member_id = c.member_id
                      AND n.change_seq > c.change_seq AND n.changed_at <= c.changed_at)
),
compared AS (
    SELECT *, row_number() OVER w AS place, lag(member_name) OVER w AS name_before,
           lag(enrolled_on) OVER w AS enrolled_before, lag(withdrawn_on) OVER w AS withdrawn_before
    FROM steps WINDOW w AS (PARTITION BY member_id ORDER BY valid_from NULLS FIRST)
)
SELECT member_id, member_name, enrolled_on, withdrawn_on, valid_from,
       lead(valid_from) OVER (PARTITION BY member_id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM compared
WHERE place = 1 OR member_name IS DISTINCT FROM name_before OR enrolled_on IS DISTINCT FROM enrolled_before
   OR withdrawn_on IS DISTINCT FROM withdrawn_before
"""
