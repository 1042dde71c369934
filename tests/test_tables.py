"""Reading tables: shuffles fit the size of what is read."""

from datetime import date

from lendwise.schemas import LOANS
from lendwise.sources import tables

DAY = date(2024, 1, 1)


def test_shuffles_begin_with_more_partitions_for_larger_tables(spark, scratch, monkeypatch):
    """With a fixed number the memory of a task grows with the tables."""
    spark.createDataFrame([(i, i % 7, 1, DAY, DAY, None) for i in range(200)], LOANS).write.parquet(
        tables.table_path(scratch, "loans"))
    session = spark.newSession()
    tables.fit_shuffles(session, scratch, "loans")
    assert tables.shuffle_partitions(session) == 8
    monkeypatch.setattr(tables, "PARTITION_BYTES", 100)
    tables.fit_shuffles(session, scratch, "loans")
    parts = tables.shuffle_partitions(session)
    assert parts > 20
    counts = tables.read_table(session, scratch, "loans").groupBy("member_id").count()
    assert f", {parts})" in counts._jdf.queryExecution().executedPlan().toString()
    assert sum(r["count"] for r in counts.collect()) == 200
