"""Every packaged job against its SQL statement, on two data sets.

``sf0.001`` is the smallest generated scale; ``odd`` is a small copy with
nulls, repeated rows and repeated keys.
"""

import uuid

import pytest

from lendwise.plans import jobs, streams
from lendwise.plans.reference_sql import reference_sql
from tests.compare import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_root, name, dataset):
    tables_dir = f"{data_root}/{dataset}"
    job = getattr(jobs, name, None) or getattr(streams, name)
    # The database to publish to lives inside this process.
    more = {"url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"} if name == "fines_owed_publish" else {}
    assert_same(job(spark, tables_dir, **more), tables_dir, SQL[name])
