"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and the
small ``odd`` copy with nulls and repeated keys).
"""

import os
import tempfile

import pytest

from lendwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[8]", shuffle_partitions=8,
                          extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="lendwise-test-")})
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch():
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="lendwise-run-")
