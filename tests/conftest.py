import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from kestrel.session import build_session

    session = build_session("local[4]", shuffle_partitions=4, extra_conf={
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="kestrel-tests-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def buckets(spark):
    """Force the two-level ordered scans (several order buckets) for one test."""
    spark.conf.set("spark.kestrel.order.buckets", "3")
    yield 3
    spark.conf.unset("spark.kestrel.order.buckets")
