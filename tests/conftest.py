import os
import tempfile

import pytest

from orderstar.session import OUTPUT_DIR_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="orderstar-tests-")
    session = build_session("local[4]", "orderstar-tests", shuffle_partitions=4, extra={
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set(OUTPUT_DIR_CONF, os.path.join(scratch, "out"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def out_dir(spark):
    """A fresh output root for one test."""
    path = tempfile.mkdtemp(prefix="orderstar-out-")
    old = spark.conf.get(OUTPUT_DIR_CONF)
    spark.conf.set(OUTPUT_DIR_CONF, path)
    yield path
    spark.conf.set(OUTPUT_DIR_CONF, old)
