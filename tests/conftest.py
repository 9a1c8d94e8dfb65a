import os
import tempfile

import pytest

from quadrules.schema import QUAD_SCHEMA
from quadrules.session import build_session

# Folder holding sf0.001, sf0.01 and sf0.1.
DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.001")
MEDIUM = os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        shuffle_partitions=4,
        conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="quadrules-test-ckpt-")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def quads(spark):
    """Build a small quad DataFrame from (s, p, o[, g]) tuples."""

    def make(rows):
        full = [tuple(r) + ("base",) * (4 - len(r)) for r in rows]
        return spark.createDataFrame(full, QUAD_SCHEMA)

    return make


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="quadrules-test-")
