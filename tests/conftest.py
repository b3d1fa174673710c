import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pitforge.session import build_session

    scratch = tempfile.mkdtemp(prefix="pitforge-tests-")
    session = build_session(master="local[4]", shuffle_partitions=4, extra={
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.conf.set("pitforge.test.scratch", scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch(spark):
    return spark.conf.get("pitforge.test.scratch")
