import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from rillet.session import local_session

    scratch = tempfile.mkdtemp(prefix="rillet-tests-")
    session = local_session(cores=4, shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "shared")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
