import os
import tempfile

import pytest

from fleetwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fleetwatch-test-")
    session = build_session("local[4]", 4, checkpoint_dir=os.path.join(scratch, "checkpoints"), driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="fleetwatch-out-")


@pytest.fixture(scope="session")
def tables():
    """The folder of the smallest generated table set; the variable must be set."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
