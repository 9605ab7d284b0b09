import os
import tempfile
from pathlib import Path

import pytest

from ocelot.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="ocelot-tests", cores="*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ocelot-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ocelot-test-")
