import os
import tempfile

import pytest

from stridelake.session import local_session


def data_dir(scale: str) -> str:
    """A folder of landed bronze tables; the parent folder comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="4", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.sparkContext.getCheckpointDir() or session.conf.get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stridelake-test-checkpoints-"))
    yield session


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="stridelake-test-")
