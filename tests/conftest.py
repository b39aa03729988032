import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tillcast.session import build_session

    session = build_session("local[4]", app_name="tillcast-tests", shuffle_partitions=8,
                            driver_memory="8g")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    from reference import data_dir

    return data_dir("sf0.001")
