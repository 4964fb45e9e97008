import pytest

from stockcover.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session(master="local[4]", shuffle_partitions=8, app="stockcover-tests", driver_memory="6g")
    s.conf.set("stockcover.store.dir", str(tmp_path_factory.mktemp("store")))
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
