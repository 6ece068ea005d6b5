import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from lakeshelf.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    session = build_session(master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    yield session
    session.stop()
