import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from shelfwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 4, app_name="shelfwise-tests")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="shelfwise-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]
