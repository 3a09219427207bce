import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Python workers find the library there as well.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, (ROOT, os.environ.get("PYTHONPATH"))))


@pytest.fixture(scope="session")
def spark():
    from ledgerline.session import build_session

    # Tests run on one machine, so a fresh local folder stands in for the shared checkpoint folder.
    scratch = tempfile.mkdtemp(prefix="ledgerline-test-")
    session = build_session("local[4]", extra={"spark.checkpoint.dir": scratch,
                                                "spark.sql.shuffle.partitions": "8"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
