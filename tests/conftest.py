import os
import shutil
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pricebook.session import build_session

    scratch = tempfile.mkdtemp(prefix="pricebook-tests-")
    session = build_session("local[4]", shuffle_partitions=4, app_name="pricebook-tests",
                            checkpoint_dir=scratch + "/checkpoints")
    yield session
    session.stop()
    shutil.rmtree(scratch, ignore_errors=True)


@pytest.fixture()
def scratch_dir():
    path = tempfile.mkdtemp(prefix="pricebook-case-")
    yield path
    shutil.rmtree(path, ignore_errors=True)
