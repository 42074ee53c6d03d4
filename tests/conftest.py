import os
import tempfile
import uuid

import pytest

from corpdata.session import local_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="corpdata-tests-")
    session = local_session("corpdata-tests", cores=4, checkpoint_dir=ck)
    session.conf.set("corpdata.namespace", "test-" + uuid.uuid4().hex[:12])
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck_small(small_dir):
    from tests.oracle import duck
    return duck(small_dir)


@pytest.fixture(scope="session")
def duck_mid(mid_dir):
    from tests.oracle import duck
    return duck(mid_dir)


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    from tests.oracle import duck
    return duck(odd_dir)
