import os
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tillroll-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    from tillroll.session import build_session

    session = build_session(
        "local[4]",
        app_name="tillroll-tests",
        shuffle_partitions=8,
        checkpoint_dir=f"{scratch}/checkpoints",
        extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
