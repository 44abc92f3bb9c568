import os
from pathlib import Path

import pytest

from locusrank.session import build_session
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["small", "large"])
def either_plan(spark, request):
    """Run a test with both the small-data and large-data query plans."""
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "large" else {}):
        yield
