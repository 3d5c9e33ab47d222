import os

import pytest

from gridfall.session import build_session
from gridfall.storage import discarding_work
from tests.odd_feeds import write_edge_case_feeds

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m",
        "spark.driver.memory": "6g",
        # Use a DST time zone to expose timestamp_ntz logic that depends on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    with discarding_work():
        yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample feed tables (about 5,000 games)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small feed tables with many edge cases and return their directory."""
    return write_edge_case_feeds(tmp_path_factory.mktemp("odd"))
