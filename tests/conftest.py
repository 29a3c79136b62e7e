import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shelfmark import settings
from shelfmark.session import build_session
from tests import shop

# These thresholds force small test tables to use the query plans intended for very large tables.
LARGE_SCALE_CONF = {
    settings.BROADCAST_TABLE_BYTES.key: "-1",
    settings.BROADCAST_MODEL_BYTES.key: "-1",
    settings.BLOCK_BYTES.key: "12000",
    settings.HOT_KEY_ROWS.key: "25",
    settings.WHOLE_FILE_BYTES.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        min(os.cpu_count(), 8),
        {
            settings.TABLE_BUCKETS.key: "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.default.parallelism": "3",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def pool():
    """Thread pool for running independent jobs concurrently, since query planning dominates small jobs."""
    with ThreadPoolExecutor(6) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return shop.write(
        tmp_path_factory.mktemp("awkward"), **shop.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return shop.write(tmp_path_factory.mktemp("empty"))
