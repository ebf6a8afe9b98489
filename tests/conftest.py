import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.streaming import DataStreamReader

from millrace.folders import Folder
from millrace.session import build_session
from tests import odd_plant
from tests.building import GrowingLog


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.maxMetadataStringLength": "1000",
        # Tests run each plan once on a few rows, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # UTC+05:30 shifts both hour and day boundaries, exposing any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a data directory containing the edge-case tables from ``odd_plant``."""
    return odd_plant.write(tmp_path_factory.mktemp("odd_plant"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def log(spark, tmp_path) -> GrowingLog:
    return GrowingLog(spark, tmp_path / "log")


@pytest.fixture
def kafka_options(log, monkeypatch) -> dict[str, str]:
    """Stub Spark's Kafka source with ``log``, as no broker is available, and return the captured reader options."""
    captured = {}
    columns = [
        "topic",
        "partition",
        "offset",
        "key",
        "value",
        "timestamp",
        "timestampType",
    ]
    monkeypatch.setattr(
        DataStreamReader,
        "options",
        lambda reader, **options: captured.update(options) or reader,
    )
    monkeypatch.setattr(
        DataStreamReader, "load", lambda reader: log.source.stream().toDF(*columns)
    )
    return captured


@pytest.fixture(scope="session")
def background():
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, spark, background):
    """Run ``check(session, **parameters)`` concurrently for all selected cases of a test and wait for the current one.

    Small jobs spend most of their time in query planning, which uses only one core.
    """
    pool, futures = background

    def run(check) -> None:
        for case in request.session.items:
            if case.function is request.function and case.nodeid not in futures:
                futures[case.nodeid] = pool.submit(
                    check, spark.newSession(), **case.callspec.params
                )
        futures[request.node.nodeid].result()

    return run
