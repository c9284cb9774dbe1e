import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import write_tables
from weirline.operators import partitioning
from weirline.session import build_session

# This zone has a DST gap in the first hour of 4 November 2018, which the test data covers.
TIME_ZONE = "America/Sao_Paulo"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": TIME_ZONE,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Disable the optimising JIT compiler: it isn't worth the overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.driver.memory": "3g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("weirline-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    jvm_time_zone = session._jvm.java.util.TimeZone
    jvm_time_zone.setDefault(jvm_time_zone.getTimeZone(TIME_ZONE))
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force large-table plans: disable broadcast joins and treat keys with over 20 rows as hot."""
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(partitioning, "_PROBE_SHARE", 1.0)
    monkeypatch.setattr(partitioning, "_ALWAYS_HOT_ROWS", 20)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
