import os
from pathlib import Path

import pytest

from fillscope.operators.lookup import BROADCAST_LIMIT_SETTING
from fillscope.session import build_session
from fillscope.sources.dataset import Dataset
from fillscope.sources.files import Folder
from fillscope.sources.tables import BatchTable
from tests.samples import EdgeCaseTableGenerator, write_dataset

# The tests run thousands of tiny jobs. These settings reduce the per-job overhead.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
_SMALL_JOB_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared SparkSession. Its time zone observes DST, which must not affect results."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{_FAST_JVM_OPTIONS} -Dderby.stream.error.file={os.devnull}",
            **_SMALL_JOB_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the datasets", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseTableGenerator(seed=1).build()
    )


@pytest.fixture(scope="session")
def awkward(spark, awkward_folder) -> Dataset:
    return Dataset(spark, awkward_folder)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that every join runs as if both sides were large."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_LIMIT_SETTING: "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a helper that makes a table's next write fail between writing data and committing."""

    def inject_failure(table: BatchTable) -> None:
        original_create = Folder.create

        def create_or_fail(
            folder: Folder, name: str, content: str | bytes = ""
        ) -> None:
            if folder.path == table.path and name.startswith("_commits"):
                monkeypatch.setattr(Folder, "create", original_create)
                raise InterruptedError("stopped for the test")
            original_create(folder, name, content)

        monkeypatch.setattr(Folder, "create", create_or_fail)

    return inject_failure
