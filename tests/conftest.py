from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from scholarflow.session import build_session
from scholarflow.sinks.manifests import CommitLog, Manifest
from scholarflow.sinks.store import Store
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(
        sample_dir, str(tmp_path_factory.mktemp("odd")), seed=1
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"), "v1")


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_before_commit(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[..., AbstractContextManager]:
    """Simulate a crash between writing a commit's data files and its manifest, after ``skipped`` commits succeed."""

    @contextmanager
    def inject_failure(skipped: int = 0) -> Iterator[None]:
        original_append = CommitLog.append
        commit_counter = count()

        def append_or_fail(log: CommitLog, manifest: Manifest) -> None:
            if next(commit_counter) >= skipped:
                raise InterruptedError
            original_append(log, manifest)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(CommitLog, "append", append_or_fail)
            yield

    return inject_failure
