from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.example import Example
from toposift.session import build_session
from toposift.sources.store import Release, Store


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark config for one test and restore it on teardown."""
    original_conf = {}

    def override_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def example(tmp_path_factory) -> Example:
    return Example.write(tmp_path_factory.mktemp("example"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stop_at_release(monkeypatch) -> Callable[..., None]:
    """Inject a one-time failure just before or just after a job publishes the given release."""
    original_publish = Store._publish

    def inject_failure(number: int, after: bool = False) -> None:
        def failing_publish(store: Store, release: Release) -> None:
            if release.number != number or after:
                original_publish(store, release)
            if release.number == number:
                monkeypatch.setattr(Store, "_publish", original_publish)
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Store, "_publish", failing_publish)

    return inject_failure
