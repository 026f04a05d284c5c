import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.awkward import generate_edge_case_tables
from tests.building import DataFolder
from ticketmill.operators.sequences import CHUNK_ROWS_SETTING
from ticketmill.session import build_session
from ticketmill.sources import endpoint
from ticketmill.sources.files import Location


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Tests are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        # Use a zone with DST to expose expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def sample(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(sample_root):
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return DataFolder(spark, tmp_path_factory.mktemp("awkward")).add(
        **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def data_dir(request):
    """Return the data directory of the fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_pieces(spark):
    """Lower the chunk size so ordered operators split even small key groups, as at scale."""
    spark.conf.set(CHUNK_ROWS_SETTING, "3")
    yield
    spark.conf.unset(CHUNK_ROWS_SETTING)


@pytest.fixture
def folder(spark, tmp_path):
    return DataFolder(spark, tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def clock(monkeypatch):
    """Patch ``endpoint.time`` with a fake clock that records each sleep and advances instantly."""

    def sleep(seconds):
        fake_clock.waits.append(seconds)
        fake_clock.now += seconds

    fake_clock = SimpleNamespace(
        now=0, waits=[], sleep=sleep, monotonic=lambda: fake_clock.now
    )
    fake_clock.time_ns = lambda: int(fake_clock.now * 1e9)
    monkeypatch.setattr(endpoint, "time", fake_clock)
    return fake_clock


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Fail a job once, after it writes the files for a given table commit but before it commits."""
    original_publish = Location.publish_json

    def inject_failure(table, commit_number):
        def publish_or_fail(location, content):
            if location.path.endswith(f"/{table}/_commits/{commit_number:010d}.json"):
                monkeypatch.setattr(Location, "publish_json", original_publish)
                raise InterruptedError("stopped by the test")
            original_publish(location, content)

        monkeypatch.setattr(Location, "publish_json", publish_or_fail)

    return inject_failure
