import os
import uuid
from pathlib import Path

import pytest

from gapscope.session import build_session
from gapscope.sources.database import Database
from tests.extracts import make_edge_case_tables, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large UTC offset to expose any reliance on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def extracts(tmp_path_factory) -> dict[str, str]:
    """Return extract folders by name: three scale factors, edge cases, and one without records."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    edge_case_tables = make_edge_case_tables()
    return {
        **{scale: str(data_dir / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "odd": write_extract(tmp_path_factory.mktemp("odd"), edge_case_tables, parts=3),
        "empty": write_extract(
            tmp_path_factory.mktemp("empty"),
            {"quality_measures": edge_case_tables["quality_measures"]},
        ),
    }


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "database"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings until the end of the test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
