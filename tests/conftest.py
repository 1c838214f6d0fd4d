import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hashmark import Namespace, build_session
from tests.awkward_feeds import write_edge_case_feeds
from tests.support import write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.crossJoin.enabled": "false",
        # Results must not depend on the session time zone, so test in one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map dataset names to feed directories: sample data at three scale factors, edge-case feeds and empty feeds."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    sample_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "tiny": str(sample_root / "sf0.001"),
        "small": str(sample_root / "sf0.01"),
        "large": str(sample_root / "sf0.1"),
        "awkward": write_edge_case_feeds(tmp_path_factory.mktemp("awkward")),
        "empty": write_feeds(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def namespace(spark: SparkSession) -> Namespace:
    return Namespace.scratch(spark)
