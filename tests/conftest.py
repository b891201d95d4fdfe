import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests import shops
from tests.settings import spark_settings
from tillroll.operators import skew
from tillroll.session import build_session

pytest.register_assert_rewrite("tests.comparing")

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=HealthCheck,
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force large-table code paths on small tables: no broadcasts, no partition coalescing, salted hot keys."""
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, large_table_conf):
        yield


@pytest.fixture(scope="session")
def sample_shop() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def worked_shop(tmp_path_factory) -> str:
    return shops.write_shop_tables(
        tmp_path_factory.mktemp("worked"), shops.worked_example()
    )


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory) -> str:
    return shops.write_shop_tables(
        tmp_path_factory.mktemp("messy"), shops.generate_messy_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return shops.write_shop_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def blank_shop(tmp_path_factory) -> str:
    return shops.write_shop_tables(
        tmp_path_factory.mktemp("blank"), shops.null_filled_tables()
    )
