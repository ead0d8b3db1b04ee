from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import get_query_plan, session_settings
from tickerloom.operators.skew import MAX_GROUP_ROWS_SETTING
from tickerloom.session import build_session
from tickerloom.sources.files import Location
from tickerloom.sources.store import TableStore

settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session deliberately set to a time zone with DST, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Simulate large tables: disable auto-broadcast and coalescing, and trigger skew handling."""
    overrides = {
        MAX_GROUP_ROWS_SETTING: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, overrides):
        yield


@pytest.fixture
def executed_plans(spark, monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame written or collected, including intermediates."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(get_query_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    for name in ("collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_capture(getattr(dataframe_cls, name))
        )
    return plans


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(Location(spark, str(tmp_path / "store")))


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[tuple]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_folder(odd_rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
