from collections.abc import Iterator
from types import FunctionType

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from shelfcast.operators import joins
from tests import datasets
from tests.support import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return local_session(str(tmp_path_factory.mktemp("checkpoints")))


@pytest.fixture(scope="session", autouse=True)
def executors_lack_the_package() -> Iterator[None]:
    """Fail if this package's code is pickled by reference, as executors would have to import it."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def reduce_and_validate(pickler: cloudpickle.Pickler, value: object) -> object:
        reduced = original_reducer(pickler, value)
        if reduced is NotImplemented and isinstance(value, type | FunctionType):
            assert not value.__module__.startswith(
                "shelfcast"
            ), f"executors cannot import {value}"
        return reduced

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cloudpickle.Pickler, "reducer_override", reduce_and_validate)
        yield


@pytest.fixture(scope="session")
def hand_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("hand"), datasets.make_minimal_tables()
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def nothing_is_small(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force the join strategies used when no table is small enough to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
