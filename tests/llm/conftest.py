from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfcast.llm import frames
from shelfcast.llm.pii.detector import PiiModel, fit_pii_model
from shelfcast.llm.pii.examples import generate_synthetic_examples
from tests.support import spark_settings


@pytest.fixture
def no_broadcasts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable broadcast joins to exercise the join strategies used on a large corpus."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", -1)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def pii_model() -> PiiModel:
    return fit_pii_model(generate_synthetic_examples())
