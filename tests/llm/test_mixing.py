import numpy as np
import pytest

from shelfcast.llm import mixing


def probabilities(mixed_df):
    return [row.probability for row in mixed_df.orderBy("doc_id").collect()]


def test_long_tail_sources_are_tempered_individually(spark):
    docs = spark.range(300).selectExpr(
        "id AS doc_id", "id AS source", "id + 1 AS n_tokens"
    )
    targets = mixing.tempered_targets(docs, ["source"], 0.5)
    actual = probabilities(mixing.mix_to_targets(docs, targets, 0.5))
    sizes = np.arange(1, 301)
    assert actual[0] == pytest.approx(1)
    assert actual == pytest.approx(np.minimum(actual[-1] * np.sqrt(300 / sizes), 1))
    assert sizes @ actual == pytest.approx(sizes.sum() / 2)


def test_in_memory_and_distributed_raking_give_same_probabilities(spark, monkeypatch):
    docs = spark.range(200).selectExpr(
        "id AS doc_id",
        "NULLIF(id % 5, 4) AS source",
        "id % 3 AS lang",
        "id % 17 AS n_tokens",
    )
    targets = {"source": {0: 0.3, 1: 0, None: 0.2}, "lang": {0: 0.39}}
    in_memory = probabilities(mixing.mix_to_targets(docs, targets, 0.62))
    assert (min(in_memory), max(in_memory)) == (0, 1)
    monkeypatch.setattr(mixing, "MAX_CELLS_IN_MEMORY", 0)
    assert probabilities(mixing.mix_to_targets(docs, targets, 0.62)) == pytest.approx(
        in_memory
    )
    with pytest.raises(ValueError, match="meets the targets"):
        mixing.mix_to_targets(docs, {"source": {7: 0.1}}, 0.5)
