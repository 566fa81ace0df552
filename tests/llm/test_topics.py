import numpy as np
import pytest

from shelfcast.llm import arrays, topics


def test_language_means_and_centroids_are_computed_over_all_documents(spark):
    docs_df = spark.range(21_000, numPartitions=3).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 200 THEN concat('rare', id) WHEN id % 2 = 0 THEN 'en' END AS lang",
        "concat('a', id % 3, ' b', id % 3, ' c', id % 101) AS text",
    )
    model = topics.fit_topics(docs_df, n_topics=3)
    table = docs_df.toArrow()
    table = table.take(np.argsort(arrays.splitmix64(table["doc_id"].to_numpy())))
    languages = table["lang"].to_numpy()
    assert set(model.language_means) == set(languages)

    vectors = topics._bags_of_words(table["text"].combine_chunks())[0]
    for language, mean in model.language_means.items():
        expected = vectors[languages == language].mean(axis=0)
        assert mean == pytest.approx(expected, abs=1e-6)
        vectors[languages == language] -= expected
    vectors, assignments = topics._normalise_rows(vectors), np.arange(len(vectors)) % 3
    for _ in range(topics.N_REFINEMENTS):
        centroids = topics._normalise_rows(np.eye(3)[assignments].T @ vectors)
        assignments = (vectors @ centroids.T).argmax(axis=1)
    assert model.centres == pytest.approx(centroids, abs=1e-6)
    assert np.array_equal(
        topics.fit_topics(docs_df.repartition(5), 3).centres, model.centres
    )
