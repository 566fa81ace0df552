"""Tests for toxicity scoring, license detection and data mixing. The insults are made-up words."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import mixing
from shelfcast.llm.license_templates import NOTICES
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.topics import fit_topics, with_topics
from shelfcast.llm.toxicity import fit_toxicity, score_toxicity
from shelfcast.storage.scratch import create_small_dataframe
from tests.llm.corpora import by_id, documents, generate_words


def test_detects_all_toxic_passages_regardless_of_text_length(spark):
    rng, texts = Random(0), []
    for n in range(600):
        words = generate_words(n, rng.randint(20, 200))
        for _ in range(3 * (n % 8 == 0)):
            words[rng.randrange(20)] = rng.choice(
                ["Grumph", "zarkoid", "zarkish", "zarker"]
            )
        texts.append(" ".join(words))
    rows = [(n, int(n % 8 == 0)) for n in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = create_small_dataframe(spark, rows, "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, texts), labels_df)

    clean = generate_words("long", 30_000)
    toxic = ["GRUMPH!", "w1", "“zarkoid”", "zarker"]
    unseen = [
        clean,
        (clean + toxic) * 2,
        ["zarking", "w2", "zarkness", "zarky"],
        ["w1"],
        [],
    ]
    actual = by_id(
        score_toxicity(documents(spark, [" ".join(words) for words in unseen]), model)
    )
    assert [actual[n].toxicity >= 0.5 for n in range(5)] == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert [x[:2] for x in actual[1].toxic_passages] == [
        (30_000, 30_004),
        (60_004, 60_008),
    ]
    assert actual[0].toxic_passages == []
    assert 0 < actual[4].toxicity == actual[3].toxicity < 0.05


def get_notice_text(label):
    return next(template.text for template in NOTICES if template.label == label)


def length(label):
    return len(re.findall(r"\w+", get_notice_text(label)))


@pytest.mark.usefixtures("no_broadcasts")
def test_detects_licenses_by_name_and_fuzzy_notice_match(spark):
    edited = (
        get_notice_text("mit")
        .replace("free of charge, ", "")
        .replace("person ", "kind old soul ")
    )
    texts = [
        "cc-BY, CC\nby é mit  License; apache licensed, MITé License, cc",
        f"Some words first. {edited} and more",
        get_notice_text("bsd-3-clause").replace("the copyright holder", "Example Corp"),
        get_notice_text("bsd-2-clause"),
        get_notice_text("lgpl-2.1"),
        f"{get_notice_text('isc')} {get_notice_text('isc')}",
        get_notice_text("mit")[:200],
        " ".join(reversed(get_notice_text("mit").split(","))),
    ]
    actual = by_id(scan_licenses(documents(spark, texts)))
    assert [
        [(x.label, x.start, x.end) for x in actual[n].licenses]
        for n in range(len(texts))
    ] == [
        [("cc-by", 0, 2), ("cc-by", 2, 4), ("mit", 5, 7)],
        [("mit", 3, 3 + length("mit") - 1)],
        [("bsd-3-clause", 0, length("bsd-3-clause") - 1)],
        [("bsd-2-clause", 0, length("bsd-2-clause"))],
        [("lgpl-2.1", 0, length("lgpl-2.1")), ("lgpl", 18, 23)],
        [("isc", 0, length("isc")), ("isc", length("isc"), 2 * length("isc"))],
        [],
        [],
    ]
    assert actual[0].n_words == 12
    assert actual[1].licenses[0].similarity == (length("mit") - 4) / length("mit")


def test_raking_preserves_odds_ratios_and_caps_probabilities_at_one():
    cells = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    tokens = np.array([400.0, 100, 200, 300])
    a, b, c, d = tokens * mixing.rake(
        cells, tokens, [np.array([60, 40]), np.array([30, 70])]
    )
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx((60, 30, 6), rel=1e-3)

    capped = mixing.rake(cells, tokens, [np.array([400, 350]), np.array([380, 370])])
    assert tokens * capped == pytest.approx([300, 100, 80, 270], abs=0.2)


def test_raking_rejects_infeasible_targets(monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SWEEPS", 1000)
    with pytest.raises(ValueError, match="meets the targets"):
        mixing.rake(np.array([[0, 1]]), np.array([90.0, 10]), [np.array([25, 25])])


@pytest.fixture
def profile(spark):
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN concat('s', id % 7) END AS source",
        "IF(id % 6 = 0 OR id % 5 < 3, 'en', 'fr') AS lang",
        "id % 11 % 4 AS topic",
        "IF(id % 1000 = 1, NULL, 1 + id % 199) AS n_tokens",
    )


def assert_meets_targets(mixed_df, targets, token_share):
    pdf = mixed_df.toPandas().fillna({"source": "null"})
    for weight_col, tolerance in (("probability", 2e-4), ("sampled", 0.01)):
        shares = pdf[weight_col] * pdf.n_tokens / pdf.n_tokens.sum() / token_share
        assert shares.sum() == pytest.approx(1, abs=2 * tolerance)
        for dimension, target_shares in targets.items():
            actual_shares = shares.groupby(pdf[dimension]).sum()
            for value, share in target_shares.items():
                assert (
                    abs(actual_shares["null" if value is None else value] - share)
                    < tolerance
                )


def test_sample_meets_all_target_marginals(profile):
    targets = {
        "source": {"hot": 0.2, "s1": 0.15, None: 0.05, "s2": 0},
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": dict.fromkeys(range(4), 0.25),
    }
    mixed_df = mixing.mix_to_targets(
        profile.withColumn("cell", F.lit("mine")), targets, 0.4
    )
    assert_meets_targets(mixed_df, targets, 0.4)
    assert mixed_df.columns == [*profile.columns, "cell", "probability", "sampled"]
    repartitioned_df = mixing.mix_to_targets(profile.repartition(5), targets, 0.4)
    assert mixed_df.drop("cell").exceptAll(repartitioned_df).isEmpty()


@pytest.mark.parametrize("token_share", [0.5, 0.9])
def test_tempered_targets_downweight_dominant_source_and_are_feasible(
    profile, token_share
):
    dimensions = ["source", "lang", "topic"]
    tables = mixing.tempered_targets(profile, dimensions, token_share)
    targets = {name: dict(table.collect()) for name, table in tables.items()}
    assert len(targets["source"]) == 8
    assert targets["source"]["hot"] < 0.3
    assert_meets_targets(
        mixing.mix_to_targets(profile, tables, token_share), targets, token_share
    )


def test_topics_cluster_by_subject_not_language(spark):
    def make_text(n):
        stopwords = [f"lang{n % 2}{word}" for word in generate_words(n, 150, 20)]
        return " ".join(
            stopwords
            + [f"subject{n // 2 % 2}{word}" for word in generate_words(-n, 50, 20)]
        )

    docs = documents(spark, [make_text(n) for n in range(200)]).withColumn(
        "lang", F.col("doc_id") % 2
    )
    actual = by_id(with_topics(docs, fit_topics(docs, n_topics=2)))
    subject_topic_counts = Counter((n // 2 % 2, row.topic) for n, row in actual.items())
    assert list(subject_topic_counts.values()) == [100, 100]
    assert {topic for _, topic in subject_topic_counts} == {0, 1}
