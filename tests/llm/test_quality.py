import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tremorline.llm.boosting import BoostingSettings, Forest
from tremorline.llm.quality import PRIOR_SCORE, QualityModel
from tremorline.llm.text_statistics import text_statistics


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_text_statistics_match_hand_computed_values():
    statistics = text_statistics(
        pa.array([None, "Go go go.\n\nbuy!! buy!!\nGo go go.", ""])
    )
    assert all(values[0] == values[2] == 0 for values in statistics.values())
    expected = {
        "bytes": 32,
        "words": 8,
        "lines": 3,
        "upper_case_share": 2 / 32,
        "symbol_word_share": 2 / 8,
        "stutter_share": 1 / 8,
        "distinct_word_share": 4 / 8,
        "top_word_share": 2 / 8,
        "sentence_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: statistics[name][1] for name in expected} == pytest.approx(expected)


def test_forest_learns_feature_interaction_and_matches_per_tree_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 6))
    targets = (features[:, 0] * features[:, 1] > 0) & (features[:, 2] > -1)
    forest = Forest.fit(features[:3000], targets[:3000], 0.5, BoostingSettings())
    probabilities = forest.probabilities(features[3000:])
    assert np.mean((probabilities > 0.5) == targets[3000:]) > 0.95

    margin = forest.bias
    for split_features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(split_features):
            node = 2 * node + (
                2 if features[3000, split_features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(split_features)]
    assert probabilities[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_filters_only_low_quality_documents_despite_dirty_input(spark):
    # The prose and the three kinds of low-quality text are synthetic.
    rng = random.Random(0)
    corruptions = [
        lambda words: "!! ".join(words).upper(),
        lambda words: f"{words[0]} " * len(words),
        " | ".join,
    ]
    word_lists = [generate_words(rng, rng.randint(30, 300)) for _ in range(300)] + [
        generate_words(rng, 200_000)
    ]
    texts = [
        corruptions[doc_id % 3](words) if doc_id % 4 == 1 else " ".join(words) + "."
        for doc_id, words in enumerate(word_lists)
    ]
    rows = [*enumerate(texts), (200, texts[200]), (None, texts[0])]
    train_labels = [(doc_id, int(doc_id % 4 != 1)) for doc_id in range(150)]
    dirty_labels_df = labels(
        spark,
        [*train_labels, train_labels[0], (None, 0), (152, None), (156, 7), (9999, 0)],
    )
    docs_df = make_documents_df(spark, rows).withColumns(
        {"quality": lit(0), "statistics": lit("clash")}
    )

    model = QualityModel.fit(docs_df, dirty_labels_df, max_training_rows=120)
    accepted_df = model.keep_accepted(docs_df)
    assert accepted_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in accepted_df.collect()), key=str) == sorted(
        (doc_id for doc_id, _ in rows if doc_id is None or doc_id % 4 != 1), key=str
    )
    scores = dict(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
        .select("text", model.score())
        .collect()
    )
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_accepts_all_documents_when_fitted_without_labels(spark):
    docs_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    model = QualityModel.fit(make_documents_df(spark, []), labels(spark, []))
    assert [row[0] for row in docs_df.select(model.score()).collect()] == pytest.approx(
        [PRIOR_SCORE] * len(EDGE_CASE_TEXTS)
    )
    assert model.keep_accepted(docs_df).count() == len(EDGE_CASE_TEXTS)
