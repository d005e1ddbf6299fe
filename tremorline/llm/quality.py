"""Text quality classifier using gradient-boosted trees with text statistics as features."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from tremorline.llm.arrays import in_slices, list_column
from tremorline.llm.boosting import BoostingSettings, Forest
from tremorline.llm.corpus import bounded_sample
from tremorline.llm.text_statistics import text_statistics

MAX_TRAINING_ROWS = 50_000
ACCEPTED_SCORE = 0.7
# Initial score before training. It is high enough that an untrained model accepts every text.
PRIOR_SCORE = 0.8


@dataclass(frozen=True)
class QualityModel:
    """Scores texts using only their statistics. The model is a few kilobytes regardless of the training set size."""

    forest: Forest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        settings: BoostingSettings = BoostingSettings(),
    ) -> Self:
        """Train a model to predict `labels.quality` (0 or 1) from `docs.text`, joined on doc_id.

        Only the features of a hash-based sample of at most `max_training_rows` labelled documents are collected to the
        driver. Labels with a null id or any other quality value are dropped, rows are deduplicated, and other columns
        are ignored. With no labelled documents, every text scores `PRIOR_SCORE`.
        """
        valid_labels = labels.select("doc_id", "quality").filter(
            col("doc_id").isNotNull() & col("quality").isin(0, 1)
        )
        sampled_labels = bounded_sample(
            valid_labels, "doc_id", max_training_rows, valid_labels.count()
        )
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .select("doc_id", "quality", _statistics_column("text").alias("statistics"))
            .distinct()
        )
        training_table = (
            examples.orderBy(*examples.columns).limit(max_training_rows).toArrow()
        )
        num_features = len(text_statistics(pa.array([""])))
        features = (
            training_table["statistics"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, num_features)
        )
        return cls(
            Forest.fit(
                features, training_table["quality"].to_numpy(), PRIOR_SCORE, settings
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the predicted probability that the full text has label 1. Null is scored as an empty string."""
        forest = self.forest

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return in_slices(
                lambda chunk: pa.array(forest.probabilities(_statistics_matrix(chunk))),
                texts,
            )

        return quality_score(text)

    def keep_accepted(
        self, docs: DataFrame, min_score: float = ACCEPTED_SCORE
    ) -> DataFrame:
        """Return the rows whose `text` scores at least `min_score`, unchanged and including duplicates."""
        return docs.filter(self.score() >= min_score)


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


def _statistics_column(text_col: str) -> Column:
    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = _statistics_matrix(texts)
        return list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return in_slices(extract_features, texts)

    return statistics(text_col)
