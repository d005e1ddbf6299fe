"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is encoded as an L2-normalised TF-IDF vector of hashed character n-grams. Spherical k-means clusters each
language's examples, so different scripts, registers and very short texts can have their own centroids. A text is assigned
the language of the centroid with the highest cosine similarity, and is rejected if it lies outside that cluster's radius.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, row_number, xxhash64

from tremorline.llm.arrays import (
    in_slices,
    list_column,
    offsets_to_row_indices,
    to_ragged_array,
    value_counts_per_row,
    slice_by_bytes,
    struct_column,
)
from tremorline.llm.corpus import sanitise_text

UNDETERMINED = "und"
LONGEST_NGRAM = 4
DIMENSION_BITS = 16
DIMENSIONS = 2**DIMENSION_BITS
CENTROIDS_PER_LANGUAGE = 4
MAX_EXAMPLES_PER_LANGUAGE = 1000
# With the defaults, each language adds 1 MB to the model, which is broadcast to every executor.
MAX_LANGUAGES = 256

# A centroid fitted to few examples is mostly noise and scores below the smoother centroids of other languages.
_MIN_EXAMPLES_PER_CENTROID = 20
_CLUSTERING_PASSES = 8
# A cluster's rejection threshold, as a fraction of its members' median cosine similarity.
_RADIUS_FACTOR = 0.25
_SEPARATOR_CODE = 1
_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)

SparseRows = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vectoriser:
    """Converts texts to sparse TF-IDF vectors, stored as (feature indices, weights, offsets).

    `letters` maps each code point to its lowercase letter, or to the separator code if it is not a letter.
    """

    letters: np.ndarray
    idf: np.ndarray

    @classmethod
    def measure(cls, docs: DataFrame, doc_count: int) -> Self:
        """Fit IDF weights from n-gram document frequencies across all of `docs`. Each task emits one histogram."""
        characters = map(chr, range(sys.maxunicode + 1))
        letters = np.array(
            [
                ord(char.lower()[0]) if char.isalpha() else _SEPARATOR_CODE
                for char in characters
            ],
            np.uint32,
        )
        letters = letters[: np.flatnonzero(letters != _SEPARATOR_CODE)[-1] + 2]

        def count_doc_frequencies(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(DIMENSIONS, np.int64)
            for batch in batches:
                for row_slice in slice_by_bytes(batch["text"]):
                    counts += np.bincount(
                        _count_ngrams(batch["text"][row_slice], letters)[0],
                        minlength=DIMENSIONS,
                    )
            feature_indices = np.flatnonzero(counts)
            yield pa.record_batch(
                {"dimension": feature_indices, "docs": counts[feature_indices]}
            )

        histograms = docs.select("text").mapInArrow(
            count_doc_frequencies, "dimension long, docs long"
        )
        totals = (
            histograms.groupBy("dimension").agg(F.sum("docs").alias("docs")).toArrow()
        )
        doc_frequencies = np.bincount(
            totals["dimension"].to_numpy(), totals["docs"].to_numpy(), DIMENSIONS
        )
        return cls(
            letters,
            (1 + np.log((1 + doc_count) / (1 + doc_frequencies))).astype(np.float32),
        )

    def vectors(self, texts: pa.Array) -> SparseRows:
        feature_indices, counts, offsets = _count_ngrams(texts, self.letters)
        weights = (1 + np.log(counts, dtype=np.float32)) * self.idf[feature_indices]
        row_indices = offsets_to_row_indices(offsets)
        weights /= np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
        return feature_indices, weights, offsets


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid classifier. Each column of `centroids` has a language and a minimum cosine similarity."""

    vectoriser: Vectoriser
    languages: tuple[str, ...]
    centroids: np.ndarray
    min_cosines: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
        max_examples_per_language: int = MAX_EXAMPLES_PER_LANGUAGE,
    ) -> Self:
        """Fit the model on `text` and `lang`, ignoring other columns and rows with a null lang.

        Document frequencies are computed over all labelled rows. Each language is clustered in its own task, using
        a hash-based sample of at most `max_examples_per_language` distinct texts that contain letters.

        Raises:
            ValueError: If there are more than `MAX_LANGUAGES` languages.
        """
        labelled = docs.filter(col("lang").isNotNull()).select(
            "lang", sanitise_text("text").alias("text")
        )
        language_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
        if len(language_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has over {MAX_LANGUAGES} values")
        vectoriser = Vectoriser.measure(
            labelled, sum(row["count"] for row in language_counts)
        )

        def fit_centroids(examples: pa.Table) -> pa.Table:
            return _cluster_language(examples.sort_by("draw"), centroids_per_language)

        clusters = (
            _sample_training_vectors(labelled, vectoriser, max_examples_per_language)
            .groupBy("lang")
            .applyInArrow(
                fit_centroids, "lang string, centroid array<float>, min_cosine double"
            )
            .toArrow()
            .sort_by([("lang", "ascending"), ("min_cosine", "ascending")])
        )
        centroids = (
            to_ragged_array(clusters["centroid"].combine_chunks())[0]
            .reshape(-1, DIMENSIONS)
            .T.copy()
        )
        return cls(
            vectoriser,
            tuple(clusters["lang"].to_pylist()),
            centroids,
            clusters["min_cosine"].to_numpy(),
        )

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of `nearest` (closest language), `score` (cosine similarity, 0 to 1), `rejected` and `lang`.

        `lang` is the nearest language, or 'und' if the prediction is rejected. Ties are broken alphabetically.
        If the text is null or has no letters, or the model has no languages, the prediction is rejected with
        a `score` of 0 and `nearest` set to 'und'.
        """
        broadcast_centroids = SparkSession.active().sparkContext.broadcast(
            self.centroids
        )
        vectoriser = self.vectoriser
        labels = np.array([*self.languages, UNDETERMINED], object)
        min_cosines = np.append(self.min_cosines, np.inf)

        def classify(texts: pa.Array) -> pa.Array:
            vectors = vectoriser.vectors(texts)
            cosines = np.column_stack(
                [
                    _cosine_similarities(vectors, broadcast_centroids.value),
                    np.zeros(len(texts)),
                ]
            )
            best_indices = np.where(np.diff(vectors[2]) > 0, cosines.argmax(axis=1), -1)
            scores = np.clip(cosines.max(axis=1), 0, 1)
            rejected = scores < min_cosines[best_indices]
            nearest, lang = (
                pa.array(labels[indices], pa.string())
                for indices in (best_indices, np.where(rejected, -1, best_indices))
            )
            return struct_column(
                nearest=nearest, score=scores, rejected=rejected, lang=lang
            )

        @arrow_udf("nearest string, score double, rejected boolean, lang string")
        def nearest_centroid_udf(texts: pa.Array) -> pa.Array:
            return in_slices(classify, texts)

        return nearest_centroid_udf(sanitise_text(text))


def _count_ngrams(texts: pa.Array, letters: np.ndarray) -> SparseRows:
    """Count hashed character n-grams (n >= 2) per text. Text boundaries and non-letter runs become single separators."""
    padded = [f" {text} " for text in texts.to_pylist()]
    characters = letters.take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), mode="clip"
    )
    starts = np.cumsum([0, *map(len, padded)])
    keep_mask = characters != _SEPARATOR_CODE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    characters = characters[positions]
    offsets = np.searchsorted(positions, starts)

    # Row i holds the n-grams starting at character i. N-grams that cross a text boundary are excluded.
    ngrams = np.empty((len(characters), LONGEST_NGRAM - 1), np.int32)
    hashes = characters * _NGRAM_MULTIPLIER
    for shift in range(1, LONGEST_NGRAM):
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(characters, -shift)
        ) * _NGRAM_MULTIPLIER
        ngrams[:, shift - 1] = hashes >> (32 - DIMENSION_BITS)
    for shift in range(1, LONGEST_NGRAM):
        ngrams[np.maximum(offsets[1:] - shift, offsets[:-1]), shift - 1 :] = DIMENSIONS
    feature_indices, counts, offsets = value_counts_per_row(
        ngrams.ravel(), offsets * (LONGEST_NGRAM - 1)
    )
    is_valid = feature_indices < DIMENSIONS
    return (
        feature_indices[is_valid],
        counts[is_valid],
        offsets - np.arange(len(offsets)),
    )


def _cosine_similarities(vectors: SparseRows, centroids: np.ndarray) -> np.ndarray:
    feature_indices, weights, offsets = vectors
    cosines = np.zeros((len(offsets) - 1, centroids.shape[1]))
    for row, (start, stop) in enumerate(zip(offsets[:-1], offsets[1:])):
        cosines[row] = weights[start:stop] @ centroids.take(
            feature_indices[start:stop], axis=0
        )
    return cosines


def _sample_training_vectors(
    labelled: DataFrame, vectoriser: Vectoriser, max_examples_per_language: int
) -> DataFrame:
    """Vectorise the distinct texts with the lowest hashes per language. Sampling shuffles only hashes, not texts."""

    def vectorise(texts: pa.Array) -> pa.Array:
        feature_indices, weights, offsets = vectoriser.vectors(texts)
        return struct_column(
            dimensions=list_column(feature_indices, offsets),
            weights=list_column(weights, offsets),
        )

    @arrow_udf("dimensions array<int>, weights array<float>")
    def tf_idf_udf(texts: pa.Array) -> pa.Array:
        return in_slices(vectorise, texts)

    hashed_docs = labelled.filter(col("text").rlike(r"\p{L}")).withColumn(
        "draw", xxhash64("text")
    )
    hash_rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_keys = (
        hashed_docs.select("lang", "draw")
        .distinct()
        .withColumn("place", hash_rank)
        .filter(col("place") <= max_examples_per_language)
    )
    vectors = hashed_docs.join(
        broadcast(sample_keys), ["lang", "draw"], "left_semi"
    ).withColumn("vector", tf_idf_udf("text"))
    return vectors.select("lang", "draw", "vector.*").dropDuplicates(["lang", "draw"])


def _cluster_language(examples: pa.Table, max_clusters: int) -> pa.Table:
    """Run spherical k-means, initialising the clusters by grouping texts of similar length."""
    feature_indices, offsets = to_ragged_array(examples["dimensions"].combine_chunks())
    weights, _ = to_ragged_array(examples["weights"].combine_chunks())
    example_count = len(examples)
    row_indices = offsets_to_row_indices(offsets)
    cluster_count = int(
        np.clip(example_count // _MIN_EXAMPLES_PER_CENTROID, 1, max_clusters)
    )
    assignments = (
        np.argsort(np.argsort(np.diff(offsets), kind="stable"))
        * cluster_count
        // example_count
    )
    for _ in range(_CLUSTERING_PASSES):
        sums = np.bincount(
            feature_indices * cluster_count + assignments[row_indices],
            weights,
            DIMENSIONS * cluster_count,
        )
        sums = sums.reshape(DIMENSIONS, cluster_count)
        centroids = (sums / np.maximum(np.linalg.norm(sums, axis=0), 1e-12)).astype(
            np.float32
        )
        cosines = _cosine_similarities((feature_indices, weights, offsets), centroids)
        assignments = cosines.argmax(axis=1)
    nonempty_clusters = np.unique(assignments)
    return pa.table(
        {
            "lang": examples["lang"][: len(nonempty_clusters)],
            "centroid": list_column(
                centroids.T[nonempty_clusters].ravel(),
                np.arange(len(nonempty_clusters) + 1) * DIMENSIONS,
            ),
            "min_cosine": [
                _RADIUS_FACTOR * np.median(cosines[assignments == cluster, cluster])
                for cluster in nonempty_clusters
            ],
        }
    )
