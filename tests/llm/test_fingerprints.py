import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tremorline.llm import fingerprints
from tremorline.llm.fingerprints import EntropyRanking, digest, digest_similarity


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(random.Random(seed), n_words, vocabulary=10**7))


@pytest.fixture(scope="module")
def ranking(spark):
    return EntropyRanking.measure(
        make_documents_df(
            spark, [(seed, generate_text(seed, 500)) for seed in range(20)]
        )
    )


def compute_similarities(spark, ranking, pairs):
    pairs_df = spark.createDataFrame(pairs, "left string, right string").coalesce(1)
    return [
        row[0]
        for row in pairs_df.select(
            digest_similarity(digest("left", ranking), digest("right", ranking))
        ).collect()
    ]


def test_ranking_counts_all_windows_by_entropy(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 300), "a" * 50, "ab" * 40]
    width = fingerprints.WINDOW_BYTES
    expected = []
    for data in ((text or "").encode() for text in texts):
        for start in range(len(data) - width + 1):
            probabilities = [
                count / width for count in Counter(data[start : start + width]).values()
            ]
            expected.append(
                -1000 * sum(p * math.log2(p) for p in probabilities) / math.log2(width)
            )
    counts = EntropyRanking.measure(
        make_documents_df(spark, enumerate(texts))
    ).window_counts
    actual = [entropy for entropy, count in enumerate(counts) for _ in range(count)]
    assert actual == pytest.approx(sorted(expected), abs=1.001)


def test_ranks_rare_entropies_first_and_near_zero_entropies_last():
    counts = [50] * fingerprints.ENTROPY_CLASSES
    counts[3], counts[900], counts[700] = 1, 2, 1000
    ranks = EntropyRanking(tuple(counts)).ranks()
    assert ranks[900] == 0 and ranks[900] < ranks[500] < ranks[700] < ranks[3]


def test_digest_is_independent_of_other_rows(spark, ranking):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 31,
        "a" * 32,
        "a" * 5000,
        *(generate_text(size, size) for size in (7, 9, 40, 2000)),
    ]
    rows = [(1, text) for text in texts * 3]
    random.Random(0).shuffle(rows)
    actual = (
        make_documents_df(spark, rows)
        .select("text", digest("text", ranking).alias("digest"))
        .distinct()
        .collect()
    )
    assert len(actual) == len(texts)
    assert {row.text for row in actual if not any(row.digest)} == {None, ""}


@pytest.mark.parametrize("words", [80, 1000, 100_000])
def test_similarity_approximates_text_overlap(spark, ranking, words):
    text = generate_text(1, words)
    other = generate_text(2, words)
    quarter = len(text) // 4
    variants = [
        text,
        text[:-quarter] + other[:quarter],
        text[:quarter] + other[quarter:],
        other,
    ]
    identical, high_overlap, low_overlap, unrelated = compute_similarities(
        spark, ranking, [(text, variant) for variant in variants]
    )
    assert identical == 1
    assert high_overlap == pytest.approx(0.75, abs=0.15)
    assert low_overlap == pytest.approx(0.25, abs=0.15)
    assert unrelated < 0.02


def test_similarity_is_symmetric_and_robust_to_prepended_text(spark, ranking):
    text = generate_text(3, 400)
    forward, reverse = compute_similarities(
        spark, ranking, [(text, f"new start {text}"), (f"new start {text}", text)]
    )
    assert forward == pytest.approx(reverse) and forward > 0.9


def test_handles_empty_and_short_texts(spark, ranking):
    pairs = [
        (None, ""),
        ("", "x"),
        ("x", "x"),
        ("x", "y"),
        ("x", generate_text(1, 20_000)),
    ]
    assert compute_similarities(spark, ranking, pairs) == [1, 0, 1, 0, 0]


def test_empty_corpus_produces_usable_ranking(spark):
    empty_df = make_documents_df(spark, [])
    ranking = EntropyRanking.measure(empty_df)
    assert empty_df.select(digest("text", ranking)).count() == 0
    similarity_to_null = digest_similarity(
        digest(lit(generate_text(1, 50)), ranking), lit(None).cast("binary")
    )
    assert spark.range(1).select(similarity_to_null).first()[0] == 0
