import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_words,
    words_of,
)
from tremorline.llm import jaccard_join, sparse_product
from tremorline.llm.arrays import lengths_to_offsets
from tremorline.llm.jaccard_join import drop_near_duplicates, link_near_duplicates
from tremorline.llm.sparse_product import overlap_counts


def brute_force_jaccard_join(
    texts: list[str | None], width: int, threshold: Fraction
) -> list[tuple[int, int, int, int]]:
    tokenized = [[word.encode().lower() for word in words_of(text)] for text in texts]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in tokenized
    ]
    components, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            >= threshold
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted([components[a], components[b]])
            components = (
                components
                if low == high
                else [low if label == high else label for label in components]
            )
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, link_counts)
    )


@pytest.mark.parametrize(
    ("width", "similarity", "block_rows"),
    [(5, "0.8", 512), (5, "0.8", 16), (2, "0.5", 40)],
)
def test_matches_brute_force(spark, scratch, width, similarity, block_rows):
    rng = random.Random(block_rows)
    cluster_base, boilerplate, chain_doc = (
        generate_words(rng, count) for count in (150, 80, 200)
    )
    corpus = [
        apply_random_edits(rng, cluster_base, rng.randint(0, 5)) for _ in range(150)
    ]
    corpus += [boilerplate + generate_words(rng, rng.randint(1, 40)) for _ in range(60)]
    corpus += [chain_doc := apply_random_edits(rng, chain_doc, 4) for _ in range(40)]
    for original in (
        generate_words(rng, rng.choice([4, 9, 30, 60, 300])) for _ in range(70)
    ):
        corpus += [
            apply_random_edits(rng, original, rng.randint(0, 2))
            for _ in range(rng.randint(1, 4))
        ]
    texts = [*map(" ".join, corpus), *EDGE_CASE_TEXTS * 2, "a " * 500, "A " * 7]
    rng.shuffle(texts)
    docs = make_documents_df(spark, enumerate(texts))
    expected = brute_force_jaccard_join(texts, width, Fraction(similarity))
    with_counts_df = link_near_duplicates(
        docs, scratch, width, float(similarity), block_rows, count_links=True
    )
    assert sorted(map(tuple, with_counts_df.collect())) == expected
    components_df = link_near_duplicates(
        docs, scratch, width, float(similarity), block_rows
    )
    assert sorted(map(tuple, components_df.collect())) == [row[:3] for row in expected]


def test_skips_cross_block_products_within_one_component(spark, scratch, monkeypatch):
    # Each variant is a near-duplicate of the original, which comes last, but of almost no other variant.
    rng, visit_counts = random.Random(0), []
    edits = [rng.sample(range(150), 3) for _ in range(400)] + [[]]
    texts = [
        " ".join(f"e{n}" if i in positions else f"w{i}" for i in range(150))
        for n, positions in enumerate(edits)
    ]
    original_visits = jaccard_join._ShingleMatrix._visits

    def visits_spy(matrix, groups):
        visit_counts.append(original_visits(matrix, groups).count())
        return original_visits(matrix, groups)

    monkeypatch.setattr(jaccard_join._ShingleMatrix, "_visits", visits_spy)
    components_df = link_near_duplicates(
        make_documents_df(spark, enumerate(texts)), scratch, block_rows=16
    )
    assert {row.component_id for row in components_df.collect()} == {
        0
    } and visit_counts == [0]


def test_sparse_product_matches_dense_product(monkeypatch):
    monkeypatch.setattr(sparse_product, "_CELLS_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n_rows, 900)) < np.linspace(0, 1, 900) ** 6 for n_rows in (120, 90)
    )
    csr_arrays = [
        array
        for matrix in (left, right)
        for array in (np.nonzero(matrix)[1], lengths_to_offsets(matrix.sum(axis=1)))
    ]
    assert np.array_equal(overlap_counts(*csr_arrays), left.astype(int) @ right.T)


def test_keeps_one_row_per_duplicate_group(spark, scratch):
    long_text = " ".join(map(str, range(100_000)))
    rows = [
        *[(1, "a b c d e f g h")] * 2,
        (2, "a b c d e f g h i"),
        (3, "p q r s t u v"),
        (4, "p q r s t u v w"),
        (5, None),
        (6, None),
        (7, long_text),
        (8, f"start {long_text}"),
        (8, "another text under that id"),
        (None, "a b c d e f g h"),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {name: lit(name) for name in ("row", "size", "component_id")}
    )
    deduplicated_df = drop_near_duplicates(docs, scratch)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (*rows[i], "row", "size", "component_id") for i in (10, 0, 3, 4, 5, 6, 7, 9)
    ]
    assert list(map(tuple, deduplicated_df.orderBy("doc_id").collect())) == expected


def test_empty_input_returns_no_rows(spark, scratch):
    assert link_near_duplicates(make_documents_df(spark, []), scratch).collect() == []
