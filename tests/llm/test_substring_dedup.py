import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    words_of,
)
from tremorline.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages


def brute_force_duplicate_positions(
    texts: list[str | None], width: int
) -> list[set[int]]:
    """Return, for each text, the word positions covered by a window that occurs more than once in the corpus."""
    windows = [
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        for words in map(words_of, texts)
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        {
            start + k
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for k in range(width)
        }
        for doc_windows in windows
    ]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("width", [35, 12, 1])
def test_matches_brute_force_at_every_alignment(spark, scratch, width):
    rng = random.Random(width)

    def generate_random_words(count: int) -> list[str]:
        return [f"é{rng.getrandbits(rng.choice([20, 90]))}" for _ in range(count)]

    texts = [*EDGE_CASE_TEXTS, "again " * 80, "again " * 34]
    boilerplate = generate_random_words(50)
    for shift in range(21 * 21):
        passage = generate_random_words(width + shift % 4 - 1)
        texts.append(
            " ".join(
                generate_random_words(shift // 21)
                + passage
                + generate_random_words(rng.randrange(3))
            )
        )
        texts.append(
            "\n ".join(
                generate_random_words(shift % 21)
                + passage
                + boilerplate[: rng.choice([0, 0, 20, 50])]
            )
        )
    texts += [
        " ".join(generate_words(rng, 3000, vocabulary=2.2)),
        " ".join(generate_random_words(60_000) + boilerplate),
    ]

    actual = (
        remove_repeated_passages(
            make_documents_df(spark, enumerate(texts)), scratch, width
        )
        .orderBy("doc_id")
        .collect()
    )
    for row, text, duplicate_positions in zip(
        actual, texts, brute_force_duplicate_positions(texts, width), strict=True
    ):
        words = words_of(text)
        assert (row.n_words, row.n_removed) == (len(words), len(duplicate_positions))
        assert {
            span.start + k for span in row.removed_spans for k in range(span.length)
        } == duplicate_positions
        assert words_of(row.text) == [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        assert duplicate_positions or row.text == text


def test_handles_whitespace_null_or_duplicate_ids_and_column_name_collisions(
    spark, scratch
):
    rows = [
        (None, " keep\ta b  c\nthis "),
        (1, "a b c"),
        (1, "x y z"),
        *[(2, "p q r s")] * 2,
        (3, "end a b c\n"),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: lit(name) for name in ("cut", "doc", "n_words")}
    )
    actual = (
        remove_repeated_passages(docs_df, scratch, window_words=3)
        .orderBy("doc_id", "text")
        .collect()
    )
    assert [row.text for row in actual] == [" keep\tthis ", "", "x y z", "", "", "end "]
    assert [row.n_words for row in actual] == [5, 3, 3, 4, 4, 4]
    assert {(row.cut, row.doc) for row in actual} == {("cut", "doc")}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, scratch, rows):
    result_df = remove_repeated_passages(make_documents_df(spark, rows), scratch)
    assert [tuple(row) for row in result_df.collect()] == [
        (*row, 0, 0, []) for row in rows
    ]
