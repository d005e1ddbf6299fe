import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import asc_nulls_last, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_words,
    get_executed_plan,
    runs_python,
    words_of,
    written_plans,
)
from tremorline.llm import line_dedup
from tremorline.llm.line_dedup import remove_repeated_lines


def brute_force_line_dedup(
    texts: list[str | None], threshold: Fraction
) -> list[tuple[str | None, int, int]]:
    seen, expected = set(), []
    for text in texts:
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            words = frozenset(words_of(line))
            if not words or all(
                Fraction(len(words & other), len(words | other)) < threshold
                for other in seen
            ):
                retained_lines.append(line)
            seen.add(words)
        expected.append(
            (
                None if text is None else "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return expected


def run_line_dedup(docs, scratch, **options):
    result_df = remove_repeated_lines(docs, scratch, **options).orderBy(
        asc_nulls_last("doc_id"), "text"
    )
    return [(row.text, row.n_lines, row.n_removed) for row in result_df.collect()]


@pytest.mark.parametrize("similarity", ["0.8", "0.55"])
def test_matches_brute_force(spark, scratch, similarity):
    rng = random.Random(similarity)
    originals = [
        generate_words(rng, size, vocabulary=10**6)
        for size in [5, 8, 10, 20, 40, 170, 400] * 4
    ]
    cluster_base = generate_words(rng, 25)
    lines = [
        apply_random_edits(rng, words, rng.randint(0, len(words) // 3))
        for words in originals * 10
    ]
    lines += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 6)) for _ in range(300)
    ]
    lines += [generate_words(rng, rng.randint(0, 7), vocabulary=12) for _ in range(200)]
    rng.shuffle(lines)
    lines = [rng.choice([" ", " \t"]).join(words) for words in lines]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, 780, 6)]
    texts += EDGE_CASE_TEXTS * 2
    actual = run_line_dedup(
        make_documents_df(spark, enumerate(texts)),
        scratch,
        similarity=float(similarity),
    )
    assert actual == brute_force_line_dedup(texts, Fraction(similarity))


def test_threshold_is_inclusive_and_removed_lines_still_match(spark, scratch):
    texts = ["a b c d\n\nq r s", "d c b a e\n\nq r s t", "a b c d e f\nA B C D"]
    with written_plans() as plans:
        actual = run_line_dedup(make_documents_df(spark, enumerate(texts)), scratch)
    assert actual == [(texts[0], 3, 0), ("\nq r s t", 3, 1), ("A B C D", 2, 1)]
    assert plans and not any(
        runs_python(plan) or "Cartesian" in plan or "NestedLoop" in plan
        for plan in plans
    )
    assert not any(
        "] AS levels" in plan for plan in plans
    ), "the rarity table must not be copied into every row"


def test_lines_sharing_only_a_template_are_not_candidate_pairs(
    spark, scratch, monkeypatch
):
    texts = [f"posted by user{i} early on monday" for i in range(3000)]
    candidate_counts = []
    original_verify = line_dedup._verified

    def verify_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    assert run_line_dedup(make_documents_df(spark, enumerate(texts)), scratch) == [
        (text, 1, 0) for text in texts
    ]
    assert candidate_counts == [len(texts), 0]


def test_lines_without_a_candidate_are_not_shuffled_for_verification(
    spark, scratch, monkeypatch
):
    texts = [f"a{i} b{i} c{i} d{i}" for i in range(2000)] + ["d7 c7 b7 a7 more"]
    shuffled_lines = []
    original_find_candidates = line_dedup._suspects

    def find_candidates_spy(lines, postings):
        shuffled_lines.extend(row.words for row in lines.collect())
        return original_find_candidates(lines, postings)

    monkeypatch.setattr(line_dedup, "_suspects", find_candidates_spy)
    actual = run_line_dedup(make_documents_df(spark, enumerate(texts)), scratch)
    assert actual == [*((text, 1, 0) for text in texts[:-1]), ("", 1, 1)]
    assert {texts[7], texts[-1]} <= set(shuffled_lines) and len(shuffled_lines) < 10


def test_handles_null_and_duplicate_ids_long_texts_and_column_name_collisions(
    spark, scratch
):
    long_text = "\n".join(f"line{i % 20_000}" for i in range(30_000))
    rows = [
        (None, "same\nnameless"),
        (5, "same"),
        (5, "same"),
        (6, "one"),
        (6, "two\nsame"),
        (7, long_text),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {name: lit(name) for name in ("row", "tag", "kept", "n_lines")}
    )
    result_df = remove_repeated_lines(docs, scratch)
    assert not runs_python(get_executed_plan(result_df))
    actual = result_df.orderBy(asc_nulls_last("doc_id"), "text").collect()
    assert [row.text[:8] for row in actual] == [
        "same",
        "same",
        "one",
        "two",
        "line0\nli",
        "nameless",
    ]
    assert (actual[4].n_lines, actual[4].n_removed) == (30_000, 10_000)
    assert {(row.row, row.tag, row.kept) for row in actual} == {("row", "tag", "kept")}


def test_empty_input_returns_no_rows(spark, scratch):
    assert run_line_dedup(make_documents_df(spark, []), scratch) == []
