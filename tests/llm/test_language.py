"""Tests for language identification, using synthetic languages built from a few syllables each."""

import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df
from tremorline.llm import language
from tremorline.llm.language import LanguageModel

# One language is written in two scripts, which no single centroid could represent.
LANGUAGE_SYLLABLES = [
    ("aa", ["ka", "ro", "mi", "tu", "sen", "la"]),
    ("bb", ["sch", "ei", "ung", "ro", "ber", "ä"]),
    ("cc", ["pra", "vi", "dz", "ka", "sto", "ny"]),
    ("cc", ["пра", "ви", "дз", "ка", "сто", "ны"]),
]


def generate_text(rng: random.Random, syllables: list[str], n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, syllables, rng.randint(10, 80)), lang)
        for lang, syllables in LANGUAGE_SYLLABLES * 60
    ]
    rows += [*[rows[0]] * 100, (None, "aa"), ("123", "digits"), ("xyzzy plugh", None)]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn(
        "draw", lit("clash")
    )
    return LanguageModel.fit(docs, max_examples_per_language=100)


def identify(spark, model, texts):
    return [
        row[1]
        for row in sorted(
            make_documents_df(spark, enumerate(texts))
            .select("doc_id", model.identify())
            .collect()
        )
    ]


def test_identifies_language_of_held_out_texts(spark, model):
    rng = random.Random(1)
    cases = [
        (lang, generate_text(rng, syllables, n_words))
        for lang, syllables in LANGUAGE_SYLLABLES
        for n_words in (8, 30, 200, 50_000)
    ]
    cases += [(lang, text.upper().replace(" ", "!! ")) for lang, text in cases[::4]]
    assert [
        prediction.lang
        for prediction in identify(spark, model, [text for _, text in cases])
    ] == [lang for lang, _ in cases]
    assert (
        set(model.languages) == {"aa", "bb", "cc"} and model.languages.count("cc") > 1
    )


def test_rejects_text_far_from_all_centroids(spark, model):
    for prediction in identify(
        spark, model, ["ελληνικά γράμματα χωρίς νόημα", "the quick fox would jump high"]
    ):
        assert (
            prediction.rejected
            and prediction.lang == "und"
            and prediction.nearest in model.languages
        )


def test_nearest_language_is_undetermined_only_for_texts_without_letters(spark, model):
    for text, prediction in zip(
        EDGE_CASE_TEXTS, identify(spark, model, EDGE_CASE_TEXTS)
    ):
        assert (prediction.nearest != "und") == any(
            char.isalpha() for char in text or ""
        )
        assert 0 <= prediction.score <= 1


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = LanguageModel.fit(spark.createDataFrame([], "text string, lang string"))
    assert [tuple(prediction) for prediction in identify(spark, model, ["words"])] == [
        ("und", 0, True, "und")
    ]


def test_fit_rejects_too_many_languages(spark):
    docs = spark.range(language.MAX_LANGUAGES + 1).selectExpr(
        "'word' AS text", "string(id) AS lang"
    )
    with pytest.raises(ValueError, match="lang has over"):
        LanguageModel.fit(docs)
