"""Test the corpus pipeline on synthetic documents designed to exercise each stage."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.expected import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        "n_removed": pa.string(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def generate_line(seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices("etaoinshr", k=rng.randint(4, 8)))
            for _ in range(num_words)
        )
        + "."
    )


def write_corpus(output_dir, texts, labels=()) -> str:
    rows = [
        dict(
            zip(DOCUMENTS_SCHEMA.names, (doc_id, text, text and len(text) or 0, "own"))
        )
        for doc_id, text in texts
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), output_dir / "documents.parquet"
    )
    label_rows = [dict(zip(LABELS_SCHEMA.names, label)) for label in labels]
    pq.write_table(
        pa.Table.from_pylist(label_rows, LABELS_SCHEMA), output_dir / "labels.parquet"
    )
    return str(output_dir)


def test_each_stage_removes_only_its_target_content(spark, scratch, tmp_path):
    clean_texts = {
        doc_id: f"{generate_line(doc_id)}\n{generate_line(1000 + doc_id)}"
        for doc_id in range(60)
    }
    spam_texts = {doc_id: "BUY!!! " * doc_id for doc_id in range(60, 90)}
    passage = generate_line(500)
    duplicate_texts = {
        100: f"{generate_line(100)}\nnearly {generate_line(1)}",
        101: clean_texts[2].replace("\n", " "),
        102: f"{generate_line(102)} {passage}\n{generate_line(1102)}",
        103: f"{generate_line(103)}\n{passage} {generate_line(1103)}",
    }
    labels = [
        *((doc_id, 1) for doc_id in clean_texts),
        *((doc_id, 0) for doc_id in spam_texts),
    ]
    data_dir = write_corpus(
        tmp_path, (clean_texts | spam_texts | duplicate_texts).items(), labels
    )
    expected_changes = [
        dict.fromkeys(spam_texts),
        {100: generate_line(100)},
        {101: None},
        {
            102: f"{generate_line(102)} {generate_line(1102)}",
            103: f"{generate_line(103)}\n{generate_line(1103)}",
        },
    ]

    docs_df, expected_texts = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        clean_texts | spam_texts | duplicate_texts,
    )
    for (_, stage), stage_changes in zip(corpus_pipeline.STAGES, expected_changes):
        docs_df = scratch.keep(stage(spark, docs_df, data_dir)).rows
        expected_texts = {
            doc_id: text
            for doc_id, text in (expected_texts | stage_changes).items()
            if text
        }
        assert sorted(map(tuple, docs_df.collect())) == [
            (doc_id, text, len(text), "own") for doc_id, text in expected_texts.items()
        ]
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert sorted(pieces_df.collect()) == sorted(
        corpus_pipeline.run(spark, data_dir).collect()
    )
    assert sorted(row["doc_id"] for row in collect_rows(pieces_df)) == list(
        expected_texts
    )


EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_line(1, 30_000)),
    *[(21, generate_line(2))] * 2,
    (None, generate_line(3)),
]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    pieces = corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).collect()
    # "two  WORDS" is dropped as a duplicate: it differs from "Two words" only in case and whitespace.
    expected_ids = {
        doc_id for doc_id, text in rows if words_of(text) != ["two", "WORDS"]
    }
    assert sorted(
        (piece.doc_id for piece in pieces if piece.piece == 0), key=str
    ) == sorted(expected_ids, key=str)
