"""Test the built-in corpus queries on the sample tables against reference SQL, brute force and held-out labels."""

import hashlib
import math
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.expected import assert_same_rows, collect_rows
from tests.llm.corpora import make_reference_encoder, words_of
from tremorline.llm import queries
from tremorline.llm.byte_bpe import ByteBPE


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def docs(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["substring_dedup", "near_duplicate_groups"],
)
def test_query_matches_sql_definition(spark, data_dir, query, sql):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    assert_same_rows(query(spark, data_dir), pa.table(connection.sql(sql)).to_pylist())


def test_line_dedup_matches_brute_force(spark, data_dir, docs):
    inverted_index, set_sizes, expected = {}, [], {}
    for doc_id in sorted(docs):
        retained_lines = []
        for line in docs[doc_id]["text"].split("\n"):
            words = set(words_of(line))
            overlap_counts = np.zeros(len(set_sizes), int)
            for word in words:
                line_ids = inverted_index.get(word, np.empty(0, int))
                overlap_counts[line_ids] += 1
                inverted_index[word] = np.append(line_ids, len(set_sizes))
            if not words or not np.any(
                5 * overlap_counts
                >= 4 * (np.array(set_sizes) + len(words) - overlap_counts)
            ):
                retained_lines.append(line)
            set_sizes.append(len(words))
        expected[doc_id] = "\n".join(retained_lines)
    assert {
        row["doc_id"]: row["text"]
        for row in collect_rows(queries.line_dedup(spark, data_dir))
    } == expected


def test_nearest_neighbours_have_exact_scores_and_high_recall(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    rows = collect_rows(queries.nearest_neighbours(spark, data_dir))
    scores = {(row["query_id"], row["vec_id"]): row["score"] for row in rows}
    expected_pairs = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 100 == 0
        for vec_id in sorted(
            vectors.keys() - {query_id},
            key=lambda vec_id: math.dist(vectors[query_id], vectors[vec_id]),
        )[:10]
    }
    assert len(scores) == len(expected_pairs) and len(
        expected_pairs & scores.keys()
    ) >= 0.9 * len(expected_pairs)
    assert scores == pytest.approx(
        {
            (query_id, vec_id): math.dist(vectors[query_id], vectors[vec_id])
            for query_id, vec_id in scores
        }
    )


def test_quality_scores_predict_held_out_labels(spark, data_dir, docs):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    rows = collect_rows(queries.quality_scores(spark, data_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs
    }
    held_out_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in held_out_rows])
        > 0.9
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark, data_dir, docs):
    rows = collect_rows(queries.language_predictions(spark, data_dir))
    assert len(rows) == len(docs)
    assert (
        np.mean(
            [
                row["lang_pred"] == docs[row["doc_id"]]["lang"]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.95
    )


def test_byte_bpe_digests_match_reference_encoder(spark, data_dir, docs):
    encode = make_reference_encoder(
        ByteBPE.from_rank_file(queries.resolve_tokenizer_file(queries.BYTE_BPE_RANKS))
    )
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(token_ids := encode(doc["text"])),
            "ids_sha256": hashlib.sha256(
                ",".join(map(str, token_ids)).encode()
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
        for doc_id, doc in docs.items()
    ]
    assert_same_rows(queries.byte_bpe_round_trip(spark, data_dir), expected)


def test_packing_is_contiguous_and_near_optimal(spark, data_dir, docs):
    tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_file(queries.PACKING_TOKENIZER))
    )
    total_tokens = sum(
        len(tokenizer.encode(doc["text"], add_special_tokens=False)) + 1
        for doc in docs.values()
    )
    sequence_lengths = {}
    for piece in sorted(
        collect_rows(queries.packed_pieces(spark, data_dir)),
        key=lambda piece: piece["offset"],
    ):
        assert sequence_lengths.get(piece["sequence_id"], 0) == piece["offset"]
        sequence_lengths[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert (
        max(sequence_lengths.values()) <= 4096
        and sum(sequence_lengths.values()) == total_tokens
    )
    assert len(sequence_lengths) <= math.ceil(total_tokens / 4096) + 1
