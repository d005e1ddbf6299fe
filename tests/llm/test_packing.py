import math
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tremorline.llm.cutting_plan import (
    solve_pricing_knapsack,
    plan_sequences,
    solve_configurations,
)
from tremorline.llm.packing import assemble_sequences, pack_pieces
from tremorline.llm.pieces import cut_into_pieces
from tremorline.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_file
from tremorline.session import configured


def count_planned_sequences(histogram: dict[int, int], capacity: int) -> int:
    patterns = plan_sequences(histogram, capacity)
    planned_counts = Counter()
    for num_sequences, piece_counts in patterns:
        assert sum(piece_counts.elements()) <= capacity
        planned_counts.update(
            {length: num_sequences * count for length, count in piece_counts.items()}
        )
    assert planned_counts == Counter(histogram)
    return sum(pattern.sequences for pattern in patterns)


@pytest.mark.parametrize("seed", range(10))
def test_knapsack_finds_max_value_configuration(seed):
    rng = np.random.default_rng(seed)
    lengths = np.sort(rng.choice(np.arange(3, 60), 8, replace=False))
    prices = lengths * rng.uniform(0.8, 1.2, 8)
    best_values = [0.0]
    for capacity in range(1, 101):
        candidates = [
            best_values[capacity - length] + price
            for length, price in zip(lengths, prices)
            if length <= capacity
        ]
        best_values.append(max(candidates, default=0))
    selected = list(solve_pricing_knapsack(lengths, prices, 100))
    assert lengths[selected].sum() <= 100 and prices[selected].sum() == pytest.approx(
        best_values[100]
    )


def test_linear_program_solves_best_fit_decreasing_worst_case():
    # On this input, best-fit decreasing uses 11/9 times the optimal number of sequences.
    histogram = {1004: 12_000, 1034: 6000, 1044: 6000, 2058: 6000}
    sequence_counts = solve_configurations(
        np.array(list(histogram)), np.array(list(histogram.values())), 4096
    )
    assert sum(sequence_counts.values()) == pytest.approx(9000, rel=0.01)
    assert count_planned_sequences(histogram, 4096) == pytest.approx(9000, rel=0.01)


@pytest.mark.parametrize("pieces", [300, 20_000, 10**11])
def test_plan_is_near_optimal_for_lognormal_lengths(pieces):
    lengths = np.arange(1, 4097)
    density = np.exp(-(np.log(lengths / 700) ** 2) / 2) / lengths
    counts = np.random.default_rng(0).multinomial(pieces, density / density.sum())
    histogram = {
        length: count
        for length, count in zip(lengths.tolist(), counts.tolist())
        if count
    }
    assert (
        count_planned_sequences(histogram, 4096)
        <= math.ceil(1.001 * (lengths * counts).sum() / 4096) + 1
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, name):
    long_text = " ".join(generate_words(random.Random(0), 30_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "It's <|endoftext|>x e\u0301 \u0301e",
        long_text,
    ]
    texts.append("<|ENDOFTEXT|>. IT'S, ΟΔΟΣ. J\u030c, İ.,. a.b, .,. É!. 1., 'Ll")
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(name)))
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), 64):
            piece = token_ids[start : start + 64]
            expected.append(
                (
                    doc_id,
                    start // 64,
                    start,
                    len(piece),
                    zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
                    piece,
                )
            )
    pieces_df = cut_into_pieces(
        make_documents_df(spark, enumerate(texts)),
        resolve_tokenizer_file(name),
        end_id=1,
        capacity=64,
    )
    assert sorted(map(tuple, pieces_df.collect())) == expected


def test_piece_placement_is_correct_and_independent_of_partitioning(spark, scratch):
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, rng.randint(0, 40))) for _ in range(200)] + [
        "one crowded length"
    ] * 100
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, None)]
    ).withColumn("length", lit("clash"))
    pieces_df = cut_into_pieces(
        docs_df, resolve_tokenizer_file(PACKING_TOKENIZER), end_id=1, capacity=64
    )
    pieces_df = scratch.keep(
        pieces_df.withColumns({"offset": lit(-1), "number": lit("kept")})
    ).rows
    packed_df = scratch.keep(pack_pieces(pieces_df, scratch, capacity=64)).rows

    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(rows) == pieces_df.count() and {row.number for row in rows} == {"kept"}
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        for row in rows
    )
    assert max(map(len, sequences.values())) <= 64
    assert len(sequences) <= math.ceil(sum(row.length for row in rows) / 64) + 3
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            pack_pieces(pieces_df.repartition(5), scratch, capacity=64)
            .exceptAll(packed_df)
            .count()
            == 0
        )


def test_empty_input_produces_no_pieces(spark, scratch):
    pieces_df = cut_into_pieces(
        make_documents_df(spark, []),
        resolve_tokenizer_file(PACKING_TOKENIZER),
        end_id=1,
    )
    assert pack_pieces(pieces_df, scratch).collect() == []


def test_raises_on_oversized_or_null_length_pieces(spark, scratch):
    schema = "doc_id long, piece int, ids_crc32 long, length long"
    pieces_df = spark.createDataFrame([(1, 0, 0, 65), (2, 0, 0, None)], schema)
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, scratch, capacity=64)
