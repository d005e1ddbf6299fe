import random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit, unhex

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_reference_encoder,
    make_documents_df,
    generate_words,
    get_executed_plan,
    runs_python,
)
from tremorline.llm import byte_bpe
from tremorline.llm.arrays import SLICE_BYTES
from tremorline.llm.byte_bpe import ByteBPE, PrefixEncoder
from tremorline.llm.queries import (
    BYTE_BPE_RANKS,
    byte_bpe_round_trip,
    resolve_tokenizer_file,
)

FRAGMENTS = st.lists(
    st.sampled_from(
        ["a", "b", "th", "ing", " ", "  ", "\n", "'s", "'", "1", "!", "é", "語", "🙂"]
    )
)
TEXTS = FRAGMENTS.map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBPE.from_rank_file(resolve_tokenizer_file(BYTE_BPE_RANKS))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return PrefixEncoder(vocabulary)


def test_token_ids_match_reference_and_round_trip(spark, vocabulary):
    rng = random.Random(0)
    characters = "".join(
        chr(code) for code in range(0x3400) if chr(code).isprintable() or code < 0x100
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "I'll say <|endoftext|>  twice  \n\n",
        "a" * 5000,
        " " * 3000,
        characters,
    ]
    texts += [
        "".join(rng.choices("etaoinsh", k=30_000)),
        " ".join(rng.sample(characters, 3000)),
    ]
    texts.append("\n".join(token.decode(errors="ignore") for token in vocabulary.ranks))
    encoded_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "ids", vocabulary.encode("text")
    )
    reference_encode = make_reference_encoder(vocabulary)
    for row in encoded_df.withColumn("decoded", vocabulary.decode("ids")).collect():
        assert row.ids == reference_encode(row.text or "")
        assert row.decoded == (row.text or "").encode()


@pytest.mark.parametrize("seed", range(30))
def test_matches_reference_for_arbitrary_merge_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = [
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)
    ]
    tokens = dict.fromkeys([*(bytes([byte]) for byte in range(256)), *merged_tokens])
    vocabulary = ByteBPE({token: rank for rank, token in enumerate(tokens)})
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 25))) for _ in range(300)]
    assert PrefixEncoder(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(vocabulary), texts)
    )


def test_cache_eviction_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_MAX_REMEMBERED_PAIRS", 5)
    encoder = PrefixEncoder(vocabulary)
    text = "forgetful forgetfulness unforgettably"
    assert [encoder.encode(pa.array([text]))[0].as_py() for _ in range(2)] == [
        make_reference_encoder(vocabulary)(text)
    ] * 2


@settings(max_examples=400, deadline=None)
@given(start=TEXTS, old=TEXTS, new=TEXTS, end=TEXTS)
def test_incremental_encoding_matches_full_encoding(encoder, start, old, new, end):
    before = start + old + end
    after = start + new + end
    table = encoder.revise(after, before, encoder.revise(before, "", []))
    assert table == encoder.revise(after, "", [])
    assert encoder.walk_back(table) == encoder.encode(pa.array([after]))[0].as_py()


def test_edit_reencodes_only_affected_pretoken(encoder):
    before, after = (
        f"{'many words ' * 500}{word}{' and more' * 500}"
        for word in ("middle", "midway")
    )
    table = encoder.revise(before, "", [])
    with patch.object(encoder, "_refill", wraps=encoder._refill) as refill_spy:
        encoder.revise(after, before, table)
    assert refill_spy.call_count == 1


def test_stored_encodings_support_appends(spark, vocabulary):
    stored_df = make_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, "inter"])
    ).withColumn("stored", vocabulary.encode_editable("text"))
    extended_text = concat("stored.text", lit("national  "))
    for row in stored_df.select(
        vocabulary.encode_editable(extended_text, "stored")["ids"],
        vocabulary.encode(extended_text),
    ).collect():
        assert row[0] == row[1]


def test_handles_unknown_ids_malformed_bytes_and_empty_input(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None],), ([-1],), ([10**6],), ([64],)], "ids array<int>"
    )
    decoded_df = ids_df.coalesce(1).select(vocabulary.decode("ids"))
    assert [row[0] for row in decoded_df.collect()] == [None, b"", *[None] * 3, b"a"]
    # Construct invalid UTF-8 with a lone continuation byte.
    round_trip = vocabulary.decode(vocabulary.encode(unhex(lit("6180")).cast("string")))
    assert spark.range(1).select(round_trip).first()[0] == "a\ufffd".encode()
    assert (
        make_documents_df(spark, []).select(vocabulary.encode("text")).collect() == []
    )


def test_round_trip_uses_one_python_worker_per_task(spark, tmp_path):
    make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    plan_nodes = get_executed_plan(
        byte_bpe_round_trip(spark, str(tmp_path))
    ).splitlines()
    n_python_nodes = sum(map(runs_python, plan_nodes))
    assert n_python_nodes == 1


def test_large_batch_is_chunked_and_encodes_each_pretoken_once(vocabulary, encoder):
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, 500)) for _ in range(1000)]
    # Add enough empty texts that some slices contain no pre-tokens.
    texts = [*[""] * 5000, *texts[:500], *[""] * 10_000, *texts[500:]]
    with patch.object(encoder, "_refill", wraps=encoder._refill) as refill_spy:
        ids = pa.chunked_array(encoder.encode(pa.array(texts)))
    assert ids.to_pylist() == list(map(make_reference_encoder(vocabulary), texts))
    assert refill_spy.call_count == len(
        {call.args[-1] for call in refill_spy.call_args_list}
    )
    # Each input byte produces at most one 4-byte token id.
    assert max(chunk.get_total_buffer_size() for chunk in ids.chunks) <= 4 * SLICE_BYTES
    assert encoder.encode(pa.array([], pa.string())).to_pylist() == []


def test_decode_preserves_partial_characters_and_returns_null_for_unused_ranks(spark):
    vocabulary = ByteBPE({bytes([byte]): byte for byte in range(256)} | {b"ab": 258})
    expected = {(*range(256), 258): bytes(range(256)) + b"ab", (0xE8,): b"\xe8"}
    expected |= dict.fromkeys(
        [(256,), (256, 257), (97, 257, 97), (259,), (None, None), (2**32 + 97,)]
    )
    ids_df = spark.createDataFrame(pa.table({"ids": list(map(list, expected))}))
    assert {
        tuple(row[0]): row[1]
        for row in ids_df.select("ids", vocabulary.decode("ids")).collect()
    } == expected
