"""Tokenising documents with a `tokenizers` file and cutting them into pieces that fit a training sequence."""

import os
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tremorline.llm.arrays import (
    in_slices,
    list_column,
    lengths_to_offsets,
    to_ragged_array,
    concat_ranges,
    slice_by_bytes,
)
from tremorline.llm.corpus import sanitise_text

SEQUENCE_TOKENS = 4096

# The distinct words of this much text are tokenised once.
_VOCABULARY_BYTES = 32 * 2**20
_WORDS_PER_CALL = 256
# Stands between the words of one call. It is a control character, so hardly any word ends in its token.
_WORD_SEPARATOR = "\x01"
_PROBE_TEXT = f" Words,\tand\nMORE\r\n words.\v{_WORD_SEPARATOR}\f'S 12 3 . Ünd,. "

Encoder = Callable[[pa.Array], pa.Array]


def cut_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece: `doc_id`, `piece` (from 0), `start`, `length`, `ids_crc32` and, if wanted, its `ids`.

    A document is the ids of its `text`, without added special tokens, and then `end_id`. Only one longer than
    `capacity` is cut: into full pieces and a rest. The checksum is of the ids as little-endian 32-bit integers.
    A null or empty text is `end_id` alone. Every row is a document, whether or not its doc_id is null or repeated,
    and other columns are ignored. Executors need no copy of the tokenizer's file.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _select_fastest_encoder(definition.value)
        for batch in batches:
            for part in (
                batch[run] for run in slice_by_bytes(batch["text"], _VOCABULARY_BYTES)
            ):
                ids, offsets = to_ragged_array(encode(part["text"]))
                ended = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                    len(offsets)
                )
                pieces = _build_pieces_batch(part["doc_id"], *ended, capacity)
                yield pieces if with_ids else pieces.drop_columns("ids")

    layout = (
        "doc_id long, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    return docs.select(
        docs["doc_id"].cast("long"), sanitise_text("text").alias("text")
    ).mapInArrow(cut, layout)


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-np.diff(offsets) // capacity)
    rows = np.repeat(np.arange(len(counts)), counts)
    numbers = concat_ranges(0, counts)
    bounds = np.append(offsets[rows] + numbers * capacity, len(ids))
    checksums = [
        zlib.crc32(piece) for piece in np.split(ids.astype("<u4"), bounds[1:-1])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": numbers.astype(np.int32),
            "start": numbers * capacity,
            "length": np.diff(bounds),
            "ids_crc32": checksums,
            "ids": list_column(ids, bounds),
        }
    )


def _select_fastest_encoder(definition: str) -> Encoder:
    """From texts to lists of ids, by the quickest way that gives a probe the same ids as the plain one does.

    If the tokenizer drops the white space between words, each distinct word needs tokenising only once. If it
    also ignores case and splits off punctuation, "Word" and "word," are not even distinct.
    """
    # A task has one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    plain, packed = (
        partial(in_slices, partial(way, tokenizer=tokenizer))
        for way in (_encode_each, _encode_words)
    )
    if len(_encode(_WORD_SEPARATOR, tokenizer)) != 1:
        return plain
    by_word = partial(_encode_by_word, encode=packed)
    by_bare_word = partial(
        _encode_by_word, encode=lambda words: by_word(_normalise_words(words))
    )
    probe = pa.array([_PROBE_TEXT])
    return next(
        encode
        for encode in (by_bare_word, by_word, plain)
        if encode(probe).equals(plain(probe))
    )


def _encode(text: str, tokenizer: Tokenizer) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, np.int32)


def _encode_each(texts: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    return pa.array(
        [_encode(text, tokenizer) for text in texts.to_pylist()], pa.list_(pa.int32())
    )


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    """Like `_encode_each`, but with many words to a call, unless one of them holds the divider's token itself."""
    (divider,), encoded = _encode(_WORD_SEPARATOR, tokenizer), []
    for group in batched(words.to_pylist(), _WORDS_PER_CALL):
        ids = _encode(f" {_WORD_SEPARATOR} ".join(group), tokenizer)
        dividers = np.flatnonzero(ids == divider)
        if len(dividers) == len(group) - 1:
            lengths = np.diff(dividers, prepend=-1, append=len(ids)) - 1
            encoded.append(
                list_column(np.delete(ids, dividers), lengths_to_offsets(lengths))
            )
        else:
            encoded.append(_encode_each(pa.array(group), tokenizer))
    return pa.concat_arrays(encoded)


def _encode_by_word(texts: pa.Array, encode: Encoder) -> pa.Array:
    split = pc.ascii_split_whitespace(texts)
    word_offsets = lengths_to_offsets(split.value_lengths().to_numpy())
    words = split.flatten().dictionary_encode()
    spelled = encode(words.dictionary).take(words.indices)
    return list_column(spelled.flatten(), spelled.offsets.to_numpy()[word_offsets])


def _normalise_words(words: pa.Array) -> pa.Array:
    """Words of letters with A to Z in lower case, and a space before any full stops and commas. Others stay.

    The last letter must be one of a to z, since a tokenizer may turn another into a letter and a combining mark.
    """
    stems = pc.ascii_rtrim(words, ".,")
    endings = pc.struct_field(
        pc.extract_regex(words, "[a-zA-Z](?P<ending>[.,]*)$"), "ending"
    )
    apart = pc.binary_join_element_wise(
        pc.ascii_lower(stems), endings, pa.scalar(" ", words.type)
    )
    return pc.if_else(pc.utf8_is_alpha(stems), pc.coalesce(apart, words), words)
