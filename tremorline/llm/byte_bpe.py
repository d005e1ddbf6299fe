"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Each byte prefix therefore has one valid last
token: the one compatible with the last token of the preceding bytes. The prefix table of these tokens is built
left to right, so after an append or edit it can be reused up to the change. It can also be reused between
consecutive words that share a prefix.
"""

import base64
import math
from array import array
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import array_join, arrow_udf, get, lit, transform, unhex

from tremorline.llm.arrays import in_slices, list_column, slice_by_bytes
from tremorline.llm.corpus import sanitise_text

# Pre-tokenises text into pieces: contractions, words, numbers, symbols and whitespace. Tokens never span two pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each task clears its token pair cache once it reaches about 50 MB.
_MAX_REMEMBERED_PAIRS = 600_000
# Pieces are deduplicated within slices of this size, so each distinct piece is encoded once per slice.
_VOCABULARY_BYTES = 16 * 2**20
# Placeholder for an unknown token id. It is not a hex digit, so `unhex` returns null.
_NO_TOKEN = "?"


@dataclass(frozen=True)
class ByteBPE:
    """Column functions for a vocabulary of ranked byte strings, where a token's id is its rank.

    There are no special tokens. Null text is treated as empty and malformed UTF-8 is replaced with U+FFFD. Time and
    memory are linear in the text length, even for a single very long word. Rows are processed independently.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")

    @classmethod
    def from_rank_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a file with one Base64 token and its rank per line. Executors do not need access to the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids."""

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = PrefixEncoder(self)
            for texts in batches:
                for rows in slice_by_bytes(texts, _VOCABULARY_BYTES):
                    yield from encoder.encode(texts[rows]).chunks

        return bpe_encode(sanitise_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id.

        The vocabulary is a literal in the query plan, so a task that also encodes needs no second Python worker.
        """
        hex_by_rank = {rank: token.hex() for token, rank in self.ranks.items()}
        # A NumPy array becomes a single literal, whereas a list would create one expression per token.
        tokens = lit(
            np.array(
                [
                    hex_by_rank.get(rank, _NO_TOKEN)
                    for rank in range(max(hex_by_rank) + 1)
                ]
            )
        )
        hex_tokens = transform(ids, lambda rank: get(tokens, rank.try_cast("int")))
        return unhex(array_join(hex_tokens, "", _NO_TOKEN)).alias("bpe_decode")

    def encode_editable(
        self, text: Column | str, previous: Column | str | None = None
    ) -> Column:
        """Encode text incrementally, returning a struct of `text`, `ids` and the `last_tokens` of all byte prefixes.

        After an append or edit, pass the stored struct as `previous` to re-encode only the pieces around the change.
        The result is identical to encoding from scratch. A null `previous` means there is no stored encoding.
        """
        schema = "struct<text: string, ids: array<int>, last_tokens: array<int>>"

        @arrow_udf(schema)
        def bpe_revise(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            encoder = PrefixEncoder(self)

            def reencode_slice(texts: pa.Array, states: pa.Array) -> pa.Array:
                new_states = []
                for text, state in zip(texts.to_pylist(), states.to_pylist()):
                    table = encoder.revise(
                        text,
                        *((state["text"], state["last_tokens"]) if state else ("", [])),
                    )
                    new_states.append(
                        {
                            "text": text,
                            "ids": encoder.walk_back(table),
                            "last_tokens": table,
                        }
                    )
                return pa.array(new_states, states.type)

            for texts, states in batches:
                yield in_slices(reencode_slice, texts, states)

        return bpe_revise(
            sanitise_text(text),
            lit(None).cast(schema) if previous is None else previous,
        )


class PrefixEncoder:
    """Per-task encoder with a bounded cache of token pair validity checks."""

    def __init__(self, vocabulary: ByteBPE):
        self._ranks = vocabulary.ranks
        self._split = regex.compile(vocabulary.pattern).findall
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._longest_ending_in = {
            token[-2:]: len(token) for token in sorted(self._ranks, key=len)
        }
        self._histories: dict[int, list[tuple[bytes, bytes, float]]] = {}
        self._pairs: dict[int, bool] = {}

    def encode(self, texts: pa.Array) -> pa.ChunkedArray:
        """Encode texts as token ids, one chunk per slice. Only distinct pieces are collected across slices."""
        slices = list(slice_by_bytes(texts)) or [slice(0, 0)]
        pieces, piece_offsets = zip(
            *(self._numbered_pieces(texts[rows]) for rows in slices)
        )
        pieces = pa.chunked_array(pieces).unify_dictionaries().chunks
        ids_by_piece = self._encode_pieces(pieces[0].dictionary.cast(pa.binary()))
        chunks = []
        for piece_chunk, offsets in zip(pieces, piece_offsets, strict=True):
            token_ids = ids_by_piece.take(piece_chunk.indices)
            chunks.append(
                list_column(token_ids.flatten(), token_ids.offsets.to_numpy()[offsets])
            )
        return pa.chunked_array(chunks)

    def _numbered_pieces(
        self, texts: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the flattened, dictionary-encoded pieces of all texts and their row offsets."""
        splits = pa.array(map(self._split, texts.to_pylist()), pa.list_(pa.string()))
        return splits.flatten().dictionary_encode(), splits.offsets.to_numpy()

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in sorted order, so each can reuse most of the previous piece's prefix table."""
        order = pc.sort_indices(pieces)
        ids = array("i")
        offsets = array("i", [0])
        previous, table = b"", []
        for piece in pieces.take(order).to_numpy(zero_copy_only=False):
            self._refill(table, previous, piece)
            ids.extend(self.walk_back(table))
            offsets.append(len(ids))
            previous = piece
        return list_column(np.asarray(ids), np.asarray(offsets)).take(
            pc.sort_indices(order)
        )

    def revise(self, text: str, old_text: str, old_table: list[int]) -> list[int]:
        """Build the prefix table of an edited text, reusing the entries of unchanged leading and trailing pieces."""
        old, new = (
            [piece.encode() for piece in self._split(version)]
            for version in (old_text, text)
        )
        leading = _common_prefix_length(old, new)
        trailing = _common_prefix_length(old[leading:][::-1], new[leading:][::-1])
        starts = list(accumulate(map(len, old), initial=0))

        new_table = old_table[: starts[leading]]
        previous = old[leading] if leading < len(old) else b""
        table = old_table[starts[leading] : starts[leading] + len(previous)]
        for piece in new[leading : len(new) - trailing]:
            self._refill(table, previous, piece)
            new_table += table
            previous = piece
        return new_table + old_table[starts[len(old) - trailing] :]

    def walk_back(self, table: list[int]) -> list[int]:
        """Recover the token ids by backtracking from the end of a prefix table."""
        ids, end, tokens = [], len(table), self._tokens
        while end:
            ids.append(token := table[end - 1])
            end -= len(tokens[token])
        return ids[::-1]

    def _refill(self, table: list[int], previous: bytes, piece: bytes) -> None:
        """Update the prefix table of `previous` in place for `piece`, reusing the entries for their common prefix."""
        get_rank = self._ranks.get
        get_cached_pair = self._pairs.get
        # A piece in the vocabulary is one token even if merges would not produce it, so that entry cannot be reused.
        del table[
            min(
                _common_prefix_length(previous, piece),
                len(previous) - (previous in self._ranks),
            ) :
        ]
        for end in range(len(table) + 1, len(piece) + 1):
            max_length = (
                self._longest_ending_in.get(piece[end - 2 : end], 1) if end > 1 else 1
            )
            for start in range(end - max_length if end > max_length else 0, end):
                token = get_rank(piece[start:end])
                if token is None:
                    continue
                prev_token = table[start - 1] if start else -1
                is_valid = get_cached_pair(prev_token << 32 | token)
                if is_valid or (
                    is_valid is None and self._test_pair(prev_token, token)
                ):
                    table.append(token)
                    break
        table[-1] = get_rank(piece, table[-1])

    def _test_pair(self, prev_token: int, token: int) -> bool:
        """Check and cache whether `token` is reachable by merges and can follow `prev_token` (-1 for none)."""
        if len(self._pairs) > _MAX_REMEMBERED_PAIRS:
            self._pairs.clear()
        is_reachable = self._history(token)[-1][0] == self._tokens[token]
        is_valid = self._pairs[prev_token << 32 | token] = is_reachable and (
            prev_token < 0 or self._stay_apart(prev_token, token)
        )
        return is_valid

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay both tokens' merges in rank order and check that no merge across their boundary takes priority."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, left_edge, left_rank), (right_edge, _, right_rank) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_rank = self._ranks.get(left_edge + right_edge, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                _, left_edge, left_rank = next(left_steps)
            else:
                right_edge, _, right_rank = next(right_steps)

    def _history(self, token: int) -> list[tuple[bytes, bytes, float]]:
        """Return a token's merge history as (first part, last part, rank of the next merge) for each step."""
        if token not in self._histories:
            parts = [bytes([byte]) for byte in self._tokens[token]]
            steps = []
            rank = 0
            while rank != math.inf:
                merges = (
                    (self._ranks.get(a + b, math.inf), index)
                    for index, (a, b) in enumerate(pairwise(parts))
                )
                rank, index = min(merges, default=(math.inf, 0))
                steps.append((parts[0], parts[-1], rank))
                parts[index : index + 2] = [b"".join(parts[index : index + 2])]
            self._histories[token] = steps
        return self._histories[token]


def _common_prefix_length(first: Sequence, second: Sequence) -> int:
    length = 0
    for a, b in zip(first, second):
        if a != b:
            break
        length += 1
    return length
