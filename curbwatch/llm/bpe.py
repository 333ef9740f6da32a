"""Byte-level BPE without a merge loop: a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that BPE
encodes the pair's bytes as that same pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The
encoder therefore picks the longest token compatible with the previous one and backtracks at dead ends. It backtracks
from each position at most once, so it runs in time linear in the text length.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from curbwatch.llm.arrays import (
    SPACE,
    block_slices,
    unflatten_texts,
    flatten_texts,
    mix64,
    lengths_to_offsets,
    text_slices,
)
from curbwatch.llm.documents import sanitized_text
from curbwatch.llm.pieces import pretokenize
from curbwatch.llm.tasks import Batches, map_partitions, ship_library, split_text_blocks

# Sentinel outside the byte range. It terminates each piece so that many pieces can be searched in one pass.
_BOUNDARY_SYMBOL = 256
_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 2**21
_MIN_VECTORIZED_PIECES = 32
_ENCODE_BLOCK_BYTES = 2**22
_SEARCH_BLOCK_BYTES = 2**18
_DECODE_BLOCK_TOKENS = 2**18


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, ``(left, right, merged)`` merge ids in rank order, and special token ids."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special_ids: dict[str, int]

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Read a byte-level BPE file in the ``tokenizers`` format. Truncation and padding are not applied."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer with default options"
            )
        ids = spec["model"]["vocab"]
        symbol_to_byte = _bytes_by_symbol()
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        tokens = [b""] * (max((ids | special_ids).values()) + 1)
        for text, token in (ids | special_ids).items():
            tokens[token] = (
                text.encode()
                if text in special_ids
                else bytes(map(symbol_to_byte.__getitem__, text))
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        return cls(
            tokens,
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            special_ids,
        )

    def __reduce__(self) -> tuple:
        """Exclude the cached encoder and decoder from pickling. Each worker builds its own."""
        return Vocabulary, (self.tokens, self.merges, self.special_ids)

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self)

    @cached_property
    def decoder(self) -> Decoder:
        return Decoder(self)


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``token_ids`` of its full text. Null and empty texts produce no tokens.

    Special token strings in the text map to their ids, but no special tokens are added. Rows are encoded independently,
    so null and duplicate ids pass through. ``decode_again`` adds the ``text`` column that ``decode_documents`` would
    produce, without needing a second Python worker per task.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_partition(batches: Batches) -> Iterator[list]:
        for block in split_text_blocks(batches, _ENCODE_BLOCK_BYTES):
            token_ids = vocab_bc.value.encoder.encode(block["text"])
            yield [
                block["doc_id"],
                token_ids,
                *([vocab_bc.value.decoder.decode(token_ids)] if decode_again else []),
            ]

    schema = "doc_id long, token_ids array<int>" + (
        ", text string" if decode_again else ""
    )
    return map_partitions(
        docs.select("doc_id", sanitized_text().alias("text")), encode_partition, schema
    )


def decode_documents(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into the ``text`` column, including special tokens.

    Null lists, null ids and unknown ids decode to an empty string. Invalid UTF-8 is replaced with U+FFFD.
    """
    ship_library(encoded_docs.sparkSession)
    vocab_bc = encoded_docs.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return vocab_bc.value.decoder.decode(token_ids)

    return encoded_docs.withColumn("text", decode("token_ids"))


class Encoder:
    """BPE encoder backed by an Aho-Corasick token automaton and lookup tables for the backtracking search.

    Tokens of one or two bytes match nearly everywhere, so they are stored in a lookup table instead of the automaton.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.special_ids = vocabulary.special_ids
        self.pairs = PairCompatibilityCache(vocabulary)
        self.lengths = np.array([*map(len, vocabulary.tokens), 0])
        self.next_shorter = np.full(len(self.lengths), _NO_TOKEN)
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        ids = {
            vocabulary.tokens[token].decode("latin-1"): token
            for token in self.pairs.origins
        }
        self._short_tokens = np.full(
            (_BOUNDARY_SYMBOL + 1, _BOUNDARY_SYMBOL + 1), _NO_TOKEN
        )
        for text, token in ids.items():
            if len(text) <= 2:
                self._short_tokens[tuple(map(ord, text))] = token
            else:
                self._matcher.add_word(text, token)
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self.next_shorter[token] = next(
                (ids[prefix] for prefix in prefixes if prefix in ids), _NO_TOKEN
            )
        self._matcher.make_automaton()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Each distinct piece in the block is encoded only once."""
        pieces, text_offsets = pretokenize(texts, self.special_ids)
        special = pa.array(list(self.special_ids), pieces.type)
        dict_encoded = pa.concat_arrays([special, pieces]).dictionary_encode()
        ordinary = dict_encoded.dictionary[len(special) :]
        encodings = [
            pa.array(
                [[token] for token in self.special_ids.values()], pa.list_(pa.int32())
            )
        ]
        encodings += [
            self.encode_pieces(ordinary[rows])
            for rows in text_slices(ordinary, _SEARCH_BLOCK_BYTES)
        ]
        piece_tokens = pa.concat_arrays(encodings).take(
            dict_encoded.indices[len(special) :]
        )
        return pa.ListArray.from_arrays(
            piece_tokens.offsets.take(text_offsets), piece_tokens.values
        )

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = flatten_texts(pieces)
        symbols = np.insert(
            np.frombuffer(data, np.uint8).astype("<u2"), offsets[1:], _BOUNDARY_SYMBOL
        )
        search = _BacktrackingSearch(self, self._longest_matches(symbols))
        starts = offsets + np.arange(len(offsets))
        search.run(starts[:-1], starts[1:] - 1)
        ends = np.flatnonzero(search.chosen != _NO_TOKEN)
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, starts), search.chosen[ends].astype(np.int32)
        )

    def _longest_matches(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each position. Matches are ordered by end, so the last is longest."""
        matches = (
            self._matcher.iter(symbols.tobytes().decode("utf-16-le"))
            if len(self._matcher)
            else []
        )
        end_indices, tokens = (
            np.fromiter(chain.from_iterable(matches), np.intp).reshape(-1, 2).T
        )
        last_match = np.arange(len(symbols))
        np.maximum.at(
            last_match,
            end_indices + 1 - self.lengths[tokens],
            len(symbols) + np.arange(len(tokens)),
        )
        return np.append(self._short_tokens[symbols, np.roll(symbols, -1)], tokens)[
            last_match
        ]


class _BacktrackingSearch:
    """Backtracking search over a batch of pieces.

    Each piece has a current position and a candidate token. ``chosen`` holds the selected tokens by end position.
    """

    def __init__(self, encoder: Encoder, longest: np.ndarray) -> None:
        self.encoder, self.longest = encoder, longest
        self.chosen = np.full(len(longest), _NO_TOKEN)
        self.is_dead_end = np.zeros(len(longest), bool)

    def run(self, positions: np.ndarray, piece_ends: np.ndarray) -> None:
        """Advance all pieces in vectorized steps, then use a scalar loop once too few remain to benefit."""
        states = np.array([positions, self.longest[positions], piece_ends])
        while (states := states.compress(states[0] < states[2], axis=1)).shape[
            1
        ] > _MIN_VECTORIZED_PIECES:
            self._step_together(states[0], states[1])
        for state in states.T.tolist():
            self._finish_alone(*state)

    def _step_together(self, positions: np.ndarray, tokens: np.ndarray) -> None:
        encoder, chosen = self.encoder, self.chosen
        ends = positions + encoder.lengths[tokens]
        is_valid = (
            (tokens != _NO_TOKEN)
            & ~self.is_dead_end[ends]
            & encoder.pairs.look_up(chosen[positions], tokens)
        )
        backtracking = np.flatnonzero(tokens == _NO_TOKEN)
        advancing = np.flatnonzero(is_valid)
        dead_ends = positions[backtracking]
        tokens[backtracking], chosen[dead_ends], self.is_dead_end[dead_ends] = (
            chosen[dead_ends],
            _NO_TOKEN,
            True,
        )
        positions[backtracking] -= encoder.lengths[tokens[backtracking]]
        chosen[ends[advancing]], positions[advancing] = (
            tokens[advancing],
            ends[advancing],
        )
        tokens[:] = np.where(
            is_valid, self.longest[positions], encoder.next_shorter[tokens]
        )

    def _finish_alone(self, position: int, token: int, piece_end: int) -> None:
        tables = (
            self.encoder.lengths,
            self.encoder.next_shorter,
            self.longest,
            self.chosen,
            self.is_dead_end,
        )
        lengths, next_shorter, longest, chosen, is_dead_end = map(memoryview, tables)
        while position < piece_end:
            end = position + lengths[token]
            if token == _NO_TOKEN:
                token, chosen[position], is_dead_end[position] = (
                    chosen[position],
                    _NO_TOKEN,
                    True,
                )
                position = position - lengths[token]
                token = next_shorter[token]
            elif is_dead_end[end] or not self.encoder.pairs.stay_apart(
                chosen[position], token
            ):
                token = next_shorter[token]
            else:
                chosen[end], position, token = token, end, longest[end]


class PairCompatibilityCache:
    """Fixed-size cache of recent token pair compatibility checks. A full table would need billions of entries.

    ``origins`` maps each token reachable by BPE to the ``(rank, left, right)`` of the merge that produces it.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._merge_ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self.origins = {
            token: (-1, token, token)
            for token, text in enumerate(vocabulary.tokens)
            if len(text) == 1
        }
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            if (
                left in self.origins
                and right in self.origins
                and self.stay_apart(left, right, rank)
            ):
                self.origins[merged] = (rank, left, right)
        self._slots = np.full(_PAIR_CACHE_SIZE, -1)

    def look_up(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair is compatible. A cache slot stores the pair's key with the result in its low bit."""
        keys = (left_ids + 1) << 32 | (right_ids + 1) << 1
        slots = (mix64(keys.view(np.uint64)) & _PAIR_CACHE_SIZE - 1).view(np.int64)
        entries = self._slots[slots]
        misses = np.flatnonzero(entries & ~1 != keys)
        _, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        results = map(
            self.stay_apart,
            left_ids[misses[first_idx]].tolist(),
            right_ids[misses[first_idx]].tolist(),
        )
        entries[misses] = self._slots[slots[misses]] = (
            keys[misses] | np.fromiter(results, bool)[inverse]
        )
        return entries & 1 == 1

    def stay_apart(self, left: int, right: int, rank_limit: float = inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary as BPE builds two adjacent tokens.

        Undoes the tokens' merges in reverse order. When two merges have the same rank, BPE applies the leftmost first.
        """
        if _NO_TOKEN in (left, right):
            return True
        while self._merge_ranks.get((left, right), inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self.origins[left],
                self.origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


class Decoder:
    """BPE decoder backed by concatenated token bytes and an offset table. Unknown ids map to an extra empty token."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._unknown = len(vocabulary.tokens)
        self._bytes = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self._offsets = lengths_to_offsets(np.array([*map(len, vocabulary.tokens), 0]))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        blocks = block_slices(
            token_ids.value_lengths().fill_null(0).to_numpy(), _DECODE_BLOCK_TOKENS
        )
        return pa.concat_arrays(
            [self._decode_block(token_ids[rows]) for rows in blocks]
        )

    def _decode_block(self, token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids).astype(
            np.intp
        )
        starts = self._offsets[ids]
        lengths = self._offsets[ids + 1] - starts
        offsets = lengths_to_offsets(lengths)
        data = self._bytes[
            np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        ]
        texts = unflatten_texts(
            data,
            offsets[
                lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _bytes_by_symbol() -> dict[str, int]:
    """Map vocabulary symbols to bytes. Visible bytes represent themselves; the rest use U+0100 onward, in order."""
    code_points = count(256)
    return {
        chr(
            byte if chr(byte).isprintable() and byte != SPACE else next(code_points)
        ): byte
        for byte in range(256)
    }


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
