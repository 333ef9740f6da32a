"""Array arithmetic on blocks of texts, so that tasks need no Python loop over bytes or words."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def build_normalization_table(separators: str) -> bytes:
    """A table for ``bytes.translate`` that lowers A-Z and turns the separators into spaces."""
    return bytes(
        SPACE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


WHITESPACE_SPLIT_TABLE = build_normalization_table(string.whitespace)
PUNCTUATION_SPLIT_TABLE = build_normalization_table(
    string.whitespace + string.punctuation
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """For each element of runs with these lengths, its place within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one. The shifts and multipliers are those of SplitMix64."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64(data: bytes) -> np.ndarray:
    """At each position, the eight bytes that start there as one number, with zeros past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_byte_ngrams(data: bytes, width: int) -> np.ndarray:
    """At each position, a hash of the ``width`` bytes that start there, with zeros past the end."""
    covered = min(width, 8)
    hashes = mix64(
        sliding_uint64(data + bytes(width - covered)) & _LOW_BYTE_MASKS[covered]
    )
    while covered < width:
        step = min(covered, width - covered)
        hashes = hashes[:-step] * (_GOLDEN_RATIO + 2 * covered) + hashes[step:]
        covered += step
    return hashes


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(starts))


def flatten_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the offsets between the texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def flatten_with_terminator(texts: pa.Array, end: bytes) -> tuple[bytes, np.ndarray]:
    """Like ``flat_bytes``, with ``end`` after each text."""
    nothing, end = (pa.scalar(value, pa.large_binary()) for value in (b"", end))
    return flatten_texts(
        pc.binary_join_element_wise(texts.cast(pa.large_binary()), nothing, end)
    )


def unflatten_texts(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def block_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows of these sizes into blocks that exceed ``limit`` by at most their last row."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, bounds, bounds[1:])


def text_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    return block_slices(pc.binary_length(texts).to_numpy(), block_bytes)


@dataclass(frozen=True)
class HashedWords:
    """The words of a block of texts as 64-bit hashes. Text ``i`` has those from ``offsets[i]`` to the next offset.

    ``heads`` holds each word's first eight bytes as one number.
    """

    hashes: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes) -> HashedWords:
        data, text_offsets = flatten_with_terminator(texts, b" ")
        data = data.translate(table)
        starts, ends = find_true_runs(np.frombuffer(data, np.uint8) != SPACE)
        lengths = ends - starts
        chunk_at = sliding_uint64(data)
        heads = chunk_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = _hash_words(heads, chunk_at, starts, lengths)
        return cls(hashes, heads, lengths, np.searchsorted(starts, text_offsets))

    @classmethod
    def plain(cls, texts: pa.Array) -> HashedWords:
        """The words in lower case, whatever their script, and without ASCII punctuation."""
        return cls.of(pc.utf8_lower(texts), PUNCTUATION_SPLIT_TABLE)

    def of_text(self, number: int) -> np.ndarray:
        return self.hashes[self.offsets[number] : self.offsets[number + 1]]

    def stems(self, n_bytes: int) -> np.ndarray:
        """The hash of each word's first ``n_bytes``, at most eight, which its inflected forms tend to share."""
        return mix64(mix64(self.heads & _LOW_BYTE_MASKS[n_bytes]) + n_bytes)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every ``n`` consecutive words of one text, and the number of the first of those words."""
        text = offsets_to_run_ids(self.offsets)
        count = max(len(text) - n + 1, 0)
        hashes = self.hashes[:count]
        for step in range(1, n):
            hashes = hashes * _GOLDEN_RATIO + self.hashes[step : step + count]
        first = np.flatnonzero(text[:count] == text[n - 1 :])
        return hashes[first], first


def _hash_words(
    heads: np.ndarray, chunk_at: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash eight bytes at a time. Most words are done after their first eight."""
    hashes = mix64(heads) + lengths.astype(np.uint64) * _GOLDEN_RATIO
    long = np.flatnonzero(lengths > 8)
    n_more = (lengths[long] - 1) // 8
    word = np.repeat(long, n_more)
    skipped = 8 * (positions_in_runs(n_more) + 1)
    chunks = (
        chunk_at[starts[word] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
    )
    hashes[long] += np.add.reduceat(
        mix64(mix64(chunks) + skipped.astype(np.uint64)),
        lengths_to_offsets(n_more)[:-1],
    )
    return mix64(hashes)
