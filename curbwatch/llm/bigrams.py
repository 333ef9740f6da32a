"""Grid partitioning of word bigrams, so that neither the counts nor the vocabulary must fit on one machine.

Words are 64-bit hashes, bucketed into ``side`` groups. Cell ``(i, j)`` holds the bigrams whose first word, the
*context*, is in group ``i`` and whose second is in group ``j``. This limits skew by spreading a frequent word over a
whole row and column, and each cell needs the vocabulary of only two groups.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from curbwatch.llm.arrays import (
    WHITESPACE_SPLIT_TABLE,
    HashedWords,
    run_offsets,
    text_slices,
)
from curbwatch.llm.tasks import BLOCK_BYTES

# End-of-text marker. Also serves as the context of a text's first word.
END_TOKEN = np.uint64(0)
_N_BANDS = 16
_MAX_UNMERGED_ROWS = 2**20


class Bigrams(NamedTuple):
    """Distinct bigrams and their counts, sorted by context hash and word hash."""

    contexts: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and lowercase A-Z. Return the concatenated tokens and the token count per text."""
    blocks = (
        HashedWords.of(texts[rows], WHITESPACE_SPLIT_TABLE)
        for rows in text_slices(texts, BLOCK_BYTES)
    )
    parts = [
        (
            np.insert(words.hashes, words.offsets[1:], END_TOKEN),
            np.diff(words.offsets) + 1,
        )
        for words in blocks
    ]
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def partition_bigrams_by_cell(
    tokens: np.ndarray, n_tokens: np.ndarray, side: int
) -> Iterator[tuple[int, Bigrams, np.ndarray]]:
    """Yield each non-empty cell's id, its bigrams, and the text index of each occurrence, ordered by bigram."""
    vocabulary, word_ids = ranked(tokens)
    word_bits = len(vocabulary).bit_length()
    text_bits = len(n_tokens).bit_length()
    shape = (len(vocabulary), 1 << word_bits, 1 << text_bits)
    keys = np.ravel_multi_index(
        (np.roll(word_ids, 1), word_ids, np.repeat(np.arange(len(n_tokens)), n_tokens)),
        shape,
    )
    keys.sort()
    group_ids = _word_group_ids(vocabulary, side).astype(np.uint16)
    row_bounds = np.searchsorted(
        keys, np.searchsorted(group_ids, np.arange(side + 1)) << word_bits + text_bits
    )
    for row in np.flatnonzero(np.diff(row_bounds)).tolist():
        row_keys = keys[row_bounds[row] : row_bounds[row + 1]]
        columns = group_ids[row_keys >> text_bits & shape[1] - 1]
        column_order = np.argsort(columns, kind="stable")
        for key_indices in np.split(
            column_order, run_offsets(columns[column_order])[1:-1]
        ):
            cell_keys = row_keys[key_indices]
            bounds = run_offsets(cell_keys >> text_bits)
            pairs = cell_keys[bounds[:-1]] >> text_bits
            bigrams = Bigrams(
                vocabulary[pairs >> word_bits],
                vocabulary[pairs & shape[1] - 1],
                np.diff(bounds),
            )
            yield row * side + int(columns[key_indices[0]]), bigrams, cell_keys & shape[
                2
            ] - 1


def ranked(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and each input's index into them. Only distinct values need sorting."""
    encoded = pa.array(hashes).dictionary_encode()
    distinct, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, ranks[encoded.indices.to_numpy()]


def merge_counts(
    partial_counts: Iterable[list[np.ndarray]], n_keys: int
) -> list[np.ndarray]:
    """Sum count tables by their first ``n_keys`` columns, sorted by key. Memory use scales with the result size."""
    accumulator = _CountAccumulator(n_keys, _MAX_UNMERGED_ROWS)
    for table in partial_counts:
        accumulator.add(table)
    return accumulator.total()


def merge_counts_by_band(
    partial_counts: Iterable[list[np.ndarray]], side: int
) -> Iterator[Bigrams]:
    """Sum one cell's ``Bigrams``, sorted by key. Sorting each band of contexts separately uses far less memory."""
    accumulators = defaultdict(
        lambda: _CountAccumulator(2, _MAX_UNMERGED_ROWS // _N_BANDS)
    )
    for table in partial_counts:
        band_ids = _word_group_ids(table[0], side * _N_BANDS)
        for start, end in pairwise(run_offsets(band_ids)):
            accumulators[band_ids[start]].add(
                [column[start:end].copy() for column in table]
            )
    return (Bigrams(*accumulators.pop(band).total()) for band in sorted(accumulators))


def _word_group_ids(word_hashes: np.ndarray, n_groups: int) -> np.ndarray:
    return ((word_hashes >> 32) * n_groups) >> 32


class _CountAccumulator:
    """Buffers count tables and merges them when the row count exceeds twice the last merged size plus ``slack``."""

    def __init__(self, n_keys: int, slack: int) -> None:
        self.n_keys = n_keys
        self.slack = slack
        self.pending = []
        self.n_rows = 0

    def add(self, table: list[np.ndarray]) -> None:
        self.pending.append(table)
        self.n_rows += len(table[0])
        if self.n_rows > 2 * len(self.pending[0][0]) + self.slack:
            self.pending = [self.total()]
            self.n_rows = len(self.pending[0][0])

    def total(self) -> list[np.ndarray]:
        columns = list(map(np.concatenate, zip(*self.pending, strict=True)))
        keys = 0
        for distinct, ranks in map(ranked, columns[: self.n_keys]):
            keys = keys * len(distinct) + ranks
        order = np.argsort(keys, kind="stable")
        run_starts = run_offsets(keys[order])[:-1]
        sums = (
            np.add.reduceat(counts[order], run_starts)
            for counts in columns[self.n_keys :]
        )
        return [
            *(hashes[order[run_starts]] for hashes in columns[: self.n_keys]),
            *sums,
        ]
