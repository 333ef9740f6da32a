"""Suffix array construction for one shard by induced sorting (SA-IS), using disk-backed queues and arrays.

A suffix is *S-type* (``is_small``) if it sorts before the next one, otherwise *L-type*. An S-type suffix that follows
an L-type one is an *LMS* suffix, or seed. Given the sorted LMS suffixes, an ascending sweep sorts the L-type suffixes
and a descending sweep sorts the S-type ones (Nong, Zhang and Chan, 2009). The LMS suffixes are sorted by recursing on a
text of at most half the length. As in eSAIS (Bingmann, Fischer and Osipov, 2013), a sweep needs no random access to its
output: it pops suffixes from a priority queue and pushes their predecessors. Symbols are looked up in memory-mapped
files. In the last two sweeps each suffix also carries the length of its longest common prefix (LCP) with the previous
suffix in the sweep, from which its predecessor's LCP is induced (Fischer, 2011).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing
from math import inf
from typing import NamedTuple

import numpy as np

from curbwatch.llm.arrays import run_offsets, is_run_start
from curbwatch.llm.spill import DiskQueue, SpillWorkspace

_LCP_BITS = 16
_UNKNOWN_LCP = 2**_LCP_BITS - 1
# Symbols are compared eight bytes at a time, so each text is padded with this many trailing zeros.
_PADDING = 8


class Suffixes(NamedTuple):
    """A batch of consecutive suffixes in a sweep: each one's start position and its LCP with the previous suffix."""

    positions: np.ndarray
    lcps: np.ndarray

    @classmethod
    def at(cls, positions: np.ndarray) -> Suffixes:
        return cls(positions, np.full(len(positions), _UNKNOWN_LCP, np.uint16))

    @classmethod
    def unpack(cls, records: np.ndarray) -> Suffixes:
        return cls(records >> _LCP_BITS, records.astype(np.uint16))

    def pack(self) -> np.ndarray:
        return self.positions << _LCP_BITS | self.lcps

    def backwards(self) -> Suffixes:
        return Suffixes(
            self.positions[::-1], np.append(np.uint16(_UNKNOWN_LCP), self.lcps[:0:-1])
        )


def iter_suffixes_descending(
    text: np.ndarray, max_lcp: int, workspace: SpillWorkspace
) -> Iterator[Suffixes]:
    """Iterate over all suffixes of a non-empty byte array in descending order, with LCPs capped at ``max_lcp``."""
    if max_lcp >= _UNKNOWN_LCP:
        raise ValueError(
            f"common prefixes are counted up to {_UNKNOWN_LCP - 1} bytes, not {max_lcp}"
        )
    padded = workspace.zeros(len(text) + _PADDING, np.uint8)
    padded[: len(text)] = text
    return _RecursionLevel(padded, np.arange(257), workspace).sort(max_lcp)


class _RecursionLevel:
    """The suffix sorter for the text at one recursion level.

    Queues are keyed by *band*: a range of the alphabet, with boundaries given by ``band_starts``. A band holds either
    a single symbol, whose suffixes are streamed regardless of their number, or few enough suffixes to sort in memory.
    """

    def __init__(
        self, padded: np.ndarray, band_starts: np.ndarray, workspace: SpillWorkspace
    ) -> None:
        self.text = padded
        self.length = len(padded) - _PADDING
        self.band_starts = band_starts
        self.workspace = workspace
        self.chunk_at = np.ndarray(
            self.length * padded.itemsize + 1, "<u8", padded, strides=(1,)
        )
        self.is_small = workspace.zeros(self.length + 1, bool)
        for block in reversed(workspace.blocks(self.length)):
            symbols = padded[block]
            next_symbols = padded[block.start + 1 : block.stop + 1]
            is_less = symbols < next_symbols
            differs = symbols != next_symbols
            if not differs[-1]:
                is_less[-1], differs[-1] = self.is_small[block.stop], True
            run_ends = np.flatnonzero(differs)
            self.is_small[block] = np.repeat(
                is_less[run_ends], np.diff(run_ends, prepend=-1)
            )

    def sort(self, max_lcp: int = 0) -> Iterator[Suffixes]:
        return self._induce(self._descending_seeds(), max_lcp)

    def _descending_seeds(self) -> Iterator[np.ndarray]:
        """Yield LMS suffixes in descending order: name LMS substrings by rank, then suffix-sort the reduced text."""
        workspace = self.workspace
        lms_positions, position_to_index = (
            workspace.zeros(self.length // 2 + 1, np.int64) for _ in range(2)
        )
        n_lms = 0
        for block in workspace.blocks(self.length):
            positions = self._seeds_among(np.arange(block.start, block.stop))
            indices = n_lms + np.arange(len(positions))
            lms_positions[indices], position_to_index[positions // 2] = (
                positions,
                indices,
            )
            n_lms += len(positions)
        if not n_lms:
            return
        lms_positions[n_lms] = self.length

        reduced_text = workspace.zeros(
            n_lms + _PADDING, np.promote_types(np.min_scalar_type(n_lms), np.uint16)
        )
        band_starts = {0, n_lms}
        last_rank = n_lms
        n_ranked = 0
        last_position = self.length
        for batch in self._induce(
            (lms_positions[block] for block in workspace.blocks(n_lms)), 0
        ):
            if len(positions := self._seeds_among(batch.positions)):
                indices = position_to_index[positions // 2]
                prev_positions = np.append(last_position, positions[:-1])
                lengths = lms_positions[indices + 1] - positions
                is_duplicate = (
                    self._common_prefixes(prev_positions, positions, lengths + 1)
                    > lengths
                )
                is_duplicate[is_duplicate] = self.is_small[
                    (prev_positions + lengths)[is_duplicate]
                ]
                reduced_text[indices] = ranks = last_rank - np.cumsum(~is_duplicate)
                split_points = ranks[-n_ranked % workspace.block :: workspace.block]
                band_starts.update(split_points.tolist(), (split_points + 1).tolist())
                last_rank = ranks[-1]
                n_ranked = n_ranked + len(positions)
                last_position = positions[-1]
        del position_to_index
        for batch in _RecursionLevel(
            reduced_text, np.array(sorted(band_starts)), workspace
        )._sort_names(are_distinct=last_rank == 0):
            yield lms_positions[batch.positions]

    def _sort_names(self, are_distinct: bool) -> Iterator[Suffixes]:
        """Suffix-sort a reduced text. If all symbols are distinct, they determine the LMS order and recursion ends."""
        if not are_distinct:
            return self.sort()
        blocks = self.workspace.blocks(self.length)
        return self._induce(
            (self._seeds_among(np.arange(block.start, block.stop)) for block in blocks),
            0,
        )

    def _induce(
        self, lms_batches: Iterable[np.ndarray], max_lcp: int
    ) -> Iterator[Suffixes]:
        """Yield all suffixes in descending order, given the LMS suffixes in descending order.

        With any other input order, suffixes are only sorted by their prefix up to the next LMS position.
        """
        with closing(DiskQueue(self.workspace)) as l_type_queue:
            with closing(DiskQueue(self.workspace)) as lms_queue:
                last_position = self.length
                for positions in filter(len, lms_batches):
                    self._push(
                        lms_queue,
                        self._measured(Suffixes.at(positions), last_position, max_lcp),
                        1,
                    )
                    last_position = positions[-1]
                for band, batch in self._sweep(lms_queue, 1, max_lcp):
                    l_type_queue.push(
                        -band, batch.pack()[~self.is_small[batch.positions]]
                    )
            for _, batch in self._sweep(l_type_queue, -1, max_lcp):
                yield batch

    def _sweep(
        self, input_queue: DiskQueue, direction: int, max_lcp: int
    ) -> Iterator[tuple[int, Suffixes]]:
        """Merge the input suffixes, which must have been pushed in reverse order, with all the suffixes they induce."""
        with closing(DiskQueue(self.workspace)) as induced_queue:
            if direction > 0:
                self._push(
                    induced_queue, Suffixes.at(np.array([self.length - 1])), direction
                )
            last_position = self.length
            while (key := min(induced_queue.least_key, input_queue.least_key)) < inf:
                band = key * direction
                is_single_symbol = (
                    self.band_starts[band + 1] - self.band_starts[band] == 1
                )
                if not is_single_symbol:
                    head, tail = (
                        _unpack_positions(queue.drain(key))
                        for queue in (induced_queue, input_queue)
                    )
                    batch = Suffixes.at(
                        self._order_band(band, head, tail[::-1], direction)
                    )
                elif induced_queue.least_key == key:
                    batch = Suffixes.unpack(induced_queue.pop())
                else:
                    batch = Suffixes.unpack(input_queue.pop(newest=True)).backwards()
                batch, last_position = (
                    self._measured(batch, last_position, max_lcp),
                    batch.positions[-1],
                )
                sources = self._inducing(batch.positions, direction)
                if not is_single_symbol:
                    sources = sources[self._bands(batch.positions[sources] - 1) != band]
                self._push(
                    induced_queue,
                    self._predecessors(batch, sources, max_lcp),
                    direction,
                )
                yield band, batch

    def _predecessors(
        self, batch: Suffixes, sources: np.ndarray, max_lcp: int
    ) -> Suffixes:
        """Return the predecessors of ``sources`` with their induced LCPs.

        The LCP of two predecessors with the same first symbol is one plus the minimum LCP between their sources.
        """
        if not max_lcp or not len(sources):
            return Suffixes.at(batch.positions[sources] - 1)
        symbols = self.text[batch.positions[sources] - 1]
        symbol_order = np.argsort(symbols, kind="stable")
        sources = sources[symbol_order]
        range_mins = np.minimum.reduceat(np.roll(batch.lcps, -1), sources)
        lcps = np.minimum(np.roll(range_mins, 1) + 1, max_lcp)
        lcps[is_run_start(symbols[symbol_order])] = _UNKNOWN_LCP
        return Suffixes(batch.positions[sources] - 1, lcps)

    def _order_band(
        self, band: int, head: np.ndarray, tail: np.ndarray, direction: int
    ) -> np.ndarray:
        """Sort the suffixes of a multi-symbol band in memory.

        Each symbol's bucket holds the ``head`` suffixes, then those induced within the band, then the ``tail`` ones.
        Suffixes induced within the band inherit the order of their sources, which is resolved by pointer doubling.
        """
        levels = [np.concatenate([head, tail])]
        parents = [np.arange(len(head) + len(tail))]
        count = 0
        while len(frontier := levels[-1]):
            sources = self._inducing(frontier, direction)
            sources = sources[self._bands(frontier[sources] - 1) == band]
            levels.append(frontier[sources] - 1)
            parents.append(count + sources)
            count += len(frontier)
        positions = np.concatenate(levels)
        parent = np.concatenate(parents)
        tiebreaker = np.full(count, len(head))
        tiebreaker[: len(levels[0])] = parents[0] + (parents[0] >= len(head))

        order = np.arange(count)
        rank = np.empty(count, np.int64)
        tied = np.arange(count)
        keys = (
            direction * self.text[positions].astype(np.int64) * (count + 1) + tiebreaker
        )
        while len(tied):
            key_order = np.argsort(keys)
            order[tied] = members = order[tied[key_order]]
            is_first = is_run_start(keys[key_order])
            rank[members] = np.maximum.accumulate(np.where(is_first, tied, 0))
            tied = tied[~(is_first & np.roll(is_first, -1))]
            members = order[tied]
            keys = rank[members] * count + rank[parent[members]]
            parent[members] = parent[parent[members]]
        return positions[order]

    def _push(self, queue: DiskQueue, suffixes: Suffixes, direction: int) -> None:
        bands = self._bands(suffixes.positions)
        band_order = np.argsort(bands, kind="stable")
        bands = bands[band_order]
        records = suffixes.pack()[band_order]
        bounds = run_offsets(bands).tolist()
        for start, stop in zip(bounds, bounds[1:], strict=False):
            queue.push(direction * int(bands[start]), records[start:stop])

    def _measured(self, batch: Suffixes, last_position: int, max_lcp: int) -> Suffixes:
        """Fill in LCPs that could not be induced (LMS suffixes, batch and bucket boundaries) by direct comparison."""
        if max_lcp:
            unknown = np.flatnonzero(batch.lcps == _UNKNOWN_LCP)
            prev_positions = np.where(
                unknown > 0, batch.positions[unknown - 1], last_position
            )
            batch.lcps[unknown] = self._common_prefixes(
                prev_positions, batch.positions[unknown], max_lcp
            )
        return batch

    def _common_prefixes(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        itemsize = self.text.itemsize
        a, b, max_bytes = (
            a * itemsize,
            b * itemsize,
            np.minimum(limit, self.length - np.maximum(a, b)) * itemsize,
        )
        lcp_bytes = max_bytes.copy()
        pending = np.arange(len(a))
        offset = 0
        while len(pending := pending[max_bytes[pending] > offset]):
            diff_bits = (
                self.chunk_at[offset:][a[pending]] ^ self.chunk_at[offset:][b[pending]]
            )
            differs = diff_bits != 0
            diff_bits = diff_bits[differs]
            lcp_bytes[pending[differs]] = (
                offset + np.bitwise_count((diff_bits - 1) & ~diff_bits).astype(int) // 8
            )
            pending, offset = pending[~differs], offset + 8
        return np.minimum(lcp_bytes, max_bytes) // itemsize

    def _bands(self, positions: np.ndarray) -> np.ndarray:
        symbols = self.text[positions]
        if symbols.dtype == np.uint8:
            return symbols
        return np.searchsorted(self.band_starts[1:], symbols, "right").astype(
            np.min_scalar_type(len(self.band_starts))
        )

    def _inducing(self, positions: np.ndarray, direction: int) -> np.ndarray:
        """Return the indices of suffixes whose predecessor is L-type (ascending sweep) or S-type (descending sweep)."""
        return np.flatnonzero(
            (self.is_small[positions - 1] == (direction < 0)) & (positions > 0)
        )

    def _seeds_among(self, positions: np.ndarray) -> np.ndarray:
        return positions[
            self.is_small[positions] & ~self.is_small[positions - 1] & (positions > 0)
        ]


def _unpack_positions(records: Iterable[np.ndarray]) -> np.ndarray:
    return Suffixes.unpack(np.concatenate([np.empty(0, np.int64), *records])).positions
