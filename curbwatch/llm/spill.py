"""Disk-backed arrays and priority queues for data that exceeds a task's memory."""

import heapq
import io
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from math import inf
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class SpillWorkspace:
    """Scratch space for spilling data larger than ``block`` elements to disk.

    Files are anonymous, so they are cleaned up even if the task fails. Without a ``folder``, all data stays in memory.
    """

    folder: str | None
    block: int = 2**20

    def file(self) -> BinaryIO:
        return tempfile.TemporaryFile(dir=self.folder) if self.folder else io.BytesIO()

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        if not self.folder or length <= self.block:
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def view(self, file: BinaryIO, dtype: DTypeLike) -> np.ndarray:
        """Return the contents of a workspace file as a read-only array."""
        file.flush()
        return (
            np.asarray(np.memmap(file, dtype, "r"))
            if self.folder
            else np.frombuffer(file.getvalue(), dtype)
        )

    def blocks(self, length: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]


class DiskQueue:
    """A disk-backed priority queue of 64-bit records, pushed and popped as arrays. Buffers about one block in memory."""

    def __init__(self, workspace: SpillWorkspace) -> None:
        self._file = workspace.file()
        self._block = workspace.block
        self._keys: list[int] = []
        self._on_disk: dict[int, deque[tuple[int, int]]] = {}
        self._held: dict[int, list[np.ndarray]] = defaultdict(list)
        self._n_held = 0

    def close(self) -> None:
        self._file.close()

    @property
    def least_key(self) -> float:
        """The smallest key, or infinity if the queue is empty."""
        return self._keys[0] if self._keys else inf

    def push(self, key: int, records: np.ndarray) -> None:
        if not len(records):
            return
        if key not in self._on_disk:
            self._on_disk[key] = deque()
            heapq.heappush(self._keys, key)
        if self._n_held + len(records) > self._block:
            self._spill()
        self._held[key].append(records.copy())
        self._n_held += len(records)

    def pop(self, newest: bool = False) -> np.ndarray:
        """Pop the oldest (or ``newest``) batch of records with the smallest key. Each batch is in insertion order."""
        key = self._keys[0]
        extents = self._on_disk[key]
        if key in self._held and (newest or not extents):
            records = np.concatenate(self._held.pop(key))
            self._n_held -= len(records)
        else:
            offset, n_bytes = extents.pop() if newest else extents.popleft()
            self._file.seek(offset)
            records = np.frombuffer(self._file.read(n_bytes), np.int64)
        if not extents and key not in self._held:
            del self._on_disk[heapq.heappop(self._keys)]
        return records

    def drain(self, key: int) -> Iterator[np.ndarray]:
        """Pop and yield batches while ``key`` is the smallest key."""
        while self.least_key == key:
            yield self.pop()

    def _spill(self) -> None:
        for key, batches in self._held.items():
            offset = self._file.seek(0, io.SEEK_END)
            self._on_disk[key].append(
                (offset, self._file.write(np.concatenate(batches).tobytes()))
            )
        self._held.clear()
        self._n_held = 0
