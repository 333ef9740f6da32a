"""Stage only committed writes from a directory that upstream jobs write to.

The part files of one write overlap in event time and become visible one by one. A job that read only some of them would
advance its clock past the events in the rest.
"""

import re
import time
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from curbwatch.sources import filesystem
from curbwatch.sources.feeds import Inbox, stream_files
from curbwatch.streaming.job import StateSnapshot, BatchResult, StreamJob

# Spark's part file names contain the task number and the UUID of the write.
_PART_FILE = r"/part-\d+-([0-9a-f-]{36})[^/]*$"
_POLL_SECONDS = 1


@dataclass(kw_only=True)
class FileStager(StreamJob):
    """Copies new Parquet files under ``source`` to ``inbox`` once the write they belong to is committed.

    A write of part files is committed when its directory, or an ancestor, has ``_SUCCESS`` and no ``_temporary``. Any
    other file is treated as a standalone write. If ``has_ended`` is set, all existing files are treated as committed.
    """

    source: str
    schema: str
    has_ended: bool = False

    def __post_init__(self) -> None:
        self.inbox = Inbox(self.spark, f"{self.folder}/inbox", self.schema)
        self._waits, self._has_given_up = True, False
        filesystem.create_dir(self.spark, self.inbox.folder)

    def files(self) -> DataFrame:
        return stream_files(self.spark, self.source).select("path")

    def catch_up(self, source: DataFrame) -> None:
        """Stage all available files. If a write is in progress, defer its batch to the next run."""
        self._waits, self._has_given_up = False, False
        try:
            super().catch_up(source)
        except StreamingQueryException:
            if not self._has_given_up:
                raise
        finally:
            self._waits = True

    def process(self, batch: DataFrame, state: StateSnapshot) -> BatchResult:
        """Stage each write in full, even if the batch lists only some of its files.

        Collecting the paths is safe because Spark's file source already holds them on the driver.
        """
        batch_paths = {path for (path,) in batch.collect()}
        prefetched = set(state.values.get("taken_ahead", []))
        if files := set(self._whole_writes(batch_paths - prefetched)):
            df = self.spark.read.schema(self.schema).parquet(*map(_escape_glob, files))
            self.inbox.deliver(df, state.batch_id + 1)
        return BatchResult(
            values={"taken_ahead": sorted((prefetched | files) - batch_paths)}
        )

    def _whole_writes(self, paths: Iterable[str]) -> Iterable[str]:
        get_committed_dir = cache(self._completed_folder)
        write_ids_by_dir = defaultdict(set)
        for path in paths:
            if part_match := re.search(_PART_FILE, path):
                write_ids_by_dir[get_committed_dir(path.rpartition("/")[0])].add(
                    part_match[1]
                )
            else:
                yield path
        for folder, write_ids in write_ids_by_dir.items():
            files = self.spark.read.load(
                _escape_glob(folder), "binaryFile", recursiveFileLookup=True
            ).select("path")
            yield from (
                path
                for (path,) in files.filter(
                    regexp_extract("path", _PART_FILE, 1).isin(write_ids)
                ).collect()
            )

    def _completed_folder(self, folder: str) -> str:
        """Wait for the write containing ``folder`` to commit and return its root directory."""
        source_root = filesystem.absolute_path(self.spark, self.source)
        depth = (
            filesystem.absolute_path(self.spark, folder)
            .removeprefix(source_root)
            .count("/")
        )
        candidates = [folder.rsplit("/", level)[0] for level in range(depth + 1)]
        while True:
            success_dir = next(
                (
                    path
                    for path in candidates
                    if filesystem.exists(self.spark, f"{path}/_SUCCESS")
                ),
                None,
            )
            write_dirs = (
                candidates[: candidates.index(success_dir) + 1] if success_dir else []
            )
            if success_dir and not any(
                filesystem.exists(self.spark, f"{path}/_temporary")
                for path in write_dirs
            ):
                return success_dir
            if self.has_ended:
                return candidates[-1]
            if not self._waits:
                self._has_given_up = True
                raise TimeoutError(f"{folder} is still being written")
            time.sleep(_POLL_SECONDS)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark reads the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)
