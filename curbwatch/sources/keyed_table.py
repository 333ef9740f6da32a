"""A merge-on-read table that supports upserts and deletes on plain Parquet."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, greatest, least, lit

from curbwatch.functions.clock import period_index
from curbwatch.operators.changes import ADDED, WITHDRAWN
from curbwatch.plans.ranking import last_per_key
from curbwatch.settings import DAY_MS
from curbwatch.sources import filesystem

# Epoch days are clamped to [0, _MAX_TRACKED_DAY] to bound the size of the commit manifests.
_MAX_TRACKED_DAY = 2**16


@dataclass(frozen=True)
class KeyedTable:
    """A base snapshot followed by change sets, where the latest write for each key wins.

    A merge writes only its changes to a new directory, then commits by writing a manifest. Existing rows are never
    rewritten, so a partially failed merge is invisible to readers and safe to retry. Concurrent writers are not
    supported.

    Attributes:
        dated_by: A timestamp column that is immutable per key. Each commit records its days for data skipping.
        max_merges: The table is compacted once the number of merges since the last snapshot reaches this value.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    dated_by: str | None = None
    max_merges: int = 64

    def labels(self) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return [commit["label"] for commit in self._writes()]

    def replace(self, rows: DataFrame, label: str) -> None:
        """Replace the table's contents with ``rows``."""
        self._append(
            rows.withColumn("change_type", lit(ADDED)), label, is_snapshot=True
        )

    def merge(self, changes: DataFrame, label: str) -> DataFrame:
        """Merge the output of ``diff_snapshots`` into the table and return the stored change set."""
        written_df = self._append(changes, label, is_snapshot=False)
        if len(self._current_writes()) > self.max_merges:
            self.compact()
        return written_df

    def compact(self) -> None:
        """Write a new snapshot so that reads can skip earlier changes. Its files are sorted by ``dated_by``, if set."""
        df = self.read()
        if self.dated_by:
            df = df.orderBy(self.dated_by, *self.key)
        self.replace(df, "compaction")

    def read(
        self,
        prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        moments: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, or at least those on the same days as the timestamps in ``moments``, if given.

        ``prefilter`` is applied before any shuffle. It also receives superseded rows, so it must only reference columns
        that are immutable per key.
        """
        commits, is_in_range = self._current_writes(), lit(True)
        if moments is not None:
            days = _collect_distinct_days(moments)
            commits = {
                write_no: commit
                for write_no, commit in commits.items()
                if days.intersection(commit["days"])
            }
            if first_day := min(days - {0}, default=None):
                is_in_range = col(self.dated_by) >= first_day * DAY_MS
                is_in_range |= lit(0 in days) & (col(self.dated_by) < DAY_MS)
        if not commits:
            return prefilter(
                self.spark.createDataFrame([], self.schema).filter("false")
            )
        base_write_no, *later_write_nos = commits
        rows = prefilter(self._scan([base_write_no]).filter(is_in_range))
        if later_write_nos:
            changes = prefilter(self._scan(later_write_nos).filter(is_in_range))
            unchanged_rows = rows.join(changes, list(self.key), "left_anti")
            rows = last_per_key(changes, self.key, ["write_no"]).unionByName(
                unchanged_rows
            )
        return rows.filter(f"change_type != '{WITHDRAWN}'").drop(
            "change_type", "write_no"
        )

    def _writes(self) -> list[dict]:
        """Return the commit history. Manifests are cumulative, so only the latest valid one is needed."""
        n_manifests = len(
            filesystem.list_dir(self.spark, f"{self.folder}/notes", "*.json")
        )
        manifests = (
            filesystem.read_json_metadata(self.spark, self._note_path(write_no))
            for write_no in reversed(range(n_manifests))
        )
        return next((manifest["writes"] for manifest in manifests if manifest), [])

    def _current_writes(self) -> dict[int, dict]:
        commits = self._writes()
        base_write_no = max(
            (
                write_no
                for write_no, commit in enumerate(commits)
                if commit["is_snapshot"]
            ),
            default=0,
        )
        return dict(enumerate(commits[base_write_no:], base_write_no))

    def _note_path(self, write_no: int) -> str:
        return f"{self.folder}/notes/{write_no}.json"

    def _rows_path(self, write_no: int) -> str:
        return f"{self.folder}/rows/write_no={write_no}"

    def _scan(self, write_nos: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, change_type STRING, write_no INT"
        )
        return reader.option("basePath", f"{self.folder}/rows").parquet(
            *map(self._rows_path, write_nos)
        )

    def _append(self, changes: DataFrame, label: str, is_snapshot: bool) -> DataFrame:
        previous_commits = self._writes()
        write_no = len(previous_commits)
        changes.write.mode("overwrite").parquet(self._rows_path(write_no))
        written_df = self._scan([write_no]).drop("write_no")
        days = (
            sorted(_collect_distinct_days(written_df.select(self.dated_by)))
            if self.dated_by
            else []
        )
        manifest = {
            "writes": [
                *previous_commits,
                {"label": label, "is_snapshot": is_snapshot, "days": days},
            ]
        }
        filesystem.write_note(self.spark, self._note_path(write_no), manifest)
        return written_df


def _collect_distinct_days(moments: DataFrame) -> set[int]:
    day = least(greatest(period_index("ms", DAY_MS), lit(0)), lit(_MAX_TRACKED_DAY))
    return set(moments.toDF("ms").select(collect_set(day)).first()[0])
