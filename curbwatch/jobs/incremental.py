"""Incremental updates to stored violations from periodic event loads, at a cost proportional to the load size."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, when

from curbwatch import schemas
from curbwatch.functions.clock import within_duration_sql, period_index
from curbwatch.functions.readings import has_vehicle_and_timestamp
from curbwatch.jobs.corrections import merge_restated, open_violation_table
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.restatement import (
    DAY_SPANS_SCHEMA,
    DAY_TAILS_SCHEMA,
    VEHICLE_DAY,
    RestatementScope,
    compute_day_spans,
)
from curbwatch.operators.sessions import with_pane_bounds
from curbwatch.operators.violations import Mode
from curbwatch.plans.concurrency import run_concurrently
from curbwatch.settings import DAY_MS, DEFAULT_TIMING, Timing
from curbwatch.sources import filesystem
from curbwatch.sources.sinks import Outputs, get_load_dir_name

logger = logging.getLogger(__name__)

# The archive is partitioned by event day (the ``shelf`` column). Events whose event time and arrival time differ by
# more than this share one outlier partition, so faulty clocks cannot create an unbounded number of partitions.
_MAX_PLAUSIBLE_DELAY_MS = 31 * DAY_MS
_OUTLIER = "stray"
_LOAD_PREFIX = "load="

# Maps each applied load to the partitions it wrote events to (``stored``) and those it recomputed (``judged``).
Manifest = dict[str, dict[str, list[str]]]


class IncrementalDetector:
    """Detect violations incrementally, so ``violations()`` matches a full run over all events loaded so far.

    Events may arrive arbitrarily late, so a load can add, extend, split or retract stored violations. Events are
    archived with an index of vehicle-days and the sessions open at each midnight. The index identifies the days a load
    affects. Only those days' partitions of the archive, index and violation table are read, and only the changes are
    written. A load is committed once its changes are stored: an interrupted load can safely be retried, and a
    committed load is skipped.

    Each directory is tied to one catalogue and timing configuration. To change either, reload the history into a new
    directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalogue: Catalogue,
        timing: Timing = DEFAULT_TIMING,
    ) -> None:
        self.table = open_violation_table(spark, folder)
        self._spark = spark
        self._archive = Outputs(folder)
        self._catalogue = catalogue
        self._timing = timing

    def applied_loads(self) -> list[str]:
        return [
            label.removeprefix(_LOAD_PREFIX)
            for label in self.table.labels()
            if label.startswith(_LOAD_PREFIX)
        ]

    def violations(self) -> DataFrame:
        return self.table.read()

    def apply(self, load_id: str, events: DataFrame) -> None:
        """Merge a load into the stored violations. A source row must not appear in more than one load."""
        load_dir = get_load_dir_name(load_id)
        applied_dirs = [
            get_load_dir_name(applied_id) for applied_id in self.applied_loads()
        ]
        if load_dir in applied_dirs:
            logger.info("Skipped load %s, which is already applied", load_id)
            return
        manifest = (
            filesystem.read_json_metadata(
                self._spark, self._ledger_path(len(applied_dirs) - 1)
            )
            if applied_dirs
            else {}
        )
        manifest[load_dir] = {"stored": self._store(load_dir, events), "judged": []}

        scope, partitions = self._find_scope(load_id, manifest)
        tail_dirs = [
            applied_dir
            for applied_dir in applied_dirs
            if partitions.intersection(manifest[applied_dir]["judged"])
        ]
        open_panes = scope.open_panes(
            self._read("tails", f"{DAY_TAILS_SCHEMA}, generation INT", tail_dirs)
        )
        panes = scope.resume(
            self._read_shelves("events", schemas.EVENTS_SCHEMA, manifest, partitions),
            self._catalogue,
            open_panes,
        )

        self._archive.write(
            f"tails/{load_dir}",
            scope.day_tails(panes).withColumn("generation", lit(len(applied_dirs))),
        )
        manifest[load_dir]["judged"] = sorted(partitions)
        filesystem.write_note(
            self._spark, self._ledger_path(len(applied_dirs)), manifest
        )
        violations = with_pane_bounds(
            panes.filter(Mode.INTENDED.reports()), self._timing
        )
        merge_restated(self.table, scope, violations, load_dir, open_panes)
        logger.info(
            "Applied load %s, reading %d shelves of the archive",
            load_id,
            len(partitions),
        )

    def _store(self, load_dir: str, events: DataFrame) -> list[str]:
        """Archive and index the events, and return the partitions written."""
        time_cols = ("ts_ms", "received_at_ms")
        is_plausible = " AND ".join(
            within_duration_sql(*pair, _MAX_PLAUSIBLE_DELAY_MS)
            for pair in (time_cols, time_cols[::-1])
        )
        partition_key = when(
            expr(is_plausible), period_index("ts_ms", DAY_MS).cast("string")
        ).otherwise(_OUTLIER)
        keyed_events = events.filter(has_vehicle_and_timestamp()).withColumn(
            "shelf", partition_key
        )
        run_concurrently(
            self._spark,
            lambda: self._archive.write(f"events/{load_dir}", keyed_events, "shelf"),
            lambda: self._archive.write(
                f"days/{load_dir}", compute_day_spans(keyed_events, "shelf"), "shelf"
            ),
        )
        partition_dirs = filesystem.list_dir(
            self._spark, self._archive.path(f"days/{load_dir}"), "shelf=*"
        )
        return [
            partition_dir.removeprefix("shelf=") for partition_dir in partition_dirs
        ]

    def _find_scope(
        self, load_id: str, manifest: Manifest
    ) -> tuple[RestatementScope, set[str]]:
        """Return a load's restatement scope and its partitions, using the index of the days the load can affect.

        The index scan starts one timeout before the load's earliest partition. Outlier events can affect older
        partitions; if the scope shows that they do, the scan is extended backwards and the scope is recomputed.
        """
        lookback_days = max(self._timing.timeout_ms, self._timing.gap_ms) // DAY_MS + 1
        stored_days = {
            int(partition)
            for entry in manifest.values()
            for partition in entry["stored"]
            if partition != _OUTLIER
        }
        load_days = [
            int(partition)
            for partition in manifest[get_load_dir_name(load_id)]["stored"]
            if partition != _OUTLIER
        ]
        pruned_days = {
            day
            for day in stored_days
            if not load_days or day < min(load_days) - lookback_days
        }
        while True:
            spans = self._read_shelves(
                "days",
                DAY_SPANS_SCHEMA,
                manifest,
                {_OUTLIER, *map(str, stored_days - pruned_days)},
            )
            scope = RestatementScope.of(
                spans.withColumn("is_new", col("load") == load_id), self._timing
            )
            days_near_pruned = {
                day + offset
                for day in pruned_days
                for offset in range(-lookback_days, lookback_days + 1)
            }
            overlap_day = when(
                col("stale") & col("day").isin(days_near_pruned), col("day")
            )
            scoped_spans = scope.days.join_to(spans, *VEHICLE_DAY, hot_keys=False)
            partitions, first_overlap_day = scoped_spans.select(
                collect_set("shelf"), F.min(overlap_day)
            ).first()
            if first_overlap_day is None:
                return scope, set(partitions)
            pruned_days = {
                day for day in pruned_days if day < first_overlap_day - lookback_days
            }

    def _ledger_path(self, load_no: int) -> str:
        return self._archive.path(f"ledger/{load_no}.json")

    def _read_shelves(
        self, dataset: str, schema: str, manifest: Manifest, partitions: Collection[str]
    ) -> DataFrame:
        stored_partitions = (
            (load_dir, partition)
            for load_dir, entry in manifest.items()
            for partition in entry["stored"]
        )
        subdirs = [
            f"{load_dir}/shelf={partition}"
            for load_dir, partition in stored_partitions
            if partition in partitions
        ]
        return self._read(dataset, f"{schema}, shelf STRING", subdirs)

    def _read(self, dataset: str, schema: str, subdirs: list[str]) -> DataFrame:
        base_path = self._archive.path(dataset)
        schema = f"{schema}, load STRING"
        if not subdirs:
            return self._spark.createDataFrame([], schema).filter("false")
        reader = self._spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{subdir}" for subdir in subdirs))
