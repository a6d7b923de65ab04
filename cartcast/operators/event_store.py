"""Persistent event log that ingests and deduplicates an at-least-once feed."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cartcast.functions.times import TimeFormats
from cartcast.operators.catalog import Catalog
from cartcast.operators.events import (
    CountedLog,
    DayTotals,
    ParsedLog,
    RawLog,
    parse_events,
    recoverable_rows,
    rejected_rows,
    merge_day_totals,
)
from cartcast.runtime import map_concurrently, run_concurrently
from cartcast.sources.identity import content_fingerprint
from cartcast.sources.locations import Metrics, Location
from cartcast.sources.partitioned import AppendOnlyTable
from cartcast.sources.sinks import checkpoint_df, write_table
from cartcast.sources.stages import Stage
from cartcast.sources.tables import SCHEMAS

_EVENT_SCHEMA = (
    "record_id bigint, user_id bigint, item_id bigint, behavior_type int, "
    "event_time timestamp_ntz, event_date date"
)
_QUARANTINE_SCHEMA = f"{SCHEMAS['behavior_feed']}, reason string, sent_date date"


class EventStore:
    """Stores date-partitioned events in ``<folder>/events`` and rejected feed records in ``<folder>/quarantine``.

    Events from the initial load have no ``record_id``. If a ``catalog`` is given, events include their category.
    """

    def __init__(
        self,
        folder: Location,
        catalog: Catalog | None = None,
        time_formats: TimeFormats = (),
    ) -> None:
        self.folder = folder
        self.catalog = catalog
        self.time_formats = time_formats
        schema = _EVENT_SCHEMA + (", item_category bigint" if catalog else "")
        self.events = AppendOnlyTable(folder / "events", schema, "event_date")
        self.quarantine = AppendOnlyTable(
            folder / "quarantine", _QUARANTINE_SCHEMA, "sent_date"
        )

    def seed(self, raw_log: DataFrame) -> Metrics:
        """Run the initial load, unless the same rows were already loaded, and return the log's fingerprint.

        Events in additional time formats form a separate load, so adding a format does not rewrite other loads.
        """
        fingerprint = content_fingerprint(raw_log, self.folder / "log_identity.json")
        n_rows = fingerprint["n_rows"]
        if n_rows < ((self.folder / "log_size.json").read_json() or {}).get(
            "n_rows", 0
        ):
            raise ValueError(
                f"the log has fewer rows than the one stored in {self.folder.path}"
            )
        (self.folder / "log_size.json").write_json({"n_rows": n_rows})
        records = raw_log.withColumn("record_id", lit(None).cast("bigint"))
        initial_stage = Stage(self.folder / "log_stored.json", fingerprint)
        initial_stage.run_once(
            lambda: self._replace_load(
                self._events_of(records, ()), "initial", RawLog(raw_log).totals
            )
        )
        if self.time_formats:
            recovery_stage = Stage(
                self.folder / "log_recovered.json",
                fingerprint | {"time_formats": self.time_formats},
            )
            recovery_stage.run_once(lambda: self._store_recovered(records))
        return fingerprint

    def add(self, records: DataFrame) -> None:
        """Ingest feed records, including arbitrarily late arrivals, and skip those already stored."""
        rejected_df = rejected_rows(records, self.time_formats).withColumn(
            "sent_date", expr("date(sent_at)")
        )
        run_concurrently(
            self.folder.spark,
            lambda: self.events.append_new(
                self._events_of(records, self.time_formats), ["record_id"]
            ),
            lambda: self.quarantine.append_new(rejected_df, ["record_id"]),
        )

    def release_quarantined(self, on_release: Callable[[DataFrame], object]) -> None:
        """Move quarantined records that are valid under ``time_formats`` to the events table.

        The released records are passed to ``on_release``. The quarantine table is backed up first, so a run
        interrupted while overwriting it resumes from the backup.
        """
        backup = self.folder / "quarantine_copy"
        marker = self.folder / "releasing.json"
        if not marker.read_json():
            if recoverable_rows(self.quarantine.read(), self.time_formats).isEmpty():
                return
            write_table(self.quarantine.read(), backup)
            marker.write_json({"is_copied": True})
        quarantined_df = self.folder.spark.read.schema(self.quarantine.schema).parquet(
            backup.path
        )
        quarantined_df = checkpoint_df(
            quarantined_df.unionByName(self.quarantine.read()).dropDuplicates(
                ["record_id"]
            )
        )
        self.events.append_new(
            self._events_of(quarantined_df, self.time_formats), ["record_id"]
        )
        on_release(recoverable_rows(quarantined_df, self.time_formats))
        self.quarantine.replace_all(
            rejected_rows(quarantined_df, self.time_formats), "remaining"
        )
        marker.write_json({})

    def log(self) -> ParsedLog:
        """Return all stored events. Totals are cached per load, so daily runs do not recount the history."""
        load_totals = map_concurrently(
            self.folder.spark, self._totals_of, self.events.loads()
        )
        return CountedLog(self.events.read(), merge_day_totals(load_totals))

    def _totals_of(self, load_id: str) -> dict[date, DayTotals]:
        def compute_totals() -> Metrics:
            load_log = ParsedLog(self.events.read_loads([load_id]))
            return {str(day): counts for day, counts in load_log.totals.items()}

        totals = Stage(self._totals_file(load_id)).run_once(compute_totals)
        return {
            date.fromisoformat(day): DayTotals(*counts)
            for day, counts in totals.items()
        }

    def _totals_file(self, load_id: str) -> Location:
        return self.folder / "totals" / f"{load_id}.json"

    def _store_recovered(self, records: DataFrame) -> None:
        """Store events in additional time formats, checkpointed so counting and writing parse the log only once."""
        events = checkpoint_df(
            self._events_of(
                recoverable_rows(records, self.time_formats), self.time_formats
            )
        )
        self._replace_load(events, "recovered", ParsedLog(events).totals)

    def _replace_load(
        self, events: DataFrame, load_id: str, totals: dict[date, DayTotals]
    ) -> None:
        """Invalidate a load's cached counts, then write or overwrite it with tasks sized from ``totals``."""
        self._totals_file(load_id).write_json({})
        self.events.expecting(
            {str(day): totals[day].n_events for day in sorted(totals)}
        ).put(events, load_id)

    def _events_of(self, records: DataFrame, time_formats: TimeFormats) -> DataFrame:
        events = parse_events(records, "record_id", time_formats=time_formats)
        return self.catalog.categorise(events) if self.catalog else events


def split_delivery_batches(feed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the feed into equal ``sent_at`` intervals, so an interruption loses at most one batch of work."""
    if n_batches < 1:
        raise ValueError("n_batches must be at least 1")
    ((min_sent_at, max_sent_at),) = feed.selectExpr(
        "min(sent_at)", "max(sent_at)"
    ).collect()
    if min_sent_at is None:
        return []
    starts = [
        f"TIMESTAMP_NTZ '{min_sent_at + (max_sent_at - min_sent_at) / n_batches * index}'"
        for index in range(n_batches)
    ]
    predicates = [
        f"sent_at >= {start} AND sent_at < {end}"
        for start, end in zip(starts, starts[1:])
    ]
    return [
        feed.filter(predicate)
        for predicate in (*predicates, f"sent_at >= {starts[-1]}")
    ]
