"""Select the training windows and aggregate them for model fitting."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import astuple, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cartcast.columns import FEATURE_COLUMNS, PAIR_WINDOW_KEY
from cartcast.functions.times import is_on_days
from cartcast.operators.events import EventLog
from cartcast.operators.features import labelled_pairs
from cartcast.operators.sampling import (
    class_counts,
    mark_sample,
    negative_quota,
    with_draw,
)
from cartcast.operators.windows import (
    search_backwards,
    training_days,
    filter_days_by_min_buys,
)
from cartcast.runtime import cached
from cartcast.settings import Settings
from cartcast.sources.locations import Metrics, Location, resolve_output_dir
from cartcast.sources.partitioned import PartitionedTable, write_partitioned
from cartcast.sources.stages import Stage


@dataclass(frozen=True, order=True)
class TrainingWindow:
    """An eligible window's positive and negative pair counts, and the size of its balanced sample."""

    label_day: date
    pos_n: int
    neg_n: int
    train_n: int


@contextmanager
def eligible_windows(
    log: EventLog,
    settings: Settings,
    latest: int | None = None,
    skip: Collection[date] = (),
    with_features: bool = True,
) -> Iterator[tuple[list[TrainingWindow], DataFrame]]:
    """Yield the windows with enough positives (all, or the ``latest`` few), oldest first, and their labelled pairs.

    Label days in ``skip`` are excluded. The pairs are cached, with their ``draw`` column, until the context exits.
    """
    columns = [*PAIR_WINDOW_KEY, *(FEATURE_COLUMNS if with_features else []), "label"]
    days = filter_days_by_min_buys(
        (day for day in training_days(log, settings) if day not in skip), log, settings
    )
    batches = []
    with ExitStack() as caches:

        def process_batch(label_days: list[date]) -> list[TrainingWindow]:
            pairs = with_draw(
                labelled_pairs(log, settings, label_days).select(*columns), settings
            )
            batches.append(caches.enter_context(cached(pairs)))
            return _collect_eligible_windows(batches[-1], settings)

        windows = (
            search_backwards(days, latest or len(days), process_batch)
            if days
            else process_batch([])
        )
        pairs = reduce(DataFrame.unionByName, batches)
        yield windows, pairs.filter(
            is_on_days("label_day", [window.label_day for window in windows])
        )


@dataclass(frozen=True)
class TrainingSet:
    """Eligible windows aggregated into ``patterns``: distinct feature vectors with their pair counts.

    The features are small counts and hours, so patterns grow far more slowly than pairs. Fitting, tuning and
    testing all run on them, with the same results as on the pairs. Per label day and vector, ``pos_n`` and
    ``neg_n`` count the window's pairs and ``neg_kept`` counts the negatives in its balanced sample.
    """

    windows: list[TrainingWindow]
    patterns: DataFrame

    @classmethod
    def from_log(
        cls,
        log: EventLog,
        settings: Settings,
        latest: int | None = None,
        skip: Collection[date] = (),
        output: Location | None = None,
    ) -> TrainingSet:
        """Build a training set and write its patterns to ``<output>/patterns``, by default in a new shared folder."""
        with eligible_windows(log, settings, latest, skip) as (windows, pairs):
            return cls(windows, store_patterns(pairs, windows, settings, output))

    @classmethod
    def resumed(
        cls, log: EventLog, settings: Settings, skip: Collection[date], output: Location
    ) -> TrainingSet:
        """Like ``from_log``, but reuse the patterns of a previous run with the same daily totals and settings."""

        def build() -> Metrics:
            training = cls.from_log(log, settings, skip=skip, output=output)
            windows = [
                (str(window.label_day), *astuple(window)[1:])
                for window in training.windows
            ]
            return {
                "skipped": sorted(map(str, skip)),
                "windows": windows,
                "schema": training.patterns.schema.toDDL(),
            }

        totals = {str(day): log.totals[day] for day in log.days}
        stage = Stage(
            output / "patterns.json",
            {"day_totals": totals, "settings": settings.to_json()},
        )
        metadata = stage.figures()
        if metadata is None or not set(metadata["skipped"]) <= set(map(str, skip)):
            metadata = stage.run(build)
        windows = [
            TrainingWindow(date.fromisoformat(day), *counts)
            for day, *counts in metadata["windows"]
        ]
        patterns = PartitionedTable(
            output / "patterns", metadata["schema"], "label_day"
        )
        return cls(
            [window for window in windows if window.label_day not in skip],
            patterns.read(),
        )

    @property
    def days(self) -> list[date]:
        return [window.label_day for window in self.windows]

    def sample(self, day: date) -> DataFrame:
        """Return one window's balanced sample, as features with ``pos_n`` and ``neg_n``."""
        return (
            self.whole(day)
            .filter("pos_n + neg_kept > 0")
            .selectExpr(*FEATURE_COLUMNS, "pos_n", "neg_kept AS neg_n")
        )

    def whole(self, day: date) -> DataFrame:
        """Return one window's unsampled data, as features with ``label_day``, ``pos_n`` and ``neg_n``."""
        return self.patterns.filter(is_on_days("label_day", [day]))


def max_negative_count(windows: Collection[TrainingWindow]) -> int:
    return max((window.neg_n for window in windows), default=0)


def store_patterns(
    pairs: DataFrame,
    windows: Collection[TrainingWindow],
    settings: Settings,
    output: Location | None = None,
) -> DataFrame:
    """Sample, aggregate and write the pairs of ``windows``, partitioned so that each fit reads only its label day."""
    patterns = (
        mark_sample(pairs, settings, max_negative_count(windows))
        .groupBy("label_day", *FEATURE_COLUMNS)
        .agg(*class_counts(), expr("count_if(label = 0 AND in_sample) AS neg_kept"))
    )
    return write_partitioned(
        patterns,
        (output or resolve_output_dir(pairs.sparkSession)) / "patterns",
        "label_day",
    )


def _collect_eligible_windows(
    pairs: DataFrame, settings: Settings
) -> list[TrainingWindow]:
    windows = (
        pairs.groupBy("label_day")
        .agg(*class_counts())
        .filter(f"pos_n >= {settings.min_positives}")
        .withColumn("train_n", negative_quota(settings) + col("pos_n"))
    )
    return sorted(TrainingWindow(**row.asDict()) for row in windows.collect())
