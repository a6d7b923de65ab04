"""Incremental candidate scoring from the live event feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from cartcast.columns import COUNT_COLUMNS, PAIR_KEY, PAIR_WINDOW_KEY
from cartcast.functions.times import TimeFormats
from cartcast.operators.boosting import PurchaseModel
from cartcast.operators.event_store import EventStore
from cartcast.operators.events import ParsedLog, RawLog, parse_events
from cartcast.operators.features import merge_window_counts, as_candidates, pair_counts
from cartcast.operators.lookup import prefilter
from cartcast.operators.tuning import fit_latest_model
from cartcast.operators.windows import shift_days
from cartcast.plans.common import open_log
from cartcast.runtime import cached, create_local_df
from cartcast.settings import MAIN, Settings
from cartcast.sources.identity import file_fingerprint
from cartcast.sources.locations import (
    Metrics,
    Location,
    PathName,
    resolve_input_path,
    resolve_output_dir,
)
from cartcast.sources.partitioned import MergeOnReadTable
from cartcast.sources.sinks import write_table
from cartcast.sources.stages import Stage
from cartcast.sources.tables import stream_table
from cartcast.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_SCORES_SCHEMA = (
    "label_day date, user_id bigint, item_id bigint, "
    "view_cnt bigint, fav_cnt bigint, cart_cnt bigint, buy_cnt bigint, score double"
)

_INITIAL_BATCH_ID = -1


class LiveScores:
    """Maintain model scores for the day after the latest event in a static history and a streaming feed.

    Historical counts are computed once per label day. Each later micro-batch adds the feed counts for the user-item
    pairs it contains and writes their scores with its batch ID. Reads return the latest score for each pair.
    """

    def __init__(
        self,
        history: RawLog | ParsedLog,
        model: PurchaseModel,
        output: Location,
        time_formats: TimeFormats = (),
    ) -> None:
        self.history = history
        self.model = model
        self.output = output
        self.arrivals = EventStore(output / "arrivals", time_formats=time_formats)
        self.table = MergeOnReadTable(
            output / "scores",
            f"{_SCORES_SCHEMA}, batch_id bigint",
            "label_day",
            _latest,
        )
        self._origin = {
            "log": file_fingerprint(history.rows),
            "time_formats": time_formats,
        }

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch and rescore the affected pairs, or all pairs if it starts a new day."""
        self.arrivals.add(batch_df)
        self.table.compact(batch_id)
        label_days = self._label_days()
        if not self._score_all(label_days):
            events = parse_events(batch_df, time_formats=self.arrivals.time_formats)
            with cached(events.select(*PAIR_KEY).distinct()) as changed_pairs:
                self.table.add(
                    self._scored(self._counts(label_days, changed_pairs), batch_id),
                    batch_id,
                )

    def current(self) -> DataFrame:
        """Return the next-day scores, even if no feed records have arrived yet."""
        label_days = self._label_days()
        self._score_all(label_days)
        return self.table.read(label_days).drop("batch_id")

    def _label_days(self) -> list[date]:
        """Return a list containing the day after the latest event, or an empty list if there are no events."""

        def get_history_days() -> Metrics:
            return {"days": [str(day) for day in self.history.days]}

        history_days = Stage(self.output / "history.json", self._origin).run_once(
            get_history_days
        )["days"]
        days = sorted(
            map(date.fromisoformat, [*history_days, *self.arrivals.events.partitions()])
        )
        return shift_days(days[-1:], range(1, 2))

    def _score_all(self, label_days: list[date]) -> bool:
        """Rescore all pairs if the label day, model or history changed, and return whether rescoring ran."""

        def recompute_scores() -> None:
            write_table(
                pair_counts(self.history, self.model.settings, label_days),
                self.output / "history_counts",
            )
            for day in label_days:
                self.table.reset(
                    day, self._scored(self._counts([day]), _INITIAL_BATCH_ID)
                )

        inputs = self._origin | {
            "label_days": [str(day) for day in label_days],
            "model": self.model.identity,
        }
        stage = Stage(self.output / "scored_day.json", inputs)
        is_stale = stage.figures() is None
        if is_stale:
            stage.run(recompute_scores)
        return is_stale

    def _counts(
        self, label_days: list[date], pairs: DataFrame | None = None
    ) -> DataFrame:
        """Return historical and feed counts as separate rows, optionally prefiltered by ``pairs``."""
        settings = self.model.settings
        history_counts = self.output.spark.read.parquet(
            (self.output / "history_counts").path
        )
        feed_events = self.arrivals.events.read(
            shift_days(label_days, range(-settings.window_days, 0))
        )
        if pairs is not None:
            history_counts = prefilter(history_counts, pairs)
            feed_events = prefilter(feed_events, pairs)
        return history_counts.unionByName(
            pair_counts(ParsedLog(feed_events), settings, label_days)
        )

    def _scored(self, counts: DataFrame, batch_id: int) -> DataFrame:
        candidates = as_candidates(merge_window_counts(counts), self.model.settings)
        return self.model.score_pairs(candidates).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )


def stream_candidate_scores(
    spark: SparkSession,
    data_dir: PathName,
    output_dir: PathName | None = None,
    settings: Settings = MAIN,
    pace: TriggerConfig = AVAILABLE_NOW,
    model_dir: PathName | None = None,
    time_formats: TimeFormats = (),
) -> DataFrame:
    """Rescore next-day candidates with a saved model whenever feed events change their features.

    If ``model_dir`` is not set, the first run fits the production model on the log and saves it in the output directory.
    """
    history = open_log(spark, data_dir, time_formats)
    feed_stream = stream_table(spark, data_dir, "behavior_feed", pace.files_per_batch)
    output = resolve_output_dir(spark, output_dir)
    model_location = (
        output / "model" if model_dir is None else resolve_input_path(spark, model_dir)
    )
    if model_dir is None and not PurchaseModel.is_saved_in(model_location):
        model = fit_latest_model(history, settings, output)
        if model is None:
            return create_local_df(spark, _SCORES_SCHEMA)
        model.save(model_location)
    scores = LiveScores(
        history, PurchaseModel.load(model_location), output, time_formats
    )
    run_stream(feed_stream, output, scores.take_batch, pace)
    return scores.current()


def _latest(scores: DataFrame) -> DataFrame:
    latest_values = (
        max_by(column, "batch_id").alias(column) for column in (*COUNT_COLUMNS, "score")
    )
    return scores.groupBy(*PAIR_WINDOW_KEY).agg(
        *latest_values, F.max("batch_id").alias("batch_id")
    )
